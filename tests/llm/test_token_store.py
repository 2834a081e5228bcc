import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import perfect_hash, queries, tokenizing
from footfall.llm.token_store import TokenStore, write_token_store
from footfall.llm.tokenizing import Encoder
from tests.llm import prose

FRAGMENTS = [
    "a",
    "B",
    "'s",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "́",
    "Σ",
    "İ",
    "語",
    "😀",
    "1",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def word_bpe(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


def reference_token_ids(tokenizer_path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 50_000])
def test_perfect_hash_assigns_unique_slots(n_keys):
    keys = np.arange(n_keys) * (1 << 40) - (1 << 50)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys)) and pilots.nbytes <= 2 * n_keys + 4


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.array([1, 1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    tokenizer_json = Path(tokenizer_dir, name).read_text()
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_sample_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, word_bpe
):
    expected, start = [], 0
    for doc_id, ids in sorted(
        zip(sample_texts, reference_token_ids(word_bpe, sample_texts.values()))
    ):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 1], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.token_store_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_edge_case_rows_are_readable_by_key_and_from_raw_shards(
    spark, tmp_path, word_bpe
):
    stored_texts = {
        -(1 << 63): "least",
        2: "",
        3: "",
        5: "a twin",
        8: "long text " * 700_000,
        (1 << 63) - 1: "greatest",
    }
    rows = [
        *(stored_texts | {2: None}).items(),
        (5, "a twin"),
        (5, "other text"),
        (None, "no key"),
    ]
    write_token_store(
        prose.documents(spark, rows[::-1], "ids", "part"),
        f"{tmp_path}/store",
        word_bpe,
        7,
        2,
    )
    store = TokenStore.open(f"{tmp_path}/store")
    expected = {
        doc_id: [*ids, 7]
        for doc_id, ids in zip(
            stored_texts,
            reference_token_ids(word_bpe, (stored_texts | {8: ""}).values()),
        )
    }
    expected[8] = [*reference_token_ids(word_bpe, ["long text"])[0] * 700_000, 7]

    assert {doc_id: store.get(doc_id).tolist() for doc_id in stored_texts} == expected
    assert all(store.get(missing_key) is None for missing_key in range(100, 300))
    raw_ids = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(tmp_path.glob("store/shard-*"))]
    )
    assert raw_ids.tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]
    keys_df = prose.documents(
        spark, [(key, None) for key in (5, 5, None, 2, *range(100, 200))], "shard"
    )
    assert sorted((row.doc_id, row.ids) for row in store.read(keys_df).collect()) == [
        (2, [7]),
        (5, expected[5]),
    ]


def test_empty_input_writes_empty_store_and_rejects_overwrite(
    spark, tmp_path, word_bpe
):
    store = write_token_store(
        prose.documents(spark, []), f"{tmp_path}/store", word_bpe, 1
    )
    assert (
        store.get(1) is None
        and store.read(prose.documents(spark, [(1, None)])).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(prose.documents(spark, []), f"{tmp_path}/store", word_bpe, 1)

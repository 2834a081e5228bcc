import base64
import hashlib
import random
import sys
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.byte_pair_codec import (
    SPLIT_PATTERN,
    decode_byte_pairs,
    encode_byte_pairs,
)
from footfall.llm.byte_pair_model import INITIAL_HYPOTHESES, BytePairModel
from footfall.llm.transducers import LazyTransducer
from tests.llm import prose

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def build_rank_file(tokens):
    return b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )


def build_tiktoken_encoding(content, pattern=SPLIT_PATTERN):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def content(tokenizer_dir):
    return Path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return BytePairModel(content)


def test_sample_digests_match_tiktoken(spark, sample_dir, sample_texts, content):
    reference = build_tiktoken_encoding(content)
    expected = {}
    for doc_id, text in sample_texts.items():
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected[doc_id] = (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    result_df = queries.byte_pair_round_trip(spark, sample_dir)
    assert result_df.dtypes[1] == ("n_tokens", "bigint")
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, tokenizer_dir, name):
    characters = (
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        None,
        "",
        " ",
        "it's  they'LL\r\n\n \x1c\x85 x ",
        "<|endoftext|>",
        "😀👩‍👧 長い文 ½٣",
        "a" * 20_001,
    ]
    texts += [
        " " * 3000 + "-" * 3001,
        prose.text(200_000, 0),
        "".join(f"{char}'s a{char}1" for char in characters),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    model = BytePairModel.load(spark, f"file:{tokenizer_dir}/{name}")
    reference = build_tiktoken_encoding(Path(tokenizer_dir, name).read_bytes())
    encoded_df = encode_byte_pairs(
        prose.documents(spark, rows, "ids", "decoded", "other.name"), model
    )
    actual = decode_byte_pairs(encoded_df, model).collect()
    assert [(row.doc_id, row["other.name"]) for row in actual] == [
        (doc_id, "extra") for doc_id, _ in rows
    ]
    assert all(
        row.ids == reference.encode_ordinary(row.text or "")
        and row.decoded == (row.text or "")
        for row in actual
    )


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1)),
)
def test_encoding_matches_tiktoken_for_arbitrary_ranks(merged_tokens, pieces):
    # In these synthetic vocabularies, a token may rank ahead of its sub-tokens or have no valid merge pair.
    content = build_rank_file(
        [*BYTE_TOKENS, *(token.encode() for token in merged_tokens)]
    )
    model = BytePairModel(content)
    reference = build_tiktoken_encoding(content, ".+")
    for piece in (*pieces, *merged_tokens, "".join(merged_tokens)):
        assert np.frombuffer(
            model.encode_piece(piece.encode()), "<u4"
        ).tolist() == reference.encode_ordinary(piece)


def test_lookahead_and_transition_table_stay_bounded(model):
    rng = random.Random(0)
    transducer = LazyTransducer(model.read_byte, most_moves=50)
    for piece in (
        b"a" * 3000,
        b"ab" * 1500,
        b"." * 3000,
        bytes(rng.choices(b"etaoinsh", k=3000)),
    ):
        hypotheses, emitted = INITIAL_HYPOTHESES, b""
        for byte in piece:
            output, hypotheses = transducer.run(hypotheses, [byte])
            emitted += output
            assert len(b"".join(hypotheses[-1])) <= 64 and transducer.known_moves <= 50
        assert model.encode_piece(piece).startswith(emitted)


@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
        )
    ),
    st.integers(1, 4),
)
def test_decode_stream_matches_full_decoding_for_any_chunk_size(ids, chunk_size):
    decoded = BytePairModel(build_rank_file(BYTE_TOKENS)).decode_stream(
        batched(ids, chunk_size)
    )
    assert "".join(decoded) == bytes(ids).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_byte():
    chunks = ([byte] for byte in "a€".encode())
    assert list(BytePairModel(build_rank_file(BYTE_TOKENS)).decode_stream(chunks)) == [
        "a",
        "",
        "",
        "€",
    ]


def test_decodes_null_unknown_and_packed_ids(spark):
    model = BytePairModel(build_rank_file(BYTE_TOKENS))
    array_df = spark.createDataFrame(
        [(None,), ([],), ([97, None, 999, -5, 0xC3],)], "ids array<long>"
    )
    assert [row.decoded for row in decode_byte_pairs(array_df, model).collect()] == [
        "",
        "",
        "a" + "�" * 4,
    ]
    packed_df = encode_byte_pairs(
        prose.documents(spark, [(1, "né"), (2, None)]), model, packed=True
    )
    assert [row.decoded for row in decode_byte_pairs(packed_df, model).collect()] == [
        "né",
        "",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairModel(build_rank_file(BYTE_TOKENS[1:]))


def test_empty_input_returns_no_rows(spark, model):
    assert (
        encode_byte_pairs(
            prose.documents(spark, []), model, with_decoded=True
        ).collect()
        == []
    )

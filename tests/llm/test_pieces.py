import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from footfall.llm import queries
from footfall.llm.piece_codec import decode_pieces, encode_pieces
from footfall.llm.piece_lattice import segment_words
from footfall.llm.piece_model import SPACE_SYMBOL, PieceModel
from tests.llm import prose


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes()


def build_random_model(model_type, seed):
    """Build a model with randomly chosen and scored pieces over a, b and c. Many tie or outscore their substrings."""
    rng, proto = random.Random(seed), ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product(f"{SPACE_SYMBOL}abc", *["abc"] * (size - 1))
    ]
    for piece in [
        *f"{SPACE_SYMBOL}abc",
        *(piece for piece in multi_char_pieces if rng.random() < 0.7),
    ]:
        proto.pieces.add(piece=piece, score=-rng.randint(1, 25))
    return proto


def encode_texts(spark, serialized_model, texts, **options):
    encoded_df = encode_pieces(
        prose.documents(spark, enumerate(texts)),
        PieceModel(serialized_model),
        **options,
    )
    return encoded_df.toArrow().sort_by("doc_id")


def test_sample_ids_match_sentencepiece(spark, sample_dir, sample_texts, bpe):
    reference = SentencePieceProcessor(model_proto=bpe)
    actual = queries.piece_ids(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in actual} == {
        doc_id: reference.encode(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


def test_edge_case_text_ids_match_sentencepiece(spark, bpe):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=bpe)
    fragments = [*"aaeeinst    --==\n\r\t\x00é語😀\U0010ffff01", "<s>", SPACE_SYMBOL]
    fragments += map(reference.id_to_piece, range(300, 32000, 997))
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1000)]
    texts += [
        char * count + "x"
        for char in " -=a"
        for count in (*range(1, 40), 126, 127, 128, 129)
    ]
    texts += ["er" * 300_000, "many words " * 200_000]
    actual = encode_texts(spark, bpe, texts, with_decoded=True, block_bytes=1)
    assert actual["ids"].to_pylist() == reference.encode(texts)
    assert actual["decoded"].to_pylist() == [
        text.replace(SPACE_SYMBOL, " ") for text in texts
    ]


@pytest.mark.parametrize(
    ("method", "seed"),
    [(TrainerSpec.BPE, 1), (TrainerSpec.BPE, 2), (TrainerSpec.UNIGRAM, 3)],
)
def test_random_model_ids_match_sentencepiece(spark, method, seed):
    rng = random.Random(seed)
    serialized_model = build_random_model(method, seed).SerializeToString()
    texts = [
        "".join(rng.choices("abc xy", [9, 9, 9, 2, 1, 1], k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    reference = SentencePieceProcessor(model_proto=serialized_model)
    actual = encode_texts(
        spark, serialized_model, [*texts, "abc" * 100], with_decoded=True
    )
    assert actual["ids"].to_pylist() == reference.encode([*texts, "abc" * 100])
    assert actual["decoded"].to_pylist() == [
        reference.decode(ids) for ids in actual["ids"].to_pylist()
    ]


def test_lattice_plan_has_no_python_udfs_or_extra_shuffles(spark, bpe):
    words_df = spark.createDataFrame([("word",)], "word string").repartition(2, "word")
    plan = (
        segment_words(words_df, PieceModel(bpe), ["word"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_encode_handles_null_empty_and_duplicate_rows(spark):
    model = PieceModel(build_random_model(TrainerSpec.BPE, 1).SerializeToString())
    rows = [(1, None), (2, ""), (None, "x"), (3, "x"), (3, "x")]
    documents_df = prose.documents(spark, rows, "ids", "word", "kept")
    encoded_df = encode_pieces(documents_df, model, keep=["doc_id", "ids", "word"])
    assert encoded_df.columns == ["doc_id", "word", "ids"]
    expected = {
        (1, "extra"): 1,
        (2, "extra"): 1,
        (None, "extra", 1, 0): 1,
        (3, "extra", 1, 0): 2,
    }
    assert (
        Counter((row.doc_id, row.word, *row.ids) for row in encoded_df.collect())
        == expected
    )
    assert encode_pieces(prose.documents(spark, []), model).collect() == []


def test_decode_handles_special_and_invalid_ids(spark, bpe):
    reference = SentencePieceProcessor(model_proto=bpe)
    valid_ids = [
        [],
        [1, *reference.encode(" two  spaces\n😀"), 2],
        [0],
        [reference.piece_to_id("<0xFF>")],
        [1],
    ]
    invalid_ids = [None, [None, -1, 32000]]
    ids_df = spark.createDataFrame(
        [(ids, "old") for ids in valid_ids + invalid_ids],
        "ids array<int>, decoded string",
    )
    actual = [row.decoded for row in decode_pieces(ids_df, PieceModel(bpe)).collect()]
    assert actual == [reference.decode(ids) for ids in [*valid_ids, [], [0, 0, 0]]]


def test_rejects_user_defined_pieces():
    proto = build_random_model(TrainerSpec.BPE, 1)
    proto.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError):
        PieceModel(proto.SerializeToString())

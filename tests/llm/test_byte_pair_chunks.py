"""Tests for decoding chunked token IDs. All texts and malformed byte sequences are synthetic."""

import json
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from footfall.llm.byte_pair_chunks import decode_chunks
from footfall.llm.byte_pair_model import BytePairModel
from tests.llm.test_byte_pairs import BYTE_TOKENS, build_rank_file

SCHEMA = "doc_id long, start int, ids array<int>, last boolean"


@pytest.fixture(scope="module")
def bytewise():
    return BytePairModel(build_rank_file(BYTE_TOKENS))


def cut(doc_id, ids, rng):
    boundaries = [
        0,
        *sorted(rng.choices(range(len(ids) + 1), k=len(ids) // 2)),
        len(ids),
    ]
    spans = list(pairwise(boundaries))
    return [
        (doc_id, start, ids[start:end], chunk_number == len(spans))
        for chunk_number, (start, end) in enumerate(spans, 1)
    ]


def join_decoded_chunks(decoded_df):
    texts = defaultdict(str)
    for doc_id, _, text in sorted(decoded_df.collect()):
        texts[doc_id] += text
    return texts


def test_chunked_decoding_matches_full_decoding_for_arbitrary_bytes(spark, bytewise):
    rng = random.Random(0)
    alphabet = b"a\x80\x80\x8f\x90\x9f\xa0\xbf\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
    ids_by_doc = {
        doc_id: rng.choices(alphabet, k=rng.randrange(30)) for doc_id in range(500)
    }
    ids_by_doc[500] = rng.choices(alphabet, k=20_000)
    chunks = [
        chunk for doc_id, ids in ids_by_doc.items() for chunk in cut(doc_id, ids, rng)
    ]
    chunks += rng.sample(chunks, 300)
    rng.shuffle(chunks)
    actual = join_decoded_chunks(
        decode_chunks(spark.createDataFrame(chunks, SCHEMA), bytewise)
    )
    assert actual == {
        doc_id: bytes(ids).decode(errors="replace")
        for doc_id, ids in ids_by_doc.items()
    }


def test_round_trip_with_real_vocabulary(spark, tokenizer_dir):
    model = BytePairModel.load(
        spark, f"file:{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    )
    text = "Grüße 😀👩‍👧 長い文 龘𠀀 ½٣ " * 40
    ids = np.frombuffer(model.encode_piece(text.encode()), "<u4").tolist()
    assert join_decoded_chunks(
        decode_chunks(
            spark.createDataFrame(cut(1, ids, random.Random(1)), SCHEMA), model
        )
    ) == {1: text}


def test_handles_edge_case_rows(spark, bytewise):
    rows = [
        (1, 0, None, True),
        (2, 0, [], False),
        (3, None, [97], True),
        (None, 0, [97, None, 999, 0xC3], None),
    ]
    rows += [(None, 4, [], True), (4, 0, [97], False), (4, 2, [99], True)]
    chunks = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' as decoded", "'extra' as before_1"
    )
    actual = set(map(tuple, decode_chunks(chunks, bytewise).collect()))
    assert actual == {(1, 0, ""), (None, 0, "a��"), (None, 4, "�"), (4, 0, "a")}
    assert decode_chunks(chunks.limit(0), bytewise).collect() == []


def test_stream_buffers_out_of_order_chunk_across_restart_and_evicts_expired_state(
    spark, bytewise, tmp_path
):
    def run_stream(file_name, *chunks):
        lines = (
            json.dumps(dict(zip(("doc_id", "start", "ids", "last", "asked"), chunk)))
            for chunk in chunks
        )
        (tmp_path / "in" / file_name).write_text("\n".join(lines))
        stream = spark.readStream.schema(f"{SCHEMA}, asked timestamp").json(
            str(tmp_path / "in")
        )
        decoded_df = decode_chunks(
            stream.withWatermark("asked", "1 hour"), bytewise, ["doc_id", "asked"]
        )
        output_rows = []
        query = (
            decoded_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .foreachBatch(lambda batch, _: output_rows.extend(batch.collect()))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state_row_count = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        return (
            sorted((row.doc_id, row.start, row.decoded) for row in output_rows),
            state_row_count,
        )

    (tmp_path / "in").mkdir()
    ids = list("a😀b".encode())
    monday = "2025-04-07T12:00:00Z"
    friday = "2025-04-11T12:00:00Z"
    assert run_stream(
        "first", (1, 0, ids[:3], False, monday), (1, 4, ids[4:], True, monday)
    )[0] == [(1, 0, "a")]
    output_rows, state_row_count = run_stream(
        "second", (1, 3, ids[3:4], False, monday), (2, 0, [99], True, friday)
    )
    assert output_rows == [(1, 3, ""), (1, 4, "😀b"), (2, 0, "c")]
    assert state_row_count == 4

import math

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import frames, queries, segment_boxes, top_k
from tests.llm import prose


def brute_force_top_k(query_vectors, candidate_vectors, k, metric="inner_product"):
    ids = list(candidate_vectors)
    matrix = np.array(list(candidate_vectors.values()))
    for query_id, query in sorted(query_vectors.items()):
        scores = (
            matrix @ query
            if metric == "inner_product"
            else -((matrix - query) ** 2).sum(axis=1)
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, scores.tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in sample_rows("embeddings")
    }
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_top_k(query_vectors, vectors, 5)
    )


@pytest.mark.parametrize(
    ("metric", "kind"),
    [("inner_product", "long"), ("euclidean", "long"), ("euclidean", "double")],
)
def test_handles_ties_and_duplicate_vectors_across_blocks(spark, metric, kind):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 9)).astype(kind)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 900, 20)}
    input_dfs = table(spark, query_vectors.items(), kind), table(
        spark, vectors.items(), kind
    )
    result_df = top_k.top_k(
        *input_dfs, 7, metric, queries_per_block=16, candidates_per_block=400
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_top_k(query_vectors, vectors, 7, metric)
    )


def test_finer_segments_give_tighter_bounds():
    vectors = np.random.default_rng(1).normal(size=(30, 67))
    bounds = [
        level @ level.T for level in segment_boxes.compute_segment_summaries(vectors)
    ] + [vectors @ vectors.T]
    assert len(bounds) == 4 and all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_smooth_vectors_need_few_exact_scores(monkeypatch):
    unpruned_pairs, original_fn = [], top_k._survivors
    monkeypatch.setattr(
        top_k,
        "_survivors",
        lambda *args: unpruned_pairs.append(original_fn(*args)) or unpruned_pairs[-1],
    )
    random_walks = np.random.default_rng(2).integers(-9, 10, (4000, 64)).cumsum(axis=1)
    vectors = pa.table({"vec_id": range(4000), "embedding": random_walks.tolist()})
    assert len(top_k._search_block(vectors[:50], vectors, 5, "euclidean", True)) == 250
    assert sum(len(rows) for rows, _ in unpruned_pairs) < 0.05 * 50 * 4000


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_prunes_most_blocks_for_smooth_vectors_and_stays_exact(
    spark, monkeypatch, metric
):
    calls, original_fn = [], top_k._meetings

    def record_block_pairs(probes_df, candidates_df, store):
        pairs = {
            (row.party, block) for row in probes_df.collect() for block in row.blocks
        }
        calls.append((pairs, candidates_df.select("block").distinct().count()))
        return original_fn(probes_df, candidates_df, store)

    monkeypatch.setattr(top_k, "_meetings", record_block_pairs)
    rng = np.random.default_rng(3)
    random_walks = rng.integers(-9, 10, (6000, 32)).cumsum(axis=1) + rng.integers(
        -300, 300, (6000, 1)
    )
    vectors = dict(enumerate(random_walks.tolist()))
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 6000, 20)}
    input_dfs = table(spark, query_vectors.items()), table(spark, vectors.items())
    result_df = top_k.top_k(
        *input_dfs, 5, metric, queries_per_block=24, candidates_per_block=128
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_top_k(query_vectors, vectors, 5, metric)
    )
    (first_pass_pairs, n_blocks), (second_pass_pairs, _) = calls
    assert len(first_pass_pairs | second_pass_pairs) < 0.25 * n_blocks * len(
        {query_block for query_block, _ in first_pass_pairs}
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_ragged_vectors_in_blocks_smaller_than_k_with_broadcast_disabled(
    spark, monkeypatch, metric
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(top_k, "_TILE_COLUMNS", 16)
    monkeypatch.setattr(top_k, "_TILE_ROWS", 1)
    rng = np.random.default_rng(4)
    rows = [
        (vec_id, rng.integers(-3, 4, rng.integers(0, 13)).tolist())
        for vec_id in range(160)
    ]
    padded = {vec_id: vector + [0] * (12 - len(vector)) for vec_id, vector in rows}
    result_df = top_k.top_k(
        table(spark, rows[:9]), table(spark, rows), 4, metric, candidates_per_block=6
    )
    expected = brute_force_top_k(
        {vec_id: padded[vec_id] for vec_id in range(9)}, padded, 4, metric
    )
    assert sorted(map(tuple, result_df.collect())) == list(expected)


def test_candidate_with_bound_below_int64_min_is_not_pruned(spark):
    large_value = 1 << 61
    result_df = top_k.top_k(
        table(spark, [(0, [large_value, large_value])]),
        table(spark, [(1, [-large_value, -large_value])]),
        1,
    )
    assert result_df.collect() == [(0, 1, 1, 1 - 2**63)]


def test_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [1.0]),
        (2, []),
        (3, [-0.001, 0.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (50, None),
        (100, [1.0, None]),
        (150, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
        (5, [3e38, 1.0]),
    ]
    prose.with_extra_columns(table(spark, rows, "float"), "row", "score").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 1, 65536),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_component_outside_int64_range_is_scored_exactly(spark, tmp_path):
    rows = [
        (0, [0.0, 1.0, 1.0, -1.0]),
        (1, [1e17, 1.0]),
        (2, [0.0, 0.5, 3e38, 3e38]),
        (3, [1.0, 0.25]),
    ]
    table(spark, rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 65536),
        (0, 2, 2, 32768),
        (0, 3, 3, 16384),
    ]


def test_scores_beyond_double_precision_are_exact(spark):
    large_value = 1 << 29
    candidates_df = table(
        spark, [(vec_id, [large_value, vec_id]) for vec_id in range(1, 30)]
    )
    assert top_k.top_k(
        table(spark, [(0, [large_value, 1])]), candidates_df, 1
    ).collect() == [(0, 1, 29, large_value * large_value + 29)]


@pytest.mark.parametrize("per_block", [1, 8192])
def test_large_vectors_are_ranked_and_only_overflowing_scores_saturate(
    spark, per_block
):
    large_value, int64_max = 1 << 61, (1 << 63) - 1
    candidates_df = table(
        spark,
        [
            (1, [large_value, -large_value, 7]),
            (2, [large_value, large_value]),
            (3, [-large_value]),
            (4, [1, 1]),
        ],
    )
    result_df = top_k.top_k(
        table(spark, [(0, [large_value, large_value, 1])]),
        candidates_df,
        9,
        candidates_per_block=per_block,
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (2, int64_max),
        (4, 2 * large_value),
        (1, 7),
        (3, -int64_max),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    assert (
        top_k.top_k(empty_df, single_row_df, 3).collect()
        == top_k.top_k(single_row_df, empty_df, 3).collect()
        == []
    )
    assert (
        top_k.top_k(empty_df, single_row_df, 3, candidates_per_block=1).collect() == []
    )

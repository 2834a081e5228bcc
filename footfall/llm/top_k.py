"""Exact nearest neighbour search, pruned using per-segment means and deviations at increasing resolutions.

Vectors with similar statistics are grouped into blocks. Each query first searches the block with the highest estimated
score, whose k-th best score becomes the pruning threshold (``floor``). It then searches only the blocks whose bounding
box can reach that threshold. Within a block, coarse-to-fine summaries prune individual candidates, and only the
remaining ones are scored exactly.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from footfall.llm.arrays import (
    bounds,
    get_list_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)
from footfall.llm.frames import broadcast_or_salted_join
from footfall.llm.segment_boxes import (
    ROUNDING_MARGIN,
    Cells,
    Metric,
    compute_bounding_boxes,
    compute_score_upper_bounds,
    estimate_box_scores,
    compute_signatures,
    compute_segment_summaries,
)
from footfall.tasks import distribute_package
from footfall.workspace import Materializer, materialize, scratch_tables

_MAX_SQUARED_NORM = 1e300
_MAX_LONG = (1 << 63) - 1
_EXACT_IN_DOUBLES = 1 << 52
_TILE_ROWS = 2048
_TILE_COLUMNS = 1024
_CANDIDATES_AT_ONCE = 256
# A dense matrix product is faster than gathering individual pairs when more than this fraction of pairs remains.
_DENSE_SHARE = 1 / 32
_COMPONENTS_AT_ONCE = 1 << 18


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_same_id: bool = True,
    queries_per_block: int = 2048,
    candidates_per_block: int = 8192,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for the top ``k`` candidates of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product or the
    negated squared distance. It is an exact long if both inputs have integer embeddings, or if ``whole_numbers`` is set
    for integers of any magnitude stored as doubles. Ties are broken by the smaller id. Each pair of query block and
    candidate block runs in its own task, and is skipped if the score bounds rule it out for all of its queries. Neither
    input is broadcast.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm is not finite. Scores that
    overflow a long are clamped to +/-(2^63 - 1). Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the vector that sorts first. A query returns fewer than ``k`` rows if there are fewer candidates, and the result is
    empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean."
        )
    distribute_package(queries.sparkSession)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    schema = (
        f"query_id long, vec_id long, score {'long' if whole_numbers else numeric_type}"
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table, candidate_table, k, metric, exclude_same_id, whole_numbers
        )

    with scratch_tables(queries.sparkSession) as store:
        queries, candidates = (
            store(_filter_valid_vectors(df, numeric_type))
            for df in (queries, candidates)
        )
        if candidates.count() < candidates_per_block:
            # All candidates fit in one block, so there are no blocks to prune.
            return materialize(
                _select_top_k(
                    _apply_tiled(queries, candidates, "vec_id", search, schema), k
                )
            )
        cells = Cells.fit(candidates, candidates_per_block)
        queries = cells.in_blocks(queries, queries_per_block, store).withColumnRenamed(
            "block", "party"
        )
        candidates = cells.in_blocks(candidates, candidates_per_block, store)
        boxes = store(compute_bounding_boxes(candidates, cells.width))

        assignments = store(_assign_initial_blocks(queries, boxes, cells.width, metric))
        initial_matches = store(
            _meetings(assignments, candidates, store).applyInArrow(search, schema)
        )
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score
        )
        assignments = store(
            _assign_remaining_blocks(
                assignments.join(thresholds, "vec_id", "left"),
                boxes,
                cells.width,
                metric,
            )
        )
        return materialize(
            _select_top_k(
                initial_matches.union(
                    _meetings(assignments, candidates, store).applyInArrow(
                        search, schema
                    )
                ),
                k,
            )
        )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return (
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{numeric_type}>"),
        )
        .where(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _assign_initial_blocks(
    queries: DataFrame, boxes: DataFrame, width: int, metric: Metric
) -> DataFrame:
    """Add a ``blocks`` array column containing only the block with the highest estimated score for each query."""

    def select_best_block(query_table: pa.Table, box_table: pa.Table) -> pa.Table:
        estimated_scores = estimate_box_scores(
            compute_signatures(query_table["embedding"].combine_chunks(), width),
            box_table,
            metric,
        )
        selected_blocks = to_list_array(
            box_table["block"].to_numpy()[estimated_scores.argmax(axis=1)],
            np.arange(len(query_table) + 1),
        )
        return query_table.append_column("blocks", selected_blocks).append_column(
            "promise", pa.array(estimated_scores.max(axis=1))
        )

    best_per_tile = _apply_tiled(
        queries,
        boxes,
        "block",
        select_best_block,
        f"{queries.schema.toDDL()}, blocks array<long>, promise double",
    )
    best = F.max_by(F.struct(*queries.columns, "blocks"), F.struct("promise", "blocks"))
    return best_per_tile.groupBy("vec_id").agg(best.alias("best")).select("best.*")


def _assign_remaining_blocks(
    queries: DataFrame, boxes: DataFrame, width: int, metric: Metric
) -> DataFrame:
    """Replace ``blocks`` with the unsearched blocks whose score upper bound reaches the query's ``floor``."""

    def select_remaining_blocks(query_table: pa.Table, box_table: pa.Table) -> pa.Table:
        upper_bounds = compute_score_upper_bounds(
            compute_signatures(query_table["embedding"].combine_chunks(), width),
            box_table,
            metric,
        )
        blocks = box_table["block"].to_numpy()
        searched_blocks = query_table["blocks"].combine_chunks().flatten().to_numpy()
        needs_search = (
            upper_bounds
            >= _to_float_thresholds(_exclusive_thresholds(query_table["floor"]))[
                :, None
            ]
        ) & (blocks != searched_blocks[:, None])
        selected_blocks = to_list_array(
            blocks[np.nonzero(needs_search)[1]], bounds(needs_search.sum(axis=1))
        )
        return query_table.set_column(
            query_table.column_names.index("blocks"), "blocks", selected_blocks
        ).filter(needs_search.any(axis=1))

    return _apply_tiled(
        queries, boxes, "block", select_remaining_blocks, queries.schema.toDDL()
    )


def _apply_tiled(
    queries: DataFrame,
    others: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the cross product of ``queries`` and ``others`` (keyed by ``key``) in tiles of bounded size."""
    n_tile_rows = queries.count() // _TILE_ROWS + 1
    n_tile_columns = others.count() // _TILE_COLUMNS + 1
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def hash_to_bucket(column: str, n_buckets: int) -> Column:
        return F.pmod(F.hash(column), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def apply_to_tile(query_table: pa.Table, other_table: pa.Table) -> pa.Table:
        return (
            func(query_table.drop_columns(["row", "column"]), other_table)
            if len(query_table) and len(other_table)
            else empty_result
        )

    tiled_queries = queries.select(
        "*",
        hash_to_bucket("vec_id", n_tile_rows).alias("row"),
        explode_buckets(n_tile_columns).alias("column"),
    )
    tiled_others = others.select(
        "*",
        explode_buckets(n_tile_rows).alias("row"),
        hash_to_bucket(key, n_tile_columns).alias("column"),
    )
    return (
        tiled_queries.groupBy("row", "column")
        .cogroup(tiled_others.groupBy("row", "column"))
        .applyInArrow(apply_to_tile, schema)
    )


def _meetings(
    visits: DataFrame, candidates: DataFrame, store: Materializer
) -> PandasCogroupedOps:
    """Cogroup each candidate block with its assigned queries, per query block (``party``).

    Candidate blocks with no assigned queries are dropped.
    """
    exploded_queries = visits.withColumn("block", F.explode("blocks")).drop("blocks")
    block_mapping = store(
        exploded_queries.groupBy("block").agg(F.collect_set("party").alias("parties"))
    )
    replicated_candidates = broadcast_or_salted_join(
        candidates,
        block_mapping,
        ["block"],
        8 * F.size("parties") + 32,
        F.size("parties") / 16,
    )
    replicated_candidates = replicated_candidates.withColumn(
        "party", F.explode("parties")
    ).drop("parties")
    return exploded_queries.groupBy("party", "block").cogroup(
        replicated_candidates.groupBy("party", "block")
    )


def _exclusive_thresholds(inclusive_thresholds: pa.ChunkedArray) -> np.ndarray:
    """Convert inclusive thresholds to exclusive ones, since a tied candidate can still win on id. Null is unbounded."""
    if pa.types.is_integer(inclusive_thresholds.type):
        return inclusive_thresholds.fill_null(-_MAX_LONG).to_numpy() - 1
    return np.nextafter(inclusive_thresholds.fill_null(-np.inf).to_numpy(), -np.inf)


def _to_float_thresholds(to_beat: np.ndarray) -> np.ndarray:
    """Convert thresholds to doubles. The minimum long becomes -inf, as every clamped integer score exceeds it."""
    return (
        to_beat
        if to_beat.dtype.kind == "f"
        else np.where(to_beat < -_MAX_LONG, -np.inf, to_beat)
    )


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment summaries."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int, whole_numbers: bool) -> "_Block":
        table = table.sort_by("vec_id")
        embeddings = table["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        vectors = np.zeros((len(table), width), components.dtype)
        vectors[np.arange(width) < np.diff(get_list_offsets(embeddings))[:, None]] = (
            components
        )
        norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        if whole_numbers:
            fits_int64 = norms.max(initial=0) < _MAX_LONG**2 / 4
            vectors = (
                vectors.astype(np.int64)
                if fits_int64
                else np.frompyfunc(int, 1, 1)(vectors)
            )
        return cls(
            table["vec_id"].to_numpy(),
            vectors,
            norms,
            compute_segment_summaries(vectors),
        )

    def __getitem__(self, rows: slice) -> "_Block":
        return _Block(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            [level[rows] for level in self.summaries],
        )


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    metric: Metric,
    exclude_same_id: bool,
    whole_numbers: bool = False,
) -> pa.Table:
    """Return each query's top ``k`` candidates in one block, excluding scores below its ``floor`` if it has one.

    Candidates are scanned in ascending id order, so one that only ties the current k-th best score can be discarded.
    """
    lengths = (
        np.diff(get_list_offsets(table["embedding"].combine_chunks()))
        for table in (query_table, candidate_table)
    )
    width = max(table_lengths.max(initial=1) for table_lengths in lengths)
    queries, candidates = (
        _Block.of(table, width, whole_numbers)
        for table in (query_table, candidate_table)
    )
    score_dtype = np.dtype(np.int64) if whole_numbers else queries.vectors.dtype
    thresholds = np.full(
        len(query_table),
        np.iinfo(score_dtype).min if score_dtype.kind == "i" else -np.inf,
        score_dtype,
    )
    if "floor" in query_table.column_names:
        thresholds = _exclusive_thresholds(
            query_table.select(["vec_id", "floor"]).sort_by("vec_id")["floor"]
        )
    query_indices, vec_ids, scores = (
        np.empty(0, np.intp),
        np.empty(0, np.int64),
        np.empty(0, score_dtype),
    )

    start, batch_size = 0, k + 1
    while start < len(candidate_table):
        batch = candidates[start : start + batch_size]
        start = start + batch_size
        batch_size = min(2 * batch_size, _CANDIDATES_AT_ONCE)
        rows, columns = _survivors(
            queries, batch, _to_float_thresholds(thresholds), metric
        )
        exact_scores = _scores(queries, batch, rows, columns, metric)
        is_better = exact_scores > thresholds[rows]
        if exclude_same_id:
            is_better &= queries.ids[rows] != batch.ids[columns]

        query_indices = np.concatenate([query_indices, rows[is_better]])
        vec_ids, scores = np.concatenate(
            [vec_ids, batch.ids[columns[is_better]]]
        ), np.concatenate([scores, exact_scores[is_better]])
        order = np.lexsort([-scores, query_indices])
        ranks = concat_ranges(1, np.diff(find_run_offsets(query_indices[order])))
        thresholds[query_indices[order[ranks == k]]] = scores[order[ranks == k]]
        query_indices, vec_ids, scores = (
            values[order[ranks <= k]] for values in (query_indices, vec_ids, scores)
        )
    return pa.table(
        {"query_id": queries.ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def _survivors(
    queries: _Block, candidates: _Block, to_beat: np.ndarray, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) index pairs whose score upper bound reaches the threshold at every resolution."""
    norm_sums = queries.norms[:, None] + candidates.norms
    min_dot_products = (
        (to_beat[:, None] + norm_sums) / 2
        if metric == "euclidean"
        else to_beat[:, None]
    )
    min_dot_products = min_dot_products - ROUNDING_MARGIN * norm_sums
    keep_mask = np.ones(min_dot_products.shape, bool)
    for query_summary, candidate_summary in zip(
        queries.summaries, candidates.summaries
    ):
        if np.count_nonzero(keep_mask) > _DENSE_SHARE * keep_mask.size:
            keep_mask &= query_summary @ candidate_summary.T >= min_dot_products
        else:
            pairs = np.nonzero(keep_mask)
            keep_mask[pairs] = (
                _paired_dot_products(query_summary, candidate_summary, *pairs)
                >= min_dot_products[pairs]
            )
    return np.nonzero(keep_mask)


def _scores(
    queries: _Block,
    candidates: _Block,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Compute exact scores for the given pairs, using arbitrary-precision integers if int64 could overflow."""
    left, right = queries.vectors, candidates.vectors
    is_integral = left.dtype.kind != "f"
    max_norm_sum = queries.norms.max(initial=0) + candidates.norms.max()
    if may_overflow := is_integral and max_norm_sum > _MAX_LONG / 4:
        left = left.astype(object)
        right = right.astype(object)
    if (
        is_integral
        and max_norm_sum < _EXACT_IN_DOUBLES
        and len(rows) > _DENSE_SHARE * len(left) * len(right)
    ):
        scores = (left.astype(np.float64) @ right.astype(np.float64).T)[
            rows, columns
        ].astype(np.int64)
    else:
        scores = _paired_dot_products(left, right, rows, columns)
    if metric == "euclidean":
        scores = (
            2 * scores
            - (left * left).sum(axis=1)[rows]
            - (right * right).sum(axis=1)[columns]
        )
    return (
        scores.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64) if may_overflow else scores
    )


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = _COMPONENTS_AT_ONCE // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
    return products

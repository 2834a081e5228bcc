"""Optimal segmentation of words into pieces, in pure Spark SQL.

Joining a word's substrings to the piece table gives the edges of its lattice. The Viterbi algorithm folds over them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.piece_model import POSITION_UNIT, PieceModel
from footfall.primitives.frames import with_pushdown_barrier

# Sentinel at the end of every merge list, so that a path that stops merging sorts after one that continues.
_MAX_COST = (1 << 63) - 1


def segment_words(
    words: DataFrame, model: PieceModel, key_cols: list[str]
) -> DataFrame:
    """Add the piece ``ids`` of each ``word``, which must have 1 to ``MAX_POSITION`` characters.

    ``key_cols`` must identify a row and include the word. No shuffle occurs if the input is already partitioned by them.
    """
    value_cols = [name for name in words.columns if name not in key_cols]
    edges = _build_lattice_edges(words, model)
    # Keep the non-key columns on the first edge only, to avoid copying them for every edge.
    is_first_edge = F.col("stop") == 1
    grouped_edges = edges.select(
        *key_cols,
        F.struct("stop", "start", "id", "cost").alias("edge"),
        *(F.when(is_first_edge, F.col(name)).alias(name) for name in value_cols),
    ).groupBy(*key_cols)
    lattices = grouped_edges.agg(
        F.sort_array(F.collect_list("edge")).alias("edges"),
        *(F.first(name, ignorenulls=True).alias(name) for name in value_cols),
    )
    paths = with_pushdown_barrier(
        lattices.select(*words.columns, _viterbi(F.col("edges"), model).alias("ids")),
        "ids",
    )
    return paths.withColumn("ids", _apply_byte_fallback(F.col("ids"), model))


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return an edge for each substring that is a piece, and one with id ``-1 - code_point`` per unknown character."""
    # Safe to broadcast: a model's vocabulary is fixed and at most a few megabytes.
    pieces = F.broadcast(words.sparkSession.createDataFrame(model.piece_table()))
    start = F.col("start")
    stop = F.col("stop")
    size = F.col("size")
    substrings = (
        with_pushdown_barrier(words.withColumn("size", F.length("word")), "size")
        .withColumn("stop", F.explode(F.sequence(F.lit(1), size)))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(stop - model.longest_piece, F.lit(0)), stop - 1)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, stop - start))
    )
    unknown_cost = (
        F.array().cast("array<long>") if model.is_bpe else F.lit(model.unknown_cost)
    )
    return (
        substrings.join(pieces, "piece", "left")
        .filter(F.col("id").isNotNull() | (stop - start == 1))
        .withColumns(
            {
                "id": F.coalesce("id", -1 - F.ascii("piece")),
                "cost": F.coalesce("cost", unknown_cost),
            }
        )
    )


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the ids on the lowest-cost path through edges sorted by end position. Ties go to the longer last piece.

    The fold state holds the ``best`` step into each position so far, and the best candidate (``offer``) for the next.
    """

    def add_edge_cost(cost: Column, edge: Column) -> Column:
        if not model.is_bpe:
            return cost + edge["cost"]
        shift = edge["start"].cast("long") * POSITION_UNIT
        merges = F.aggregate(
            edge["cost"], cost, lambda acc, key: F.array_append(acc, key + shift)
        )
        return F.when(F.size(edge["cost"]) == 0, cost).otherwise(F.sort_array(merges))

    def relax(state: Column, edge: Column) -> Column:
        best = state["best"]
        step = F.struct(
            add_edge_cost(F.get(best, edge["start"])["cost"], edge).alias("cost"),
            edge["start"],
            edge["id"],
        )
        candidate = F.least(state["offer"], step)
        # The single-character edge is the last one into its position, so it finalises that position.
        finalised = F.struct(
            F.array_append(best, candidate).alias("best"),
            F.lit(None).cast(step_type).alias("offer"),
        )
        pending = F.struct(best.alias("best"), candidate.alias("offer"))
        return F.when(edge["stop"] - edge["start"] == 1, finalised).otherwise(pending)

    step_type = (
        f"struct<cost {'array<long>' if model.is_bpe else 'double'}, start int, id int>"
    )
    initial_step = F.struct(
        F.array(F.lit(_MAX_COST)) if model.is_bpe else F.lit(0.0), F.lit(0), F.lit(0)
    )
    initial_state = F.struct(F.array(initial_step), F.lit(None)).cast(
        f"struct<best array<{step_type}>, offer {step_type}>"
    )
    return F.aggregate(
        edges, initial_state, relax, lambda state: _backtrack(state["best"])
    )


def _backtrack(best_steps: Column) -> Column:
    def step_back(path: Column, _: Column) -> Column:
        step = F.get(best_steps, path["place"])
        extended_path = F.struct(
            step["start"].alias("place"),
            F.array_prepend(path["ids"], step["id"]).alias("ids"),
        )
        return F.when(path["place"] == 0, path).otherwise(extended_path)

    initial_path = F.struct(F.size(best_steps) - 1, F.array()).cast(
        "struct<place int, ids array<int>>"
    )
    return F.aggregate(best_steps, initial_path, step_back, lambda path: path["ids"])


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    """Replace each negative id with the UTF-8 byte pieces of its code point, or with the unknown id."""

    def fallback_ids(code_point: Column) -> Column:
        if model.first_byte_id is None:
            return F.array(F.lit(model.unknown_id))

        def utf8_byte_ids(num_bytes: int, lead_prefix: int) -> Column:
            continuation_bytes = (
                F.shiftright(code_point, 6 * i) % 64 + 0x80
                for i in reversed(range(num_bytes - 1))
            )
            byte_values = [
                F.shiftright(code_point, 6 * (num_bytes - 1)) + lead_prefix,
                *continuation_bytes,
            ]
            return F.array(*(value + model.first_byte_id for value in byte_values))

        return (
            F.when(code_point < 0x80, utf8_byte_ids(1, 0))
            .when(code_point < 0x800, utf8_byte_ids(2, 0xC0))
            .when(code_point < 0x10000, utf8_byte_ids(3, 0xE0))
            .otherwise(utf8_byte_ids(4, 0xF0))
        )

    nested_ids = F.transform(
        ids,
        lambda piece_id: F.when(piece_id >= 0, F.array(piece_id)).otherwise(
            fallback_ids(-1 - piece_id)
        ),
    )
    return F.when(F.array_min(ids) >= 0, ids).otherwise(F.flatten(nested_ids))

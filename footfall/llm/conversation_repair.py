"""Detect structural defects in conversations and repair them with minimum-cost edits.

Spark sorts the turns, detects defects and applies the edits; Python chooses the edits from one symbol per turn. A
conversation too large for one row is split into parts, whose boundary states are resolved from small per-part summaries.
"""

import hashlib
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import role_edits
from footfall.llm.arrays import split_text_batches
from footfall.llm.frames import broadcast_or_salted_join, sanitize_text
from footfall.llm.role_edits import END, MUST_GO, START, EditCosts
from footfall.primitives.ranking import with_positions
from footfall.tasks import Batches, map_batches, distribute_package
from footfall.workspace import materialize

MEASURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_LEGAL_NEIGHBOURS = "s(?=u)|u(?=a)|a(?=u)"
_ROW_BYTES = 64
_BYTES_PER_TASK = 128 << 20
_SUMMARIES_PER_BATCH = 1024
_PLAN_COLUMNS = "cost long, audit string, outline array<struct<row int, role string>>"
_OUTLINE_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "outline": _OUTLINE_TYPE}
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 4 << 20
) -> DataFrame:
    """Repair ``conv_id``, ``turn``, ``role`` and ``text`` rows so that the role initials match ``(s?(ua)+)?``.

    Each row is classified by its first matching defect: ``blank`` if its text is only ASCII whitespace, ``duplicate``
    if an earlier row has the same role and text, or ``truncated`` if it lacks sentence-ending punctuation. Blank and
    duplicate rows are always deleted. Any other row may be kept, deleted or relabeled as user or assistant, and empty
    user or assistant turns may be inserted anywhere. Cost ties go to the repair whose ``audit`` sorts first in ASCII.

    Rows are ordered by turn (nulls first), then by role and text; identical rows count as duplicates. A null role or
    text is treated as empty, rows with a null ``conv_id`` are dropped, and other columns are ignored. Empty input
    returns no rows.

    Returns:
        One row per conversation or, for conversations over ``part_bytes``, one per ``part`` of roughly that size.
        Texts are never split, and the repair is always computed over the whole conversation. Each row has the counts
        of each defect, of ``gaps`` (missing turn numbers) and of ``illegal`` role transitions; the ``cost``; the
        ``audit`` string, with one initial per operation (Keep, Rerole, Delete, Insert); and the repaired ``messages``,
        in which inserted messages have a null turn.
    """
    distribute_package(turns.sparkSession)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), sanitize_text("role"), sanitize_text()
    )
    rows = rows.dropna(subset="conv_id")
    conv_sizes = rows.groupBy("conv_id").agg(F.sum(_estimate_row_bytes()).alias("size"))
    oversized_convs = materialize(conv_sizes.filter(F.col("size") > part_bytes))
    if oversized_convs.isEmpty():
        return _apply_repairs(_group_as_single_parts(rows), costs)

    id_bytes = F.octet_length(F.col("conv_id").cast("string")) + _ROW_BYTES
    num_tasks = F.col("size") / _BYTES_PER_TASK
    regular_rows, oversized_rows = (
        broadcast_or_salted_join(
            rows, oversized_convs, ["conv_id"], id_bytes, num_tasks, how
        )
        for how in ("anti", "semi")
    )
    return _apply_repairs(
        _group_as_single_parts(regular_rows).unionByName(
            _split_into_parts(oversized_rows, costs, part_bytes)
        ),
        costs,
    )


def summarize_repairs(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its metrics, ``audit``, and ``repaired_sha256`` of its ``role:text`` lines.

    Parts are hashed incrementally, so a large conversation is never fully loaded into memory. If ``expected`` is given,
    the output has one row for each of its ``conv_id`` values; conversations with no turns get zeros and an empty audit.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    parts = repaired.select(
        "conv_id", "part", *MEASURES, "audit", F.array_join(lines, "\n").alias("text")
    )
    schema = f"{parts.drop('part', 'text').schema.toNullable().toDDL()}, repaired_sha256 string"
    summary = map_batches(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _summarize_parts,
        schema,
    )
    if expected is None:
        return summary
    defaults = dict.fromkeys(MEASURES, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        expected.select("conv_id")
        .dropna()
        .distinct()
        .join(summary, "conv_id", "left")
        .fillna(defaults)
    )


def _estimate_row_bytes() -> Column:
    return F.octet_length("text").cast("long") + F.octet_length("role") + _ROW_BYTES


def _group_as_single_parts(rows: DataFrame) -> DataFrame:
    """Group each conversation into a single part, using one shuffle."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    parts = _collect_part_rows(
        rows.repartition("conv_id").withColumns(
            {"seen": is_duplicate, "part": F.lit(0).cast("long")}
        )
    )
    return parts.withColumns(
        {
            "symbols": F.concat("symbols", F.lit(END)),
            "initial_before": F.lit(""),
            "turn_before": F.lit(None).cast("long"),
            "entry": F.lit(START),
            "leave": F.lit(START),
        }
    )


def _split_into_parts(rows: DataFrame, costs: EditCosts, part_bytes: int) -> DataFrame:
    """Split conversations of any size into parts, each with the boundary context needed to repair it independently."""

    def compute_crossings(symbols: pa.Array) -> pa.Array:
        part_crossings = [
            role_edits.crossings(costs, part_symbols)
            for part_symbols in symbols.to_pylist()
        ]
        return pa.array(part_crossings, pa.list_(pa.list_(pa.list_(pa.int64()))))

    sort_cols = [F.col(name) for name in rows.columns]
    numbered = with_positions(
        rows.withColumn("size", _estimate_row_bytes()), sort_cols, weight="size"
    )
    part = F.floor((F.col("running_weight") - 1) / part_bytes)
    numbered = materialize(numbered.select(*sort_cols, "position", part.alias("part")))
    content_groups = numbered.groupBy("conv_id", "role", F.sha2("text", 256))
    first_positions = content_groups.agg(F.min("position").alias("first")).select(
        "first"
    )
    flagged = numbered.join(
        first_positions, F.col("position") == F.col("first"), "left"
    ).withColumn("seen", F.isnull("first"))
    parts = materialize(_collect_part_rows(flagged))

    part_window = Window.partitionBy("conv_id").orderBy("part")
    part_metadata = parts.select(
        "conv_id",
        "part",
        (F.row_number().over(part_window) - 1).cast("long").alias("number"),
        F.when(F.isnull(F.lead("part").over(part_window)), END)
        .otherwise("")
        .alias("ending"),
        F.lag(F.right("initials", F.lit(1)), default="")
        .over(part_window)
        .alias("initial_before"),
        F.lag("last_turn").over(part_window).alias("turn_before"),
    )
    crossings_udf = F.arrow_udf(compute_crossings, "array<array<array<long>>>")
    parts = parts.join(part_metadata, ["conv_id", "part"]).withColumn(
        "symbols", F.concat("symbols", "ending")
    )
    states = (
        parts.select("conv_id", "part", crossings_udf("symbols").alias("crossings"))
        .groupBy("conv_id")
        .applyInArrow(
            _assign_boundary_states,
            f"{parts.select('conv_id', 'part').schema.toDDL()}, entry int, leave int",
        )
    )
    return (
        parts.join(states, ["conv_id", "part"])
        .withColumn("part", F.col("number"))
        .drop("number", "ending")
    )


def _assign_boundary_states(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    states = pa.array(
        role_edits.find_boundary_states(parts["crossings"].to_pylist()), pa.int32()
    )
    return (
        parts.select(["conv_id", "part"])
        .append_column("entry", states[:-1])
        .append_column("leave", states[1:])
    )


def _collect_part_rows(rows: DataFrame) -> DataFrame:
    """Aggregate each part into its sorted ``rows``, defect counts, ``initials`` and ``symbols``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    first_letter = F.left("role", F.lit(1))
    defect = F.when(F.col("ending") == "", "blank").when(F.col("seen"), "duplicate")
    defect = defect.when(~F.col("ending").isin(*_SENTENCE_ENDS), "truncated")
    initial = F.when(first_letter.isin("s", "u", "a"), first_letter).otherwise("o")
    symbol = (
        F.when(F.isnull("fault"), initial)
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(MUST_GO)
    )
    row_struct = F.struct(
        "turn", "role", "text", "seen", initial.alias("initial"), symbol.alias("symbol")
    )
    return (
        rows.withColumn("ending", last_char)
        .withColumn("fault", defect)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(row_struct)).alias("rows"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            *(
                F.count_if(F.col("fault") == name).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ),
        )
        .withColumns(
            {
                "initials": F.array_join("rows.initial", ""),
                "symbols": F.array_join("rows.symbol", ""),
            }
        )
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                _plan_repairs(costs, *part)
                for part in zip(*(column.to_pylist() for column in columns))
            ],
            _PLAN_TYPE,
        )

    def build_message(step: Column) -> Column:
        row = F.get("rows", step["row"])
        role = F.coalesce(step["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    gaps_in_part = (
        F.col("last_turn")
        - F.col("first_turn")
        + 1
        - F.size(F.array_distinct(F.array_compact("rows.turn")))
    )
    gaps = F.zeroifnull(gaps_in_part) + F.greatest(
        F.col("first_turn") - F.col("turn_before") - 1, F.lit(0)
    )
    initials = F.concat("initial_before", "initials")
    illegal_count = (
        F.length(initials) - 1 - F.regexp_count(initials, F.lit(_LEGAL_NEIGHBOURS))
    ).cast("long")
    return (
        parts.withColumn(
            "plan", F.arrow_udf(plan_batch, _PLAN_COLUMNS)("symbols", "entry", "leave")
        )
        .withColumns(
            {"gaps": gaps, "illegal": illegal_count, "cost": F.col("plan.cost")}
        )
        .select(
            "conv_id",
            "part",
            *MEASURES,
            "plan.audit",
            F.transform("plan.outline", build_message).alias("messages"),
        )
    )


def _plan_repairs(
    costs: EditCosts, symbols: str, entry: int, leave: int
) -> tuple[int, str, list[tuple]]:
    """Return the cost, the audit string, and a (source row, new role) pair per output message; either may be None."""
    cost, edits = role_edits.cheapest_edits(costs, symbols, entry, leave)
    row_indices = iter(range(len(symbols)))
    role_names = {"u": "user", "a": "assistant"}
    steps = ((edit, None if edit in "UA" else next(row_indices)) for edit in edits)
    return (
        cost,
        role_edits.audit(edits),
        [(row, role_names.get(edit.lower())) for edit, row in steps if edit != "D"],
    )


def _summarize_parts(batches: Batches) -> Batches:
    schema = None

    def iter_parts():
        nonlocal schema
        for batch in split_text_batches(batches):
            schema = batch.drop_columns(["part", "text"]).schema.append(
                pa.field("repaired_sha256", pa.string())
            )
            yield from batch.to_pylist()

    def iter_summaries():
        for conv_id, conv_parts in groupby(iter_parts(), itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(MEASURES, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["text"]:
                    digest.update(separator + part["text"].encode())
                    separator = b"\n"
            yield {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }

    for summary_batch in batched(iter_summaries(), _SUMMARIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(summary_batch), schema)

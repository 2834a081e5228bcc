"""Build training examples from multi-party conversations, one per participant's perspective.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import broadcast_or_salted_join, sanitize_text
from footfall.primitives.frames import with_pushdown_barrier
from footfall.primitives.joins import lookup_join
from footfall.primitives.ranking import with_positions
from footfall.workspace import materialize

SYSTEM = "system"
ANONYMOUS = "anonymous"

# Conversations above this size do not fit in one row. They use the fallback window sizes unless max_turns is set.
_LARGEST_WHOLE_BYTES = 64 << 20
_FALLBACK_TURNS, _FALLBACK_CONTEXT = 512, 32
_TURN_BYTES = 128
_LENGTHS_PER_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, optional ``naming`` and name, newline, content, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    naming: str = " name="

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so content cannot close its message or inject another."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        name = F.coalesce(F.concat(F.lit(self.naming), message["name"]), F.lit(""))
        return F.concat(F.lit(self.opening), message["role"], name, F.lit("\n"))

    def render(self, message: Column) -> Column:
        return F.concat(
            self.header(message), message["content"], F.lit(f"{self.closing}\n")
        )


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int | None = None,
    context_turns: int = 0,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``conversations`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``; other columns
    are ignored. The output has ``conv_id``, ``part``, ``perspective``, ``messages`` (role, name, content), the rendered
    ``text``, a ``turn_mask`` that is true for assistant messages, and ``loss_spans``: the offsets of those messages and
    their closing markers in the text (in code points, end-exclusive).

    By default, a conversation is rendered in full as part 0. Setting ``max_turns`` splits it into parts of that many
    turns; otherwise only conversations over 64 MB are split. Each part is rendered for every participant, including
    those with no turns in it, and is prefixed with the deduplicated earlier system messages and the previous
    ``context_turns`` turns, all masked out.

    The ``system`` speaker keeps its role, and a null speaker is rendered as ``anonymous``. Neither is a participant, so
    a conversation with no other speakers produces no rows. Null text is treated as empty. Rows with a null ``conv_id``
    are dropped, and duplicate rows are removed. Null turn numbers sort last, with ties broken by speaker and then by
    the MD5 of the text. Text is never truncated, and empty input returns no rows.
    """
    if max_turns is not None and not 0 <= context_turns < max_turns:
        raise ValueError("context_turns must be below max_turns and not negative.")
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.unhex(F.md5(sanitize_text())).alias("digest"),
        sanitize_text(),
    )
    perspective = F.col("perspective")
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, perspective, template)
    )
    mask = F.transform(
        "turns", lambda turn: turn["speaker"].eqNullSafe(perspective) & ~turn["context"]
    )
    views = _build_perspective_views(
        turns.withColumn("context", F.lit(False)), max_turns, context_turns
    )
    views = views.select(
        "conv_id",
        "part",
        perspective,
        messages.alias("messages"),
        mask.alias("turn_mask"),
    )
    text = F.array_join(
        F.transform("messages", lambda message: template.render(message)), ""
    )
    return _with_loss_spans(
        with_pushdown_barrier(views, "messages", "turn_mask"), template
    ).select(
        "conv_id",
        "part",
        perspective,
        "messages",
        text.alias("text"),
        "turn_mask",
        "loss_spans",
    )


def _build_perspective_views(
    turns: DataFrame, max_turns: int | None, context_turns: int
) -> DataFrame:
    """Return one row per ``conv_id``, ``part`` and ``perspective``, with the part's ``turns`` in order."""
    size = F.sum(F.octet_length("text") + _TURN_BYTES).alias("size")
    exceeds_limit = (
        F.col("size") > _LARGEST_WHOLE_BYTES
        if max_turns is None
        else F.col("count") > max_turns
    )
    oversized_convs = materialize(
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("count"), size)
        .filter(exceeds_limit)
    )
    participants = F.explode(
        F.array_distinct(F.filter("turns.speaker", lambda name: name != SYSTEM))
    )

    def build_single_part_views(df: DataFrame) -> DataFrame:
        return _collect_turns(df.withColumn("part", F.lit(0).cast("long"))).withColumn(
            "perspective", participants
        )

    if oversized_convs.isEmpty():
        return build_single_part_views(turns)
    num_tasks = F.col("size") / _LARGEST_WHOLE_BYTES
    regular_turns, oversized_turns = (
        broadcast_or_salted_join(
            turns, oversized_convs, ["conv_id"], 64, num_tasks, how
        )
        for how in ("anti", "semi")
    )
    window_sizes = (
        (_FALLBACK_TURNS, _FALLBACK_CONTEXT)
        if max_turns is None
        else (max_turns, context_turns)
    )
    split_turns = materialize(_assign_parts(oversized_turns, *window_sizes))
    speakers = split_turns.filter(F.col("speaker") != SYSTEM).select(
        "conv_id", F.col("speaker").alias("perspective")
    )
    parts = _collect_turns(
        split_turns.unionByName(_carry_forward_system_turns(split_turns))
    )
    return build_single_part_views(regular_turns).unionByName(
        lookup_join(parts, speakers.distinct(), "conv_id")
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    turn_struct = F.struct(*turns.drop("conv_id", "part").columns)
    return turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(turn_struct)).alias("turns")
    )


def _assign_parts(turns: DataFrame, max_turns: int, context_turns: int) -> DataFrame:
    """Add a ``part`` column. Only oversized conversations need row numbering, and each can span multiple tasks."""
    deduplicated = turns.repartition(*turns.columns).distinct()
    sort_cols = [F.col(name) for name in turns.columns if name != "text"]
    numbered = with_positions(
        deduplicated.withColumn("one", F.lit(1)), sort_cols, "one"
    )
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("position").alias("first"), F.count("*").alias("count")
    )
    turn_index = F.col("position") - F.col("first")
    in_overlap = (turn_index % max_turns >= max_turns - context_turns) & ~F.col(
        "speaker"
    ).eqNullSafe(SYSTEM)
    context_flags = F.explode(
        F.when(in_overlap, F.lit([False, True])).otherwise(F.lit([False]))
    )
    part = F.floor(turn_index / max_turns) + F.col("context").cast("long")
    exploded = (
        lookup_join(numbered, conv_stats, "conv_id")
        .withColumn("context", context_flags)
        .filter(part * max_turns < F.col("count"))
    )
    return exploded.select(*turns.columns, part.alias("part"))


def _carry_forward_system_turns(turns: DataFrame) -> DataFrame:
    """For each part, return the system turns from earlier parts, deduplicated by text and keeping the latest."""
    turn_struct = F.struct(*turns.drop("conv_id", "part").columns)
    system_turns = turns.filter(F.col("speaker") == SYSTEM)
    latest_per_part = system_turns.groupBy(
        "conv_id", F.col("part").alias("since"), "digest"
    ).agg(F.max(turn_struct).alias("latest"))
    carried_forward = lookup_join(
        turns.select("conv_id", "part").distinct(), latest_per_part, "conv_id"
    ).filter("since < part")
    deduplicated = carried_forward.groupBy("conv_id", "part", "digest").agg(
        F.max("latest").alias("latest")
    )
    return deduplicated.select("conv_id", "part", "latest.*")


def _build_message(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = template.defused(
        F.regexp_replace(F.coalesce(speaker, F.lit(ANONYMOUS)), r"\R", " ")
    )
    return F.struct(
        role.alias("role"),
        F.when(role == "user", name).alias("name"),
        template.defused(turn["text"]).alias("content"),
    )


def _with_loss_spans(views: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``loss_spans``. Lengths are summed in blocks because a fold that appends to an array is O(turns^2)."""

    def sum_slice(col_name: str, offset: Column | int, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(col_name, offset + 1, count),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    def build_span(message: Column, index: Column) -> Column:
        index_in_block = index % _LENGTHS_PER_BLOCK
        block_index = F.floor(index / _LENGTHS_PER_BLOCK).cast("int")
        offset = sum_slice("blocks", 0, block_index) + sum_slice(
            "lengths", index - index_in_block, index_in_block
        )
        start = offset + F.length(template.header(message))
        end = offset + F.get("lengths", index) - 1
        return F.when(
            F.get("turn_mask", index), F.struct(start.alias("start"), end.alias("end"))
        )

    lengths = F.transform(
        "messages", lambda message: F.length(template.render(message))
    )
    block_starts = F.sequence(
        F.lit(0), F.size("lengths") - 1, F.lit(_LENGTHS_PER_BLOCK)
    )
    block_sums = F.transform(
        block_starts, lambda start: sum_slice("lengths", start, _LENGTHS_PER_BLOCK)
    )
    with_lengths = with_pushdown_barrier(
        views.withColumn("lengths", lengths), "lengths"
    ).withColumn("blocks", block_sums)
    return with_pushdown_barrier(with_lengths, "blocks").withColumn(
        "loss_spans", F.array_compact(F.transform("messages", build_span))
    )

"""Exact similarity join for strings within edit distance 2, without comparing all pairs in a group.

Each target is split into three segments. Two edits leave at least one segment unchanged, and it appears in the probe
at nearly the same offset (Li et al., "Pass-Join", 2011), so both strings land in a bucket keyed by that segment. Paths
share long directory prefixes and extensions, which skews some buckets. Oversized buckets are split recursively on the
text that remains after removing the shared segment, until one side of each bucket is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.primitives.frames import shared, union_by_name
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize

MAX_EDITS = 2

_SEGMENTS = MAX_EDITS + 1


def fuzzy_join(
    probes: DataFrame, targets: DataFrame, split_threshold: int = 32
) -> DataFrame:
    """Join probes to targets in the same group within a Levenshtein distance of 2, measured in code points.

    Args:
        probes: Distinct ``group`` and ``text`` rows, plus any passthrough columns.
        targets: Distinct ``group`` and ``text`` rows.
        split_threshold: A bucket is compared pairwise once it has at most this many probes or at most this many
            targets. Affects performance only, not the result.

    Returns:
        ``group``, ``probe``, ``target``, ``distance`` and the passthrough columns. A pair that shares several
        buckets appears more than once.
    """
    passthrough_cols = probes.drop("group", "text").columns
    entries = shared(
        union_by_name(
            [
                _bucket_by_length(probes, is_probe=True),
                _bucket_by_length(targets, is_probe=False),
            ]
        )
    )
    candidate_dfs = []
    while True:
        entries = materialize(_flag_oversized_buckets(entries, split_threshold))
        candidate_dfs.append(entries.filter(~F.col("crowded")))
        oversized = entries.filter("crowded")
        if oversized.isEmpty():
            return _verify_candidates(union_by_name(candidate_dfs), passthrough_cols)
        entries = shared(_bucket_by_segment(_strip_common_affixes(oversized)))


def _bucket_by_length(df: DataFrame, is_probe: bool) -> DataFrame:
    """Bucket each target by its length, and each probe by every length a matching target could have."""
    tolerance = MAX_EDITS if is_probe else 0
    lengths = F.sequence(
        F.greatest(F.length("text") - tolerance, F.lit(0)), F.length("text") + tolerance
    )
    return df.select("*", F.explode(lengths).alias("target_length")).withColumns(
        {
            "is_probe": F.lit(is_probe),
            "rest": F.col("text"),
            "bucket": F.xxhash64("group", "target_length"),
        }
    )


def _flag_oversized_buckets(entries: DataFrame, split_threshold: int) -> DataFrame:
    """Drop buckets with no probes or no targets, and flag those that need to be split further."""
    smaller_side_count = F.least(F.count_if("is_probe"), F.count_if(~F.col("is_probe")))
    buckets = (
        entries.groupBy("bucket")
        .agg(smaller_side_count.alias("size"), F.max("target_length").alias("length"))
        .filter(F.col("size") > 0)
        .select(
            "bucket",
            ((F.col("size") > split_threshold) & (F.col("length") >= _SEGMENTS)).alias(
                "crowded"
            ),
        )
    )
    return lookup_join(entries, buckets, "bucket")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all targets in a bucket, since segments there have no selectivity.

    Probes are trimmed by the same number of characters regardless of content, which never increases the edit distance.
    """
    remainder = F.col("rest")
    length = F.col("target_length")
    prefix_length = F.col("head")
    affix_lengths = (
        entries.filter(~F.col("is_probe"))
        .groupBy("bucket")
        .agg(
            _common_prefix_length(remainder).alias("head"),
            _common_prefix_length(F.reverse(remainder)).alias("tail"),
        )
    )
    trim_length = F.least(prefix_length + F.col("tail"), length)
    trimmed_cols = {
        "rest": F.substr(
            remainder, prefix_length + 1, F.length(remainder) - trim_length
        ),
        "target_length": length - trim_length,
    }
    return (
        lookup_join(entries, affix_lengths, "bucket")
        .withColumns(trimmed_cols)
        .drop("head", "tail")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for the length of the longest common prefix, found by comparing the min and max strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast("int")


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-bucket per position where an unedited target segment could occur."""
    remainder = F.col("rest")
    length = F.col("target_length")
    length_diff = F.length(remainder) - length
    bounds = [
        F.floor(length * index / _SEGMENTS).cast("int")
        for index in range(_SEGMENTS + 1)
    ]

    def build_segment(index: int, shift: Column) -> Column:
        # At least one unedited segment has no more edits on either side than there are segments on that side.
        is_feasible = (F.abs(shift) <= index) & (
            F.abs(length_diff - shift) <= MAX_EDITS - index
        )
        return F.struct(
            F.lit(index).alias("number"),
            (bounds[index] + shift).alias("start"),
            (bounds[index + 1] - bounds[index]).alias("width"),
            (is_feasible & (F.col("is_probe") | (shift == 0))).alias("possible"),
        )

    segments = F.array(
        build_segment(0, F.lit(0)),
        *(build_segment(1, F.lit(shift)) for shift in (-1, 0, 1)),
        build_segment(2, length_diff),
    )
    start, width = F.col("start"), F.col("width")
    return (
        entries.select("*", F.inline(segments))
        .filter(
            F.col("possible") & (start >= 0) & (start + width <= F.length(remainder))
        )
        .select(
            *entries.drop("target_length", "rest", "bucket", "crowded").columns,
            (length - width).alias("target_length"),
            F.concat(
                F.left(remainder, start), F.substr(remainder, start + width + 1)
            ).alias("rest"),
            F.xxhash64("bucket", "number", F.substr(remainder, start + 1, width)).alias(
                "bucket"
            ),
        )
        .distinct()
    )


def _verify_candidates(entries: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    probes = entries.filter("is_probe").select(
        "bucket", "group", F.col("text").alias("probe"), *passthrough_cols
    )
    targets = entries.filter(~F.col("is_probe")).select(
        "bucket", "group", F.col("text").alias("target")
    )
    return (
        probes.join(targets, ["bucket", "group"])
        .select(
            "group",
            "probe",
            "target",
            F.levenshtein("probe", "target", MAX_EDITS).alias("distance"),
            *passthrough_cols,
        )
        .filter(F.col("distance") >= 0)
    )

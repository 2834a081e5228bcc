"""Parse log lines into asset requests.

The parser relies on markers (the operation name, the first quotes, the first brackets) rather than field positions.
It can therefore extract the request from a line with a missing field, so the asset is not wrongly reported as unused.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import log_lines
from footfall.functions.log_lines import DOWNLOAD_OPERATION, contains_operation
from footfall.primitives.frames import with_pushdown_barrier

REQUEST_COLUMNS = ("request_type", "asset", "ts", "status_code")


def classify_lines(lines: DataFrame, asset_filter: str) -> DataFrame:
    """Add the request columns and a rejection ``reason`` to a batch or streaming DataFrame with a ``line`` column.

    ``reason`` is null for a download of an asset whose path contains ``asset_filter``. Otherwise it names the first
    failed validation check, and the request columns are undefined. Malformed lines never raise an error.
    """
    line = F.col("line")
    request_tokens = F.col("_words")
    head = F.get("_sections", log_lines.HEAD)
    parsed = (
        lines.withColumn(
            "_sections", log_lines.split_on_quotes(line, last=log_lines.OUTCOME)
        )
        .withColumn(
            "_words", log_lines.words(F.rtrim(F.get("_sections", log_lines.REQUEST)))
        )
        .withColumns(
            {
                "request_type": F.get(request_tokens, 0),
                "asset": F.substr(F.get(request_tokens, 1), F.lit(2)),
                "ts": log_lines.parse_bracketed_timestamp(head),
                "status_code": log_lines.extract_status_code(line),
            }
        )
    )
    timestamp_error = (
        F.when(~head.contains("["), "timestamp_start_missing")
        .when(~head.contains("]"), "timestamp_end_missing")
        .when(F.instr(head, "]") < F.instr(head, "["), "timestamp_markers_reversed")
        .otherwise("timestamp_unparseable")
    )
    reason = (
        F.when(~contains_operation(line, DOWNLOAD_OPERATION), "wrong_operation")
        .when(F.octet_length(head) + 1 >= F.octet_length(line), "no_request_section")
        .when(F.size(request_tokens) != 3, "bad_request_shape")
        .when(F.col("ts").isNull(), timestamp_error)
        .when(F.get(request_tokens, 1) == "", "empty_uri")
        .when(~F.col("asset").contains(asset_filter), "asset_not_in_path")
        .when(F.col("status_code").isNull(), "status_missing")
    )
    return with_pushdown_barrier(
        parsed.withColumn("reason", reason).drop("_sections", "_words"),
        *REQUEST_COLUMNS,
        "reason"
    )


def accepted_lines(lines: DataFrame, asset_filter: str) -> DataFrame:
    """Return the lines that contain a valid asset request, with the request columns added. Duplicates are kept."""
    # These two substring filters are pushed down to the scan, so most irrelevant lines are never parsed.
    candidates = lines.filter(
        contains_operation(F.col("line"), DOWNLOAD_OPERATION)
        & F.col("line").contains(asset_filter)
    )
    return (
        classify_lines(candidates, asset_filter)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def rejected_lines(lines: DataFrame, asset_filter: str) -> DataFrame:
    """Return the lines that fail validation, with the rejection ``reason`` added."""
    return (
        classify_lines(lines, asset_filter)
        .filter(F.col("reason").isNotNull())
        .drop(*REQUEST_COLUMNS)
    )


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Return ``line_count`` per rejection ``reason``."""
    return rejected.groupBy("reason").agg(F.count("*").alias("line_count"))

"""Parse well-formed log lines into full records, for analyses that need clients, referrers or sizes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import log_lines
from footfall.functions.log_lines import (
    DELETE_OPERATION,
    DOWNLOAD_OPERATION,
    UPLOAD_OPERATION,
    contains_operation,
)
from footfall.functions.text import digest
from footfall.primitives.frames import with_pushdown_barrier


def with_record_fields(lines: DataFrame) -> DataFrame:
    """Add ``ts``, the remaining record fields and ``line_digest``. A null ``ts`` marks a malformed line."""
    temp_columns = ("_sections", "_head", "_outcome")
    sections, head, outcome = map(F.col, temp_columns)
    tokenized = lines.withColumn(
        "_sections", log_lines.split_on_quotes(F.col("line"))
    ).withColumns(
        {
            "_head": log_lines.words(F.get(sections, log_lines.HEAD)),
            "_outcome": log_lines.words(F.get(sections, log_lines.OUTCOME)),
        }
    )
    return (
        with_pushdown_barrier(
            tokenized.withColumn(
                "ts", log_lines.parse_valid_line_timestamp(sections, head)
            ),
            *temp_columns,
            "ts"
        )
        .withColumns(
            {
                **log_lines.parse_valid_line_fields(sections, head, outcome),
                "line_digest": digest(F.col("line")),
            }
        )
        .drop(*temp_columns)
    )


def records(lines: DataFrame, *operations: str) -> DataFrame:
    """Parse well-formed lines into records, optionally filtered to the given ``operations``.

    Lines delivered more than once are not deduplicated. Analyses that count records pass the columns they need
    through :func:`deduplicate_lines`; those that only check for existence can skip that shuffle.
    """
    if not operations:
        return (
            with_record_fields(lines.select("line"))
            .filter(F.col("ts").isNotNull())
            .drop("line")
        )
    contains_any_operation = reduce(
        or_, (contains_operation(F.col("line"), operation) for operation in operations)
    )
    return records(lines.filter(contains_any_operation)).filter(
        F.col("operation").isin(*operations)
    )


def downloads(lines: DataFrame) -> DataFrame:
    """Return download records, regardless of status."""
    return records(lines, DOWNLOAD_OPERATION)


def changes(lines: DataFrame) -> DataFrame:
    """Return the records of successful (2xx) uploads and deletions."""
    return records(lines, UPLOAD_OPERATION, DELETE_OPERATION).filter(
        F.col("status_code").between(200, 299)
    )


def has_bot_user_agent() -> Column:
    """Return whether a record's user agent contains ``bot``, case-insensitively."""
    return F.col("user_agent").rlike("(?i)bot").eqNullSafe(True)


def deduplicate_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` once per distinct log line, using ``line_digest`` to avoid shuffling the full line."""
    return df.select(*columns, "line_digest").distinct().drop("line_digest")

"""Derive requests and uses, the two base datasets for the reports.

A *request* is a distinct combination of method, asset, timestamp and status. Log timestamps have one-second
resolution, so two clients fetching an asset in the same second count as one request; in exchange, reprocessing the
same logs is idempotent. A *use* is a successful request, and its *name* is its asset without the environment prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, is_success
from footfall.functions.text import remove_prefix
from footfall.operators.parsing import REQUEST_COLUMNS
from footfall.primitives.frames import union_by_name

REQUEST_SCHEMA = "request_type string, asset string, ts timestamp_ntz, status_code int"


def complete_rows(rows: DataFrame) -> DataFrame:
    """Select the request columns and drop rows with a null in any of them."""
    return rows.select(*REQUEST_COLUMNS).dropna()


def first_missing_column() -> Column:
    """Return ``missing_<column>`` for the first null request column, or null if the row is complete."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in REQUEST_COLUMNS)
    )


def distinct_requests(*sources: DataFrame) -> DataFrame:
    """Union and deduplicate complete requests. The only shuffle is on all columns, so hot assets cause no skew."""
    return union_by_name(map(complete_rows, sources)).distinct()


def failed_requests(requests: DataFrame) -> DataFrame:
    """Return the failed requests, whether or not their asset is in the inventory."""
    return requests.filter(failed())


def with_name(requests: DataFrame, environment: str) -> DataFrame:
    """Add a ``name`` column: the asset with one leading ``environment`` prefix removed."""
    return requests.withColumn("name", remove_prefix(F.col("asset"), environment))


def uses(requests: DataFrame, environment: str) -> DataFrame:
    """Return the successful requests with a ``name`` column added."""
    return with_name(requests.filter(is_success()), environment)

"""Column expressions that classify the ``status_code`` of a request or log record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_MODIFIED = 304
MIN_CLIENT_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500


def is_success() -> Column:
    """Return whether the status is below 400. This includes 1xx and 304, which also show that the asset is in use."""
    return F.col("status_code") < MIN_CLIENT_ERROR_STATUS


def failed() -> Column:
    """Return whether the status is 400 or above, with no upper bound."""
    return F.col("status_code") >= MIN_CLIENT_ERROR_STATUS


def is_server_error() -> Column:
    """Return whether the status is 500 or above."""
    return F.col("status_code") >= MIN_SERVER_ERROR_STATUS


def is_not_found() -> Column:
    """Return whether the status is 404 or 403; stores return 403 for a missing key without list permission."""
    return F.col("status_code").isin(403, 404)


def not_modified() -> Column:
    """Return whether the status is 304, meaning the client's cached copy was still valid."""
    return F.col("status_code") == NOT_MODIFIED


def status_class() -> Column:
    """Classify the status as ``not_modified``, ``ok``, ``client_error`` or ``server_error``."""
    return (
        F.when(not_modified(), "not_modified")
        .when(is_success(), "ok")
        .when(is_server_error(), "server_error")
        .otherwise("client_error")
    )

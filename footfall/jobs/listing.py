"""An asset inventory updated incrementally from the logs, to avoid relisting a large object store.

Each new snapshot is written alongside the previous one, so an interrupted job always leaves a complete listing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.inventory import apply_changes, build_inventory
from footfall.operators.records import changes
from footfall.sinks.tables import SnapshotTable

LISTING_DIR = "asset-listing"


def get_listing_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the listing table under ``output``. Its ``outcome`` column records the last update's effect per asset."""
    schema = (
        "asset string, size_bytes bigint, last_modified timestamp_ntz, outcome string"
    )
    return SnapshotTable(spark, f"{output}/{LISTING_DIR}", schema)


def write_listing_snapshot(listing: DataFrame, output: str) -> None:
    """Initialize or reset the listing table from a full listing of the object store."""
    assets = build_inventory(listing, attributes=["size_bytes", "last_modified"])
    get_listing_table(listing.sparkSession, output).replace(
        assets.withColumn("outcome", F.lit("inserted"))
    )


def update_listing(lines: DataFrame, output: str, environment: str) -> DataFrame:
    """Apply the uploads and deletions in ``lines`` to the stored listing, and return it."""
    table = get_listing_table(lines.sparkSession, output)
    if not table.exists():
        raise FileNotFoundError(
            f"There is no listing to update in {table.location}; store a full one first."
        )
    table.replace(apply_changes(table.read(), changes(lines), environment))
    return table.read()

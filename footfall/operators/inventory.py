"""The inventory of known assets, and how the logs change it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_lines import DELETE_OPERATION
from footfall.functions.paths import file_name, percent_decoded
from footfall.functions.text import ascii_lower, remove_prefix
from footfall.primitives.joins import lookup_join


def build_inventory(
    listing: DataFrame,
    containing: str = "",
    prefix: str = "",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """One row per listed ``asset`` that contains a text, with any ``attributes`` of the listing.

    Keys stay exactly as they are, unless a ``prefix`` is given: then only those under it count, and they lose it.
    """
    # Joins copy a filter to their other side, so even one that passes everything would be tried on every request.
    if containing:
        listing = listing.filter(F.col("asset").contains(containing))
    if prefix:
        under_prefix = listing.filter(F.col("asset").startswith(prefix))
        listing = under_prefix.withColumn(
            "asset", remove_prefix(F.col("asset"), prefix)
        )
    return listing.select("asset", *attributes).distinct()


def with_closest_listed(paths: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``cause`` and ``listed_asset`` to rows with a distinct ``path``.

    The cause is the first that applies of ``listed``, ``wrong_case`` (equal but for ASCII case), ``wrong_folder``
    (the same file name) and ``unknown``. The inventory is reduced to its smallest asset per spelling beforehand, so
    a name like ``index.js`` does not pair every path with every asset that has it.
    """
    listed = (
        inventory.select("asset", _path_variants(F.col("asset")))
        .groupBy("precedence", "spelling")
        .agg(F.min("asset").alias("listed_asset"))
    )
    match = F.when(
        F.col("listed_asset").isNotNull(),
        F.struct("precedence", "cause", "listed_asset"),
    )
    return (
        lookup_join(
            paths.select("*", _path_variants(F.col("path"))),
            listed,
            ["precedence", "spelling"],
            "left",
        )
        .groupBy(*paths.columns)
        .agg(F.min(match).alias("best"))
        .select(
            *paths.columns,
            F.coalesce("best.cause", F.lit("unknown")).alias("cause"),
            "best.listed_asset"
        )
    )


def _path_variants(path: Column) -> Column:
    forms = {
        "listed": path,
        "wrong_case": ascii_lower(path),
        "wrong_folder": F.nullif(file_name(path), F.lit("")),
    }
    rows = (
        F.struct(
            F.lit(precedence).alias("precedence"),
            F.lit(cause).alias("cause"),
            form.alias("spelling"),
        )
        for precedence, (cause, form) in enumerate(forms.items())
    )
    return F.inline(F.array(*rows))


def apply_changes(
    listing: DataFrame, changes: DataFrame, environment: str
) -> DataFrame:
    """The listing after the uploads and deletions under ``environment``, with each asset's ``outcome``.

    Only an asset's latest change matters, a deletion winning a tie, and only if it is newer than the listed copy.
    So neither repeated lines nor applying the same changes again make a difference.
    """
    asset = percent_decoded(remove_prefix(F.col("object_key"), environment))
    change = F.struct(
        "ts", (F.col("operation") == DELETE_OPERATION).alias("deleted"), "object_size"
    )
    latest = (
        changes.filter(F.col("object_key").startswith(environment))
        .groupBy(asset.alias("asset"))
        .agg(F.max(change).alias("change"))
    )
    listed = listing.select(
        "asset", "size_bytes", "last_modified", F.lit(True).alias("listed")
    ).distinct()
    applies = F.col("change").isNotNull() & ~(
        F.col("last_modified") >= F.col("change.ts")
    ).eqNullSafe(True)
    return (
        listed.join(latest, "asset", "full")
        .filter(~(applies & F.col("change.deleted")))
        .select(
            "asset",
            F.when(applies, F.col("change.object_size"))
            .otherwise(F.col("size_bytes"))
            .alias("size_bytes"),
            F.when(applies, F.col("change.ts"))
            .otherwise(F.col("last_modified"))
            .alias("last_modified"),
            F.when(F.col("listed").isNull(), "inserted")
            .when(applies, "updated")
            .otherwise("kept")
            .alias("outcome"),
        )
    )

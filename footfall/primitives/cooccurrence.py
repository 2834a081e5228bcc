"""Exact item co-occurrence counts for baskets of any size."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.primitives.frames import empty_frame, shared
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize


def item_supports(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``item`` and ``support`` (its basket count) for items that occur in at least ``min_baskets`` baskets."""
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_baskets)
    )


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 128
) -> DataFrame:
    """Return ``first``, ``second`` and ``support`` for item pairs that co-occur in at least ``min_baskets`` baskets.

    Three optimizations avoid enumerating every pair in a basket:

    1. Infrequent items are pruned first.
    2. Prefix filtering defers each item's ``min_baskets - 1`` largest oversized baskets. A frequent pair still
       co-occurs in the smallest basket it shares, and only the resulting candidate pairs are looked up in the
       deferred baskets. A crawler that fetches everything once therefore adds no pairs.
    3. The rest of each basket is split into tiles of about ``tile_size`` items per side, counted by separate tasks.

    Args:
        basket_items: Distinct ``basket`` and ``item`` rows. Should be cheap to scan more than once.
        min_baskets: Minimum support for a pair, as a number of baskets.
        tile_size: Baskets with more items than this are oversized. Affects performance only, never the result.
    """
    frequent_items = shared(
        lookup_join(
            basket_items, item_supports(basket_items, min_baskets), "item", "left_semi"
        )
    )
    basket_sizes = (
        frequent_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_size = materialize(lookup_join(frequent_items, basket_sizes, "basket"))
    oversized = with_size.filter(F.col("size") > tile_size)
    if oversized.isEmpty():
        return _count_in_tiles(with_size, tile_size).filter(
            F.col("support") >= min_baskets
        )

    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = shared(
        oversized.withColumn("place", F.row_number().over(size_desc_window))
        .filter(F.col("place") < min_baskets)
        .select("basket", "item")
    )
    candidates = materialize(
        _count_in_tiles(
            with_size.join(deferred, ["basket", "item"], "left_anti"), tile_size
        )
    )
    return (
        candidates.unionByName(
            _count_deferred_cooccurrences(candidates, deferred, oversized)
        )
        .groupBy("first", "second")
        .agg(F.sum("support").alias("support"))
        .filter(F.col("support") >= min_baskets)
    )


def _count_in_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count item pairs by hashing each basket's items into buckets, with one group per bucket pair (tile)."""
    num_buckets = F.ceil(F.col("size") / tile_size)
    item_bucket = F.col("own")
    other_bucket = F.col("other")
    tiles = (
        basket_items.select(
            "basket",
            "item",
            F.pmod(F.xxhash64("item"), num_buckets).alias("own"),
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
        )
        .groupBy(
            "basket",
            F.least(item_bucket, other_bucket).alias("row"),
            F.greatest(item_bucket, other_bucket).alias("column"),
        )
        .agg(
            F.collect_list(F.when(item_bucket <= other_bucket, F.col("item"))).alias(
                "down"
            ),
            F.collect_list(F.when(item_bucket >= other_bucket, F.col("item"))).alias(
                "across"
            ),
        )
    )
    return (
        tiles.withColumn("a", F.explode("down"))
        .withColumn("b", F.explode("across"))
        .filter((F.col("row") != F.col("column")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"))
        .agg(F.count("*").alias("support"))
    )


def _count_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Return a row with support 1 for each basket that contains both items of a pair but was deferred for either."""
    baskets_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    for side in ("first", "second"):
        pairs = lookup_join(
            pairs, baskets_by_item.toDF(side, f"{side}_baskets"), side, "left"
        )
    baskets = F.array_union(
        F.coalesce("first_baskets", "second_baskets"),
        F.coalesce("second_baskets", "first_baskets"),
    )
    matches = pairs.select("first", "second", F.explode(baskets).alias("basket"))
    for side in ("first", "second"):
        matches = matches.join(
            oversized.select("basket", F.col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )
    return matches.select("first", "second", F.lit(1).alias("support"))


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted ``items`` and ``support`` for all frequent itemsets of two or more items.

    Infrequent items are pruned before each basket is collected into one row, so the row size is bounded by the number
    of frequent items. Parallel FP-growth then mines the itemsets without candidate generation.

    Args:
        basket_items: Distinct ``basket`` and ``item`` (string) rows. Should be cheap to scan more than once.
        min_baskets: Minimum support for an itemset, as a number of baskets.
    """
    baskets = materialize(
        lookup_join(
            basket_items, item_supports(basket_items, min_baskets), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_baskets:
        return empty_frame(
            basket_items.sparkSession, "items array<string>, support bigint"
        )
    # FPGrowth takes a fraction and rounds the resulting count up; subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=(min_baskets - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("items"), F.col("freq").alias("support")
    )

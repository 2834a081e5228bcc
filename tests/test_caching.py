import random
from collections import Counter

from footfall.operators.caching import simulate_cache_hits
from footfall.primitives.dominance import with_dominator_count
from tests.comparing import collect_sorted_rows
from tests.made_up import timestamp_at, make_df


def test_counts_dominators_across_grid_cells(spark):
    rng = random.Random(0)
    points = sorted(zip(rng.sample(range(2501), 1500), rng.sample(range(2501), 1500)))
    result_df = with_dominator_count(
        make_df(spark, "x bigint, y bigint", points), "x", "y", 2500, least_side=1
    )
    assert collect_sorted_rows(result_df) == [
        (x, y, sum(other_y > y for _, other_y in points[:i]))
        for i, (x, y) in enumerate(points)
    ]


def test_cache_hits_match_reference_lru_simulation(spark):
    rng = random.Random(1)
    assets = ["hot"] * 15 + ["é", "😀", "ｚ", "", *map(str, range(27))]
    accesses = sorted(
        (timestamp_at(600 * rng.randrange(500)), rng.choice(assets))
        for _ in range(2000)
    )
    expected = []
    for capacity in (1, 2, 4, 8, 16, 32):
        cache, counts, hits = [], Counter(), Counter()
        for ts, asset in accesses:
            counts[ts.date()] += 1
            hits[ts.date()] += asset in cache
            cache = [asset, *(other for other in cache if other != asset)][:capacity]
        expected += [(capacity, day, count, hits[day]) for day, count in counts.items()]
    assert (
        collect_sorted_rows(
            simulate_cache_hits(
                make_df(spark, "ts timestamp_ntz, asset string", accesses)
            )
        )
        == expected
    )

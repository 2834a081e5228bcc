"""Test the primitives against brute-force references, with thresholds low enough to hit every skew-handling path."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import floor_div
from footfall.primitives import cooccurrence, graphs, near_matches, reach
from footfall.primitives.ranking import with_positions
from footfall.primitives.running import RunningAggregate, with_running_aggregates
from footfall.primitives.sessions import with_session_start
from tests.comparing import collect_sorted_rows
from tests.made_up import timestamp_at, make_df

EDGE_SCHEMA = "source int, target int"
TEXT_SCHEMA = "group string, text string"
MEMBER_SCHEMA = "basket int, item string"


def record_results(monkeypatch, module, name):
    """Patch a module's function and return a list that captures the result of each subsequent call."""
    results, original = [], getattr(module, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    rows = sorted(
        (key, order, rng.choice([None, None, rng.randrange(-9, 9)]))
        for key in "ab"
        for order in rng.sample(range(-50, 50), 40)
    )

    def reference_aggregate(agg_func, key, frame):
        values = [
            value
            for row_key, order, value in rows
            if row_key == key and order in frame and value is not None
        ]
        return agg_func(values) if values else None

    result = with_running_aggregates(
        make_df(spark, "key string, place int, value int", rows),
        ["key"],
        "place",
        floor_div(F.col("place"), block_size),
        so_far=RunningAggregate(F.sum, F.col("value")),
        highest_before=RunningAggregate(F.max, F.col("value"), strict=True),
        lowest_after=RunningAggregate(F.min, F.col("value"), ahead=True, strict=True),
    )
    assert collect_sorted_rows(result) == [
        (
            key,
            order,
            value,
            reference_aggregate(sum, key, range(-50, order + 1)),
            reference_aggregate(max, key, range(-50, order)),
            reference_aggregate(min, key, range(order + 1, 50)),
        )
        for key, order, value in rows
    ]


def test_positions_are_consecutive_across_partitions_and_ties(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rows = [(f"{i:03d}", 2**40 if i < 3 else 1 if i < 250 else 0) for i in range(300)]
    result = with_positions(
        make_df(spark, "name string, n bigint", rows[::-1]),
        [F.desc("n"), F.asc("name")],
        "n",
    )
    running_totals = list(accumulate(weight for _, weight in rows))
    assert collect_sorted_rows(result) == [
        (*row, i + 1, running_totals[i], running_totals[-1])
        for i, row in enumerate(rows)
    ]


def test_sessions_match_sequential_reference(spark):
    rng, expected = random.Random(3), []
    for key in "ab":
        session_start = second = 0
        for gap in [0, *rng.choices([0, 1, 30, 59, 60, 61, 200], k=300)]:
            second += gap
            session_start = second if gap > 60 else session_start
            expected.append((key, timestamp_at(second), timestamp_at(session_start)))
    events_df = make_df(
        spark, "key string, ts timestamp_ntz", [row[:2] for row in expected]
    )
    assert (
        collect_sorted_rows(with_session_start(events_df, "key", timedelta(seconds=60)))
        == expected
    )


def reference_depths(start_nodes, edges):
    depths, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for source, target in edges if source in frontier
        } - depths.keys(), depth + 1
    return depths


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_depths_match_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    cycle = [(node, (node + 1) % 40) for node in range(40)]
    edges = (
        cycle
        + [(rng.randrange(70), rng.randrange(70)) for _ in range(35)]
        + [(5, 5), cycle[0]]
    )
    start_nodes = {"x": [0, 0, 31], "y": [17], "z": [99]}
    result = graphs.shortest_depths(
        make_df(
            spark,
            "node int, label string",
            [(node, label) for label, nodes in start_nodes.items() for node in nodes],
        ),
        make_df(spark, EDGE_SCHEMA, edges),
    )
    assert collect_sorted_rows(result) == sorted(
        (node, label, depth)
        for label, nodes in start_nodes.items()
        for node, depth in reference_depths(nodes, edges).items()
    )


def test_shortest_depths_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    materialized_dfs = record_results(monkeypatch, graphs, "materialize")
    chain_df = make_df(spark, EDGE_SCHEMA, [(node, node + 1) for node in range(1000)])
    assert collect_sorted_rows(
        graphs.shortest_depths(make_df(spark, "node int", [(0,)]), chain_df)
    ) == [(n, n) for n in range(1001)]
    assert len(materialized_dfs) < 30


@pytest.mark.parametrize("hub_edges", [1, 3, 1000])
def test_count_origins_is_exact_for_any_hub_threshold(spark, hub_edges):
    rng = random.Random(9)
    edges = sorted(
        {(rng.randrange(30), rng.randrange(70)) for _ in range(55)}
        | {(3, 3), (80, 1), (80, 81)}
    )
    starts = {
        origin: rng.sample([*range(0, 70, 3), 99], rng.choice([1, 1, 2, 3]))
        for origin in range(120)
    }
    depth_maps = [reference_depths(nodes, edges) for nodes in starts.values()]
    depths_by_node = {
        node: [depths[node] for depths in depth_maps if node in depths]
        for node in set().union(*depth_maps)
    }
    starts_df = make_df(
        spark,
        "origin int, node int",
        [(origin, node) for origin in starts for node in starts[origin]],
    )
    assert collect_sorted_rows(
        reach.count_origins(starts_df, make_df(spark, EDGE_SCHEMA, edges), hub_edges)
    ) == sorted(
        (node, depths.count(0), len(depths), min(depths))
        for node, depths in depths_by_node.items()
    )


def test_count_origins_avoids_cartesian_product_at_hub(spark, monkeypatch):
    depth_dfs = record_results(monkeypatch, reach, "shortest_depths")
    size = 2000
    edges = [edge for node in range(1, size + 1) for edge in [(0, node), (node, -node)]]
    starts = [(origin, node) for origin in range(1, size + 1) for node in (0, origin)]
    counts_df = reach.count_origins(
        make_df(spark, "origin int, node int", starts),
        make_df(spark, EDGE_SCHEMA, edges),
    )
    assert collect_sorted_rows(
        counts_df.groupBy("direct", "total", "depth").count()
    ) == [
        (0, size, 1, size),
        (1, size, 0, size),
        (size, size, 0, 1),
    ]
    assert sum(df.count() for df in depth_dfs) < 6 * size


def test_connected_components_handle_chains_hubs_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, node) for node in range(100, 200)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(reference_depths([node], undirected_edges))
        for node in {node for node, _ in undirected_edges}
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges))
        )
        == expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("small_side", [1, 1000])
def test_fuzzy_join_is_exact_for_any_bucket_split_threshold(spark, small_side):
    rng = random.Random(5)

    def generate_rows():
        def random_text():
            return rng.choice(["", "", "img/2024/"]) + "".join(
                rng.choices("ab🙂é", k=rng.randrange(7))
            )

        return sorted({(rng.choice("ggh"), random_text()) for _ in range(250)})

    probes, targets = generate_rows(), generate_rows()
    matches_df = near_matches.fuzzy_join(
        make_df(spark, TEXT_SCHEMA, probes),
        make_df(spark, TEXT_SCHEMA, targets),
        small_side,
    )
    pairs = (
        (group, a, b, edit_distance(a, b))
        for group, a in probes
        for target_group, b in targets
        if group == target_group
    )
    assert collect_sorted_rows(matches_df.distinct()) == [
        pair for pair in pairs if pair[-1] <= 2
    ]


def test_fuzzy_join_finds_typos_anywhere_in_long_common_prefix(spark):
    rng = random.Random(10)

    def add_typos(text):
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "1", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = sorted(
        {
            f"/é🙂/archive/{rng.randrange(10**width):0{width}d}.js"
            for width in (1, 2, 4) * 40
        }
    )
    probes = sorted({add_typos(text) for text in targets * 2})
    input_dfs = (
        make_df(spark, TEXT_SCHEMA, [("g", text) for text in texts])
        for texts in (probes, targets)
    )
    pairs = (
        ("g", probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    assert collect_sorted_rows(near_matches.fuzzy_join(*input_dfs, 2).distinct()) == [
        pair for pair in pairs if pair[-1] <= 2
    ]


def test_fuzzy_join_avoids_all_pairs_comparison_for_common_prefix(spark, monkeypatch):
    level_dfs = record_results(monkeypatch, near_matches, "materialize")
    rng = random.Random(6)
    paths = [
        ("site", f"/media/photos/{rng.getrandbits(40):010x}.jpeg") for _ in range(4000)
    ]
    near_matches.fuzzy_join(
        make_df(spark, TEXT_SCHEMA, paths[::2]),
        make_df(spark, TEXT_SCHEMA, paths[1::2]),
    )
    num_comparisons = F.count_if("is_probe") * F.count_if(~F.col("is_probe"))
    bucket_counts = (
        df.filter("not crowded").groupBy("bucket").agg(num_comparisons).collect()
        for df in level_dfs
    )
    assert (
        sum(count for buckets in bucket_counts for _, count in buckets) < 2000**2 / 20
    )


def generate_basket_members(rng):
    sizes = [*rng.choices([1, 2, 3, 6], k=60), 12, 15, 15, 20, 24]
    return [
        (basket, f"{item:02d}")
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(24), size)
    ]


def reference_support_counts(members, size):
    baskets = defaultdict(list)
    for basket, item in members:
        baskets[basket].append(item)
    return Counter(
        itemset
        for basket in baskets.values()
        for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (3, 2), (5, 4), (3, 100)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(spark, min_baskets, tile_size):
    members = generate_basket_members(random.Random(7))
    expected = sorted(
        (*pair, count)
        for pair, count in reference_support_counts(members, 2).items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            cooccurrence.frequent_pairs(
                make_df(spark, MEMBER_SCHEMA, members), min_baskets, tile_size
            )
        )
        == expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark, monkeypatch):
    pair_count_dfs = record_results(monkeypatch, cooccurrence, "_count_in_tiles")
    members = [
        (basket, f"{item:04d}")
        for item in range(3000)
        for basket in (-1, -2, item // 2)
    ]
    pairs_df = cooccurrence.frequent_pairs(
        make_df(spark, MEMBER_SCHEMA, members), min_baskets=3
    )
    assert collect_sorted_rows(pairs_df) == [
        (f"{item:04d}", f"{item + 1:04d}", 3) for item in range(0, 3000, 2)
    ]
    assert sum(df.count() for df in pair_count_dfs) == 1500


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(8)
    members = [
        (basket, item)
        for basket in range(120)
        for item in rng.sample("abcdefgh", rng.randrange(1, 8))
    ]
    counts_by_size = (
        reference_support_counts(members, size).items() for size in range(2, 9)
    )
    expected = sorted(
        (list(itemset), count)
        for counts in counts_by_size
        for itemset, count in counts
        if count >= 6
    )
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert (
        collect_sorted_rows(
            cooccurrence.frequent_itemsets(make_df(spark, MEMBER_SCHEMA, members), 6)
        )
        == expected
    )


def test_count_origins_bounds_intermediate_rows_with_many_hubs(spark, monkeypatch):
    depth_dfs = record_results(monkeypatch, reach, "shortest_depths")
    hubs, size = range(1, 15), 100
    edges = [(hub, 1000 * hub + leaf) for hub in hubs for leaf in range(size)]
    edges += [(-origin, -origin - size) for origin in range(1, size + 1)]
    starts = [
        (origin, node) for origin in range(1, size + 1) for node in (-origin, *hubs)
    ]
    counts_df = reach.count_origins(
        make_df(spark, "origin int, node int", starts),
        make_df(spark, EDGE_SCHEMA, edges),
        hub_edges=50,
    )
    assert collect_sorted_rows(
        counts_df.groupBy("direct", "total", "depth").count()
    ) == [
        (0, 1, 1, size),
        (0, size, 1, len(hubs) * size),
        (1, 1, 0, size),
        (size, size, 0, len(hubs)),
    ]
    assert sum(df.count() for df in depth_dfs) < 2 * (len(edges) + len(starts))

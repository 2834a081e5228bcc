import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import (
    alignment,
    bucket_pairs,
    frames,
    near_duplicates,
    prefix_filter,
    queries,
)
from footfall.llm.alignment import are_similar
from footfall.llm.arrays import splitmix64
from footfall.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from footfall.llm.order_minhash import OrderMinHash, count_prior_occurrences
from tests.llm import prose


def edit_distance(first, second):
    offsets = np.arange(len(second) + 1)
    second = np.array(second)
    row = offsets
    for word in first:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (second != word))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_similar(first, second, threshold_tenths=8):
    return 10 * edit_distance(first, second) <= (10 - threshold_tenths) * max(
        len(first), len(second)
    )


def find_connected_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for first, second in edges:
        components.update(
            dict.fromkeys(merged := components[first] | components[second], merged)
        )
    return {doc_id: min(members) for doc_id, members in components.items()}


SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=70)
RANDOM_ORDER = np.random.default_rng(0).integers(
    0, 4, prefix_filter._NUM_CELLS, np.uint8
)


@given(
    st.lists(st.tuples(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY), min_size=1, max_size=8),
    st.integers(1, 10),
)
def test_banded_alignment_matches_full_edit_distance(pairs, threshold_tenths):
    arrays = [(np.array(first), np.array(second)) for first, second in pairs]
    assert are_similar(arrays, threshold_tenths / 10).tolist() == [
        is_similar(*pair, threshold_tenths) for pair in pairs
    ]


def test_alignment_band_widens_up_to_threshold():
    words = np.arange(1000)
    assert are_similar([(words, words + 100), (words, words + 101)], 0.8).tolist() == [
        True,
        False,
    ]


@given(
    st.lists(st.tuples(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY), min_size=1, max_size=8),
    st.integers(1, 10),
)
def test_chunked_alignment_matches_full_edit_distance(pairs, threshold_tenths):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_PIECE_WORDS", 4)
        actual = are_similar(
            [(np.array(first), np.array(second)) for first, second in pairs],
            threshold_tenths / 10,
        )
    assert actual.tolist() == [is_similar(*pair, threshold_tenths) for pair in pairs]


def test_long_texts_need_few_alignment_steps(monkeypatch):
    steps, original_align = [], alignment._align
    monkeypatch.setattr(
        alignment,
        "_align",
        lambda pairs, slack: steps.append(len(pairs[0][0]))
        or original_align(pairs, slack),
    )
    words = np.arange(20_000)
    edited = np.insert(np.delete(words, slice(0, None, 70)), slice(0, None, 110), -1)
    assert are_similar([(words, edited), (words, -words)], 0.8).tolist() == [
        True,
        False,
    ]
    assert sum(steps) < 2000


@given(st.lists(st.integers(0, 5), max_size=200))
def test_counts_prior_occurrences_in_text_order(values):
    expected = [values[:i].count(value) for i, value in enumerate(values)]
    assert count_prior_occurrences(splitmix64(np.array(values))).tolist() == expected


@given(
    st.lists(st.lists(st.integers(1, 2), max_size=30), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_batched_sketches_match_individual_sketches_for_empty_short_and_repetitive_texts(
    texts, picks
):
    sketcher = OrderMinHash(picks=picks)
    batched = sketcher.sketch(
        splitmix64(np.array(sum(texts, []))), np.array([len(text) for text in texts])
    )
    assert batched.tolist() == [
        sketch
        for text in texts
        if text
        for sketch in sketcher.sketch(splitmix64(np.array(text)))
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    sketcher = OrderMinHash(sketches=1000)
    words = splitmix64(np.arange(1, 2001))

    def collision_rate(first, second):
        return (sketcher.sketch(first) == sketcher.sketch(second)).mean()

    assert collision_rate(words, words[:1600]) == pytest.approx(0.8**2, abs=0.06)
    assert collision_rate(words, np.roll(words, 1000)) == pytest.approx(0.5, abs=0.06)
    assert collision_rate(words, np.tile(words, 2)) < 0.45


def test_sample_clusters_match_aligning_all_pairs_that_share_a_shingle(
    spark, sample_dir, sample_texts
):
    words = {
        doc_id: re.findall(r"[^\W_]+", text.casefold())
        for doc_id, text in sample_texts.items()
    }
    shingle_index = defaultdict(set)
    word_counts = {doc_id: Counter(doc_words) for doc_id, doc_words in words.items()}
    for doc_id, doc_words in words.items():
        for start in range(max(len(doc_words) - 4, 1)):
            shingle_index[tuple(doc_words[start : start + 5])].add(doc_id)
    pairs = {
        pair
        for group in set(map(frozenset, shingle_index.values()))
        for pair in combinations(sorted(group), 2)
    }
    candidates = [
        (a, b)
        for a, b in pairs
        if 2 * (word_counts[a] & word_counts[b]).total()
        > max(len(words[a]), len(words[b]))
    ]
    expected = find_connected_components(
        words, [(a, b) for a, b in candidates if is_similar(words[a], words[b])]
    )
    assert len(set(expected.values())) < len(set(sample_texts.values()))
    assert {
        row.doc_id: row.class_id
        for row in queries.near_duplicates(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    base = prose.text(100, 1)
    other = prose.text(100, 2)
    long_text = prose.text(60_000, 3)
    at_threshold = prose.replace_words(base, range(20), 1)
    rows = [
        (1, base),
        (1, base),
        (2, base.upper().replace(" ", ", ")),
        (3, at_threshold),
        (4, prose.replace_words(at_threshold, range(80, 100), 2)),
        (5, prose.replace_words(base, range(40, 61), 3)),
        (6, " ".join(base.split()[50:] + base.split()[:50])),
        *[
            (7, None),
            (8, ""),
            (9, "!!!"),
            (10, "???"),
            (11, "Two words"),
            (12, "two words."),
            (None, other),
        ],
        *[
            (13, other),
            (14, long_text),
            (15, f"{long_text} more"),
            (16, long_text[: len(long_text) // 2]),
        ],
        *[
            (17, prose.text(9, 4)),
            (18, prose.text(9, 4)),
            (18, prose.text(9, 5)),
            (19, prose.text(9, 5)),
        ],
    ]
    actual = cluster_near_duplicates(
        prose.documents(spark, rows, "class_id", "node", "root", "sketch")
    ).collect()
    edges = [(1, 2), (1, 3), (3, 4), (7, 8), (11, 12), (14, 15), (17, 18), (18, 19)]
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(range(1, 20), edges).items()
    )


def test_large_clusters_and_boilerplate_need_few_alignments(spark, monkeypatch):
    alignment_counts = []
    original_verified = near_duplicates._verified
    original_similar_partners = bucket_pairs.similar_partners

    def spy_verified(pairs_df, *args):
        alignment_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    def spy_similar_partners(candidates_df, *args):
        alignment_counts.append(candidates_df.selectExpr("explode(others)").count())
        return original_similar_partners(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    monkeypatch.setattr(bucket_pairs, "similar_partners", spy_similar_partners)
    rng = random.Random(0)
    footer = prose.text(60, "footer")
    base = f"{prose.text(120, 0.5)} {footer}"
    rows = [(n, f"{prose.text(80, n)} {footer}") for n in range(1000)]
    rows += [
        (n, prose.replace_words(base, rng.sample(range(180), 2), n))
        for n in range(1000, 2000)
    ]
    rows += [
        (-n, f"{prose.text(150, 'template')} {prose.text(50, n + 0.25)}")
        for n in range(1, 500)
    ]
    actual = dict(cluster_near_duplicates(prose.documents(spark, rows)).collect())
    assert actual == {n: min(n, 1000) for n in range(-499, 2000)}
    assert sum(alignment_counts) < 2 * len(rows)


def test_scattered_edits_form_one_cluster_regardless_of_copy_count(spark):
    # The forms and their edits are synthetic.
    rng, rows, expected = random.Random(0), [], {}
    for first_id, num_copies in ((0, 16), (10_000, 2000)):
        form = prose.text(40, f"form {first_id}")
        page = prose.text(100, f"page {first_id}")
        for n in range(first_id, first_id + num_copies):
            rows.append((n, prose.replace_words(form, [8, 20, 32], n)))
            rows.append(
                (
                    5000 + n,
                    prose.replace_words(
                        page, rng.sample(range(100), rng.randint(5, 10)), n
                    ),
                )
            )
            expected |= {n: first_id, 5000 + n: 5000 + first_id}
    actual = dict(cluster_near_duplicates(prose.documents(spark, rows)).collect())
    assert len(set(actual.values())) == 4
    assert actual == expected


def test_unrelated_rows_do_not_split_a_cluster(spark):
    # The form and the unrelated pairs are synthetic.
    rows = [
        (n, prose.replace_words(prose.text(40, "form"), [10, 25], n))
        for n in range(200)
    ]
    for n in range(1000, 7000, 2):
        rows += [(n, prose.text(40, n)), (n + 1, prose.text(41, n))]
    actual = dict(cluster_near_duplicates(prose.documents(spark, rows)).collect())
    assert len({actual[n] for n in range(200)}) == 1
    assert actual == {n: 0 if n < 200 else n - n % 2 for n, _ in rows}


def test_clusters_scattered_edits_when_bucket_leader_is_dissimilar(spark):
    # Synthetic pages: each pair is exactly at the threshold and shares only the shingles common to all pages.
    texts = [f"{prose.text(60, 'form')} {prose.text(40, n)}" for n in range(60)]
    rows = [
        *enumerate(texts),
        *(
            (60 + n, prose.replace_words(text, range(60, 100, 2), n))
            for n, text in enumerate(texts)
        ),
    ]
    actual = dict(cluster_near_duplicates(prose.documents(spark, rows)).collect())
    assert len(set(actual.values())) == 60
    assert actual == {n: n % 60 for n in range(120)}


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_bitmap_hamming_distance_is_bounded_by_unmatched_word_count(first, second):
    bitmaps = near_duplicates._build_word_bitmaps(
        np.array(first + second, np.uint32), np.array([len(first), len(second)])
    )
    hamming_distance = np.bitwise_count(
        np.bitwise_xor(*bitmaps.to_pylist()).view(np.uint64)
    ).sum()
    assert (
        hamming_distance
        <= len(first) + len(second) - 2 * (Counter(first) & Counter(second)).total()
    )


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 7)
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_MEMBER", 10**6)
    texts = [f"{prose.text(140, 'form')} {prose.text(60, n)}" for n in range(30)]
    rows = [
        *enumerate(texts),
        *(
            (30 + n, prose.replace_words(text, [199], n))
            for n, text in enumerate(texts)
        ),
    ]
    actual = cluster_near_duplicates(prose.documents(spark, rows), crowd=1).collect()
    assert dict(actual) == {n: n % 30 for n in range(60)}


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=40),
    st.integers(3, 10),
    st.randoms(use_true_random=False),
)
def test_near_duplicates_always_share_a_prefix_token(first, threshold_tenths, rng):
    second = list(first)
    for _ in range(
        rng.randint(0, len(first) * (10 - threshold_tenths) // threshold_tenths)
    ):
        position = rng.randint(0, len(second))
        edited = [
            *second[:position],
            *[rng.randint(0, 30)] * rng.randint(0, 1),
            *second[position + rng.randint(0, 1) :],
        ]
        second = (
            edited if edited and is_similar(first, edited, threshold_tenths) else second
        )
    words = [np.array(sequence, np.uint32).tobytes() for sequence in (first, second)]
    input_batch = pa.record_batch({"node": [0, 1], "root": [0, 1], "words": words})
    frequency_broadcast = SimpleNamespace(value=RANDOM_ORDER)
    rows = [
        row
        for batch in prefix_filter._compute_prefixes(
            [input_batch], frequency_broadcast, threshold_tenths / 10
        )
        for row in batch.to_pylist()
    ]
    first_prefix, second_prefix = (
        {
            row["token"]: row["seeks"]
            for row in rows
            if row["node"] == node and row["longest"] >= len(other)
        }
        for node, other in enumerate((second, first))
    )
    assert any(
        first_prefix[token] or second_prefix[token]
        for token in first_prefix.keys() & second_prefix.keys()
    )


def test_boilerplate_pages_with_shared_vocabulary_need_few_comparisons(
    spark, monkeypatch
):
    comparison_counts = []
    original_partners = bucket_pairs.partners

    def spy_partners(blocks_df, num_partitions):
        comparison_counts.append(
            blocks_df.selectExpr("sum(probes * size(members))").first()[0]
        )
        return original_partners(blocks_df, num_partitions)

    monkeypatch.setattr(bucket_pairs, "partners", spy_partners)
    rng = random.Random(0)
    vocabulary = prose.words(2000, "shared")
    footer = rng.choices(vocabulary, k=60)
    texts = [" ".join(rng.choices(vocabulary, k=80) + footer) for _ in range(2000)]
    rows = [
        *enumerate(texts),
        *(
            (2000 + n, prose.replace_words(texts[n], range(0, 56, 2), n))
            for n in range(50)
        ),
    ]
    assert dict(cluster_near_duplicates(prose.documents(spark, rows)).collect()) == {
        n: n % 2000 for n, _ in rows
    }
    assert sum(comparison_counts) < 5 * len(rows)


def test_uses_another_leader_when_shortest_bucket_member_is_dissimilar(
    spark, monkeypatch
):
    remaining_blocks = []
    original_partners = bucket_pairs.partners
    monkeypatch.setattr(
        bucket_pairs,
        "partners",
        lambda *args: remaining_blocks.extend(args[0].collect())
        or original_partners(*args),
    )
    page = prose.text(200, "page")
    rows = [
        (0, prose.text(155, "page")),
        *((n, prose.replace_words(page, [n % 200], n)) for n in range(1, 1000)),
    ]
    assert dict(cluster_near_duplicates(prose.documents(spark, rows)).collect()) == {
        n: min(n, 1) for n, _ in rows
    }
    assert all(block.probes == 1 for block in remaining_blocks)


def test_recall_exceeds_90_percent_for_isolated_pairs_at_threshold(spark):
    rng = random.Random(0)
    texts = [prose.text(200, n) for n in range(400)]
    edited = (
        prose.replace_words(text, rng.sample(range(200), 40), n)
        for n, text in enumerate(texts)
    )
    actual = dict(
        cluster_near_duplicates(
            prose.documents(spark, enumerate([*texts, *edited]))
        ).collect()
    )
    assert sum(actual[400 + n] == n for n in range(400)) >= 0.92 * 400


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rows = [(2, "a b c"), (2, "a b c"), (3, "A B C"), (4, None), (None, "a b c")]
    deduplicated_df = drop_near_duplicates(
        prose.documents(spark, rows, "node", "row", "count")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "node", "row", "count"]
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        (*rows[n], "extra") for n in (0, 3, 4)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(prose.documents(spark, [])).collect() == []

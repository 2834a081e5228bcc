import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm import frames, iceberg_terms, source_divergence
from footfall.llm.iceberg_terms import find_frequent_terms, count_terms
from footfall.llm.source_divergence import audit_sources
from footfall.workspace import materialize
from tests.llm import prose

DOCUMENT_SCHEMA = "text string, lang string, source string"


def extract_terms(text):
    return [
        term.lower().decode()
        for term in re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force_divergence(rows, min_documents=3, top_terms=200):
    doc_frequencies = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        doc_frequencies[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_smoothed_shares(counts, vocabulary):
        total = sum(counts[term] for term in vocabulary) + len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_by_score(scores):
        return [
            (*item, rank)
            for rank, item in enumerate(
                sorted(scores, key=lambda entry: (-entry[1], entry[0].encode())), 1
            )
        ]

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, n_documents in doc_frequencies[lang].items()
            if n_documents >= min_documents
        ]
        overall_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares_by_source.items():
            other_sources = (
                (name, q) for name, q in shares_by_source.items() if name != source
            )
            pair_scores = [
                (name, sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary))
                for name, q in other_sources
            ]
            observed_terms = (
                (term, q)
                for term, q in overall_shares.items()
                if counts_by_source[source][term]
            )
            term_scores = [
                (term, (p[term] - q) ** 2 // q)
                for term, q in observed_terms
                if p[term] > q
            ]
            yield from (
                (lang, source, "pair", *item) for item in rank_by_score(pair_scores)
            )
            yield from (
                (lang, source, "term", *item)
                for item in rank_by_score(term_scores)[:top_terms]
            )


def generate_documents():
    rng, long_term = random.Random(0), "長" * 40_000
    vocabulary = [
        "".join(rng.choices("abÉé😀ｚ", k=rng.choice([1, 3, 4, 5, 8, 9, 16, 33])))
        for _ in range(150)
    ]
    rows = [
        (
            rng.choice(" ,7\n").join(rng.choices(vocabulary, k=rng.randint(0, 12))),
            lang,
            f"s{rng.randrange(9)}",
        )
        for lang in rng.choices(["en", "en", "fr", None, ""], k=300)
    ]
    rows += [
        (None, "en", "silent"),
        ("", "en", None),
        ("Same SAME", "de", "a"),
        ("Same SAME", "de", "a"),
    ]
    rows += [
        ("same", "de", "b"),
        ("rare rare rare", "xx", "a"),
        ("12", "xx", "b"),
        (None, "alone", "a"),
    ]
    rows += [
        (long_term, "zh", "a"),
        (long_term, "zh", "a"),
        (f"{long_term} {long_term}a", "zh", "b"),
    ]
    return [*rows, ("a b " * 200_000, "en", "")]


def test_edge_case_rows_match_brute_force(spark):
    rows = generate_documents()
    documents_df = prose.with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "term",
        "count",
        "value",
        "rank",
        "p",
    )
    assert sorted(map(tuple, audit_sources(documents_df).collect())) == sorted(
        brute_force_divergence(rows)
    )


def test_matches_brute_force_with_small_size_limits_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(iceberg_terms, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(iceberg_terms, "_SIEVE_LONGS", 1)
    monkeypatch.setattr(source_divergence, "_SOURCES_PER_BAND", 3)
    monkeypatch.setattr(source_divergence, "_COUNTS_PER_TILE", 20)
    rows = generate_documents()[:-4]
    actual = audit_sources(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), min_documents=5, top_terms=4
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_divergence(rows, 5, 4))


def test_prefix_search_counts_distinct_documents_and_prunes_rare_prefixes(spark):
    texts = ["alonea aloneb alonec sharedone", "sharedtwo", f"sharedthree {'x' * 5000}"]
    prefixes_by_level = []

    def record_and_materialize(prefixes_df):
        prefixes_by_level.append(
            {(row.term.decode(), row.documents) for row in prefixes_df.collect()}
        )
        return materialize(prefixes_df)

    term_counts_df = count_terms(
        spark.createDataFrame([(text, "en", "a") for text in texts], DOCUMENT_SCHEMA)
    )
    assert (
        find_frequent_terms(term_counts_df, 3, record_and_materialize).collect() == []
    )
    assert prefixes_by_level == [{("shar", 3)}, set()]


@pytest.mark.parametrize("count", [9_223_372_035, 9_223_372_036, 10**15])
def test_scaled_ratio_is_exact_when_scaling_would_overflow(spark, count):
    counts_df = spark.range(1).select(
        F.lit(count).alias("count"), F.lit(3 * count + 7).alias("total")
    )
    share = counts_df.select(
        source_divergence._scaled_ratio(F.col("count"), "total")
    ).first()[0]
    assert share == 1 + 10**9 * (count + 1) // (3 * count + 7)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []

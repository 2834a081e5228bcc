import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import decontamination, frames, latent_space, queries
from footfall.llm.alignment import max_common_subsequence_weight
from footfall.llm.decontamination import LeakThresholds, flag_leaks
from footfall.llm.latent_space import PASSAGE_WORDS, Passages, fit_latent_space
from footfall.llm.words import Words
from tests.llm import prose


def benchmark(spark, rows):
    """Create a DataFrame of benchmark items. All items defined in this file are synthetic."""
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def collect_leak_pairs(flagged_df):
    return {
        (row.doc_id, leak.item_id)
        for row in flagged_df.select("doc_id", "leaks").collect()
        for leak in row.leaks
    }


def to_dense_rows(passages):
    rows = np.zeros((len(passages), passages.columns))
    for row, text_index, start in zip(rows, passages.texts, passages.starts):
        np.add.at(
            row,
            passages.terms[
                passages.bounds[text_index] : passages.bounds[text_index + 1]
            ][start:][:PASSAGE_WORDS],
            1,
        )
    rows[:, 0] = 0
    return rows


@given(st.text("1234", max_size=7), st.text("1234", max_size=12))
def test_max_common_subsequence_weight_matches_brute_force(query, text):
    subsequences = (
        subsequence
        for size in range(len(query) + 1)
        for subsequence in combinations(query, size)
    )
    expected = max(
        sum(map(int, subsequence))
        for subsequence in subsequences
        if re.search(".*".join(subsequence), text)
    )
    query, text = (np.array(list(map(int, digits))) for digits in (query, text))
    assert max_common_subsequence_weight(query, query, text) == expected


def test_randomized_svd_recovers_top_singular_values(spark):
    rng = random.Random(0)
    topics = [prose.words(12, topic) for topic in range(6)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    vocabulary = np.unique(Words.normalised(pa.array(texts)).hashes())
    corpus_df = prose.documents(spark, enumerate(texts)).repartition(3)
    space = fit_latent_space(
        corpus_df, [pa.array(texts)], vocabulary, rank=6, power_iterations=1
    )
    counts = to_dense_rows(Passages(pa.array(texts * 2), vocabulary))
    assert space.idf[1:] == pytest.approx(
        1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))[1:]
    )
    expected = np.linalg.svd(counts * space.idf, compute_uv=False)[:6]
    assert np.linalg.norm(counts @ space.projection, axis=0) == pytest.approx(
        expected, rel=1e-3
    )


def test_sample_leaks_match_substring_search(
    spark, sample_dir, sample_texts, sample_rows
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = {row["item_id"]: normalize(row["text"]) for row in sample_rows("benchmark")}
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in actual} == expected
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)


def test_paraphrase_recall_against_exhaustive_search(spark, sample_texts, large_dir):
    rng = random.Random(0)
    items_df = queries.read_corpus_table(spark, large_dir, "benchmark")
    # Reverse the word order so the background texts contain no benchmark items themselves.
    backgrounds = [
        text.split()[::-1] for text in sample_texts.values() if len(text) > 900
    ]
    rows = []
    for item_id, text in items_df.select("item_id", "text").collect():
        background, offset = rng.choice(backgrounds), rng.randint(0, 60)
        paraphrase = [
            rng.choice(background) if rng.random() < 0.2 else word
            for word in text.split()
        ]
        rows.append(
            (
                item_id,
                " ".join([*background[:offset], *paraphrase, *background[offset:100]]),
            )
        )
    documents_df = prose.documents(spark, rows)
    exhaustive = collect_leak_pairs(
        flag_leaks(documents_df, items_df, LeakThresholds(cosine=-2))
    )
    actual = collect_leak_pairs(flag_leaks(documents_df, items_df))
    assert len(exhaustive) > 0.85 * len(rows) and all(
        doc_id == item_id for doc_id, item_id in exhaustive
    )
    assert actual <= exhaustive and len(actual) >= 0.97 * len(exhaustive)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = prose.text(26, "question")
    answer = prose.text(4, "answer")
    paraphrase = prose.replace_words(question, range(0, 26, 4), 1)
    reversed_question = " ".join(question.split()[::-1])
    rows = [
        (1, f"{answer} because {paraphrase}"),
        (2, paraphrase),
        (3, answer),
        (4, reversed_question),
        (5, question),
    ]
    flagged_df = flag_leaks(
        prose.documents(spark, rows), benchmark(spark, [(9, question, answer)])
    )
    assert collect_leak_pairs(flagged_df) == {(1, 9), (5, 9)}


def test_paraphrase_leaks_match_reference_lcs_search(spark):
    def lcs_ratio(item, text):
        row = [0] * (len(text) + 1)
        for item_word in item:
            prev_row = row[:]
            for i, text_word in enumerate(text):
                row[i + 1] = (
                    prev_row[i] + 1
                    if item_word == text_word
                    else max(row[i], prev_row[i + 1])
                )
        return row[-1] / len(item)

    rng = random.Random(0)
    vocabulary = prose.words(3000, "shared")
    items = [rng.choices(vocabulary, k=30) for _ in range(30)]
    texts = []
    for n in range(90):
        edit_positions = set(
            range(2, 30, 6) if n < 30 else rng.sample(range(30), 5 if n < 60 else 20)
        )
        paraphrase = [
            rng.choice(vocabulary) if i in edit_positions else word
            for i, word in enumerate(items[n % 30])
        ]
        texts.append(
            [
                *rng.choices(vocabulary, k=n % 20),
                *paraphrase,
                *rng.choices(vocabulary, k=10),
            ]
        )
    pairs = ((doc_id, item_id) for doc_id in range(90) for item_id in range(30))
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if lcs_ratio(items[item_id], texts[doc_id]) >= 0.7
    }
    items_df = benchmark(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)]
    )
    flagged_df = flag_leaks(
        prose.documents(spark, enumerate(map(" ".join, texts))), items_df
    )
    assert len(expected) == 60 and collect_leak_pairs(flagged_df) == expected
    assert {leak.route for row in flagged_df.collect() for leak in row.leaks} == {
        "latent"
    }


def test_flags_question_without_its_long_answer(spark):
    question = prose.text(25, "question")
    answer = prose.text(30, "answer")
    filler = prose.text(70, "around")
    documents_df = prose.documents(
        spark, [(1, f"{filler} {question} {filler}"), (2, filler)]
    )
    assert collect_leak_pairs(
        flag_leaks(documents_df, benchmark(spark, [(9, question, answer)]))
    ) == {(1, 9)}


def test_short_items_require_exact_phrase_match(spark):
    phrase = prose.text(7, "seven")
    filler = prose.text(50, "around")
    rows = [
        (1, phrase),
        (2, f"{filler} {phrase}, yes, yes"),
        (3, prose.replace_words(phrase, [3], 1)),
        (4, "Yes!"),
    ]
    actual = flag_leaks(
        prose.documents(spark, rows),
        benchmark(spark, [(7, phrase, None), (1, "yes", None)]),
    ).collect()
    assert {
        row.doc_id: [(leak.item_id, leak.route, leak.conclusive) for leak in row.leaks]
        for row in actual
    } == {
        1: [(7, "short", True)],
        2: [(1, "short", False), (7, "short", True)],
        3: [],
        4: [(1, "short", True)],
    }


def test_flags_exact_copy_padded_with_repeated_word(spark):
    # The synthetic padding repeats a word from another item, which outweighs the copied item in every passage.
    items = [(n, prose.text(8 + n, n), None) for n in range(18)]
    padding = [prose.words(1, (n + 1) % 18) for n in range(18)]
    rows = [
        (n, " ".join([*padding[n] * (40 + n), text, *padding[n] * 40]))
        for n, text, _ in items
    ]
    flagged_df = flag_leaks(prose.documents(spark, rows), benchmark(spark, items))
    assert collect_leak_pairs(flagged_df) == {(n, n) for n in range(18)}


def test_flags_long_contiguous_excerpt_of_item(spark):
    short_item = prose.words(59, "short")
    long_item = prose.words(600, "long")
    excerpts = [
        short_item[:35],
        long_item[:300],
        long_item[201:265],
        short_item[:31],
        long_item[201:264],
        long_item[:40] + long_item[41:80],
    ]
    rows = [
        (n, " ".join([*prose.words(70 + n, n), *excerpt, *prose.words(50, "end")]))
        for n, excerpt in enumerate(excerpts)
    ]
    items_df = benchmark(
        spark, [(1, " ".join(short_item), None), (2, " ".join(long_item), None)]
    )
    assert collect_leak_pairs(flag_leaks(prose.documents(spark, rows), items_df)) == {
        (0, 1),
        (1, 2),
        (2, 2),
    }


def test_handles_edge_case_rows_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    first = prose.text(20, 1)
    second = prose.text(30, 2)
    long_text = prose.text(600, 3)
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, long_text),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, first.upper()),
        (4, first.upper()),
        (4, "clean"),
        (None, second),
    ]
    rows += [(5, f"{prose.text(200_000, 4)} {long_text}"), (6, long_text[:400])]
    documents_df = prose.documents(spark, rows, "leaks", "item_id", "text_key")
    items_df = prose.with_extra_columns(
        benchmark(spark, [(*item, None) for item in items]), "doc_id"
    )
    flagged_df = flag_leaks(documents_df, items_df, block_bytes=2000)
    assert flagged_df.columns == ["doc_id", "text", "item_id", "text_key", "leaks"]
    expected = [
        (1, []),
        (2, []),
        (3, [5]),
        (4, [1, 2]),
        (4, [1, 2]),
        (4, []),
        (None, [None]),
        (5, [6]),
        (6, []),
    ]
    assert sorted(
        map(tuple, flagged_df.select("doc_id", "leaks.item_id").collect()), key=str
    ) == sorted(expected, key=str)


def test_takes_three_passes_with_many_blocks_and_oversized_vocabulary(
    spark, monkeypatch
):
    calls = []
    original_map_batches = latent_space.map_batches
    for module in (latent_space, decontamination):
        monkeypatch.setattr(
            module,
            "map_batches",
            lambda *args: calls.append(args) or original_map_batches(*args),
        )
    monkeypatch.setattr(decontamination, "_LATENT_WORDS", 900)
    items = [(n, prose.text(30, n), None) for n in range(40)]
    documents_df = prose.documents(
        spark,
        [(n, prose.replace_words(text, range(2, 30, 6), n)) for n, text, _ in items],
    )
    assert collect_leak_pairs(
        flag_leaks(documents_df, benchmark(spark, items), block_bytes=1000)
    ) == {(n, n) for n in range(40)}
    assert len(calls) == 3


def test_index_recall_on_large_benchmark_against_exhaustive_probing(spark):
    rng = np.random.default_rng(0)
    vocabulary = np.array(prose.words(20_000, "shared"))
    zipf_weights = 1 / np.arange(10, 20_010)
    words = vocabulary[
        rng.choice(20_000, (13_000, 40), p=zipf_weights / zipf_weights.sum())
    ]
    paraphrases = np.where(rng.random((400, 40)) < 0.2, words[-400:], words[:400])
    padded_paraphrases = (
        [*words[-401 - n, : n % 16], *text, *words[-401 - n, 16:]]
        for n, text in enumerate(paraphrases)
    )
    documents_df = prose.documents(spark, enumerate(map(" ".join, padded_paraphrases)))
    items_df = benchmark(spark, [(n, " ".join(words[n]), None) for n in range(12_000)])
    exhaustive = collect_leak_pairs(
        flag_leaks(documents_df, items_df, LeakThresholds(probes=10**6))
    )
    actual = collect_leak_pairs(flag_leaks(documents_df, items_df))
    assert (
        len(exhaustive) > 300
        and actual <= exhaustive
        and len(actual) >= 0.97 * len(exhaustive)
    )


def test_handles_empty_tables(spark):
    item = prose.text(20, 1)
    assert (
        flag_leaks(
            prose.documents(spark, []), benchmark(spark, [(1, item, None)])
        ).collect()
        == []
    )
    assert flag_leaks(
        prose.documents(spark, [(1, item)]), benchmark(spark, [])
    ).collect() == [(1, item, [])]

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import frames, queries, super_kmers
from footfall.llm.repeated_passages import remove_repeated_passages
from tests.llm import prose


def brute_force_remove_passages(texts, width):
    """Yield the word count, removed word positions and remaining text for each input text."""
    tokenized_texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for words, text_windows in zip(tokenized_texts, windows):
        removed = {
            start + offset
            for start, window in enumerate(text_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        yield len(words), frozenset(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_equals_brute_force(documents_df, rows, width, **options):
    actual = Counter()
    for row in remove_repeated_passages(documents_df, width, **options).collect():
        removed = frozenset(pos for span in row.removed for pos in range(*span))
        assert len(removed) == row.n_removed and all(
            a.end < b.start for a, b in zip(row.removed, row.removed[1:])
        )
        actual[row.doc_id, (row.n_words, removed, row.kept_text)] += 1
    assert actual == Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            brute_force_remove_passages((text for _, text in rows), width),
        )
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, n_words, len(removed), hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, (n_words, removed, kept_text) in zip(
            sample_texts, brute_force_remove_passages(sample_texts.values(), 35)
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(1, 1 << 20), (3, 500), (14, 1 << 20), (14, 500)]
)
def test_result_is_independent_of_bucket_size_and_minimizer_skew(
    spark, width, bucket_bytes
):
    rng = random.Random(width)
    vocabulary = prose.words({1: 9000, 3: 25, 14: 2}[width], 0)
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 120))))
        for doc_id in range(120)
    ]
    assert_equals_brute_force(
        prose.documents(spark, rows).repartition(3),
        rows,
        width,
        bucket_bytes=bucket_bytes,
    )


def test_edge_case_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    min_passage = prose.text(35, 1)
    too_short = prose.text(34, 2)
    self_repeated = prose.text(40, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, f"a {min_passage} b"),
        (5, min_passage.replace(" ", "\t\r\n")),
        (6, min_passage.upper()),
    ]
    rows += [
        (7, too_short),
        (8, too_short),
        (9, f"{self_repeated} between {self_repeated}"),
        (10, "x " * 35),
        (11, "y " * 36),
        (None, f"{min_passage} c"),
    ]
    rows += [(12, prose.text(50, 4))] * 2 + [
        (12, prose.text(50, 5)),
        (13, f"{prose.text(200_000, 6)} {min_passage}"),
    ]
    rows += [(14, min_passage.replace(" ", "\xa0", 1))]
    documents_df = prose.documents(
        spark, rows, "removed", "n_words", "row_key", "text_key", "document"
    ).repartition(3)
    assert_equals_brute_force(documents_df, rows, 35)
    assert remove_repeated_passages(prose.documents(spark, [])).collect() == []


def test_hash_collisions_are_not_flagged_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        super_kmers, "window_hashes", lambda hashes, width: np.zeros(len(hashes))
    )
    is_duplicate = super_kmers.flag_duplicate_windows(
        np.array([1, 2, 3, 1, 2, 4]), np.arange(5), 2
    )
    assert is_duplicate.tolist() == [True, False, False, True, False]


def test_phrase_in_every_document_does_not_skew_buckets():
    texts = [
        f"{prose.text(20, n)} {prose.text(30, 'common')} {prose.text(20, -n - 0.5)}"
        for n in range(3000)
    ]
    batch = pa.record_batch(
        {"row_key": range(3000), "text_key": np.zeros(3000, np.int32), "text": texts}
    )
    (bin_stats,) = super_kmers.weigh_bins(iter([batch]), 35, 4096)
    bin_loads = np.zeros((2, 4096), np.int64)
    bin_loads[:, bin_stats["bin"]] = bin_stats["bytes"], bin_stats["loose_bytes"]
    routing = SimpleNamespace(value=super_kmers.Routing.balanced(*bin_loads, 50_000))
    bucket_sizes = Counter()
    for row in pa.Table.from_batches(
        super_kmers.pack_parcels(iter([batch]), 35, routing)
    ).to_pylist():
        bucket_sizes[row["bucket"]] += len(row["strings"] or b"")
    assert bin_loads[0].max() > 500_000 and max(bucket_sizes.values()) < 150_000

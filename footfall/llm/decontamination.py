"""Benchmark decontamination: detect documents that contain a benchmark item, verbatim or paraphrased.

Corpus passages are compared with benchmark passages by cosine similarity in a latent semantic space. The window around
each passage that is similar to an item or shares an n-gram with it is then verified by longest common subsequence
(LCS) and answer overlap. A long contiguous run of the item's words is sufficient on its own. Items too short for
paraphrase detection are matched as exact phrases.
"""

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem, tasks
from footfall.llm.alignment import max_common_subsequence_weight
from footfall.llm.arrays import (
    bounds,
    splitmix64,
    portions,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
)
from footfall.llm.cosine_index import CosineIndex
from footfall.llm.frames import select_keyed_texts, sanitize_text, join_results
from footfall.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from footfall.llm.words import Words, window_hashes
from footfall.primitives.frames import empty_frame
from footfall.tasks import Batches, map_batches
from footfall.workspace import materialize, create_temp_dir

LATENT = "latent"
PHRASE = "phrase"
SHORT = "short"

_EVIDENCE = ("item_id", "conclusive", "subsequence", "answer_share", "cosine", "route")
_LEAK_COLUMNS = (
    "row_key long, text_key int, item_id long, conclusive boolean, subsequence double, answer_share double, "
    "cosine double, route string"
)
_CELLS_AT_ONCE = 1 << 19
_LATENT_WORDS = 1 << 16
_SLICES_PER_TURN = 8
_WEIGHT_SLOTS, _STEPS_PER_WEIGHT = 1 << 23, 6


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching a document window to a benchmark item. Word fractions are IDF-weighted.

    Attributes:
        cosine: Minimum cosine similarity to an item passage for the window around a passage to become a candidate.
        subsequence: Minimum fraction of the item's text, excluding its answer, that the window must contain in order.
        subsequence_with_answer: Lower ``subsequence`` threshold that applies if the window also contains the answer.
        answer_share: Minimum fraction of the answer, in any order, for the answer to count as present.
        min_words: Shorter items require an exact match. A window with this many consecutive words of a longer item is
            a candidate regardless of cosine similarity, so no verbatim copy is missed.
        chance_words: Items of up to this many words can occur in clean text by chance. Such a match is reported, but
            is conclusive only if it covers at least half of the document.
        rank: Number of dimensions of the latent space.
        probes: Number of index cells (about 256 item passages each) searched per passage and benchmark block.
        run_words: Number of consecutive item words that counts as a match, regardless of the item's length.
        half_run_words: Shorter run length that is sufficient if the run covers at least half of the item's words.
    """

    cosine: float = 0.5
    subsequence: float = 0.7
    subsequence_with_answer: float = 0.5
    answer_share: float = 0.8
    min_words: int = 8
    rank: int = 128
    run_words: int = 64
    half_run_words: int = 32
    chance_words: int = 4
    probes: int = 24


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace ``leaks``: the ``item_id``, ``conclusive`` flag and evidence of each item found in ``text``.

    The evidence is ``subsequence``, ``answer_share``, ``cosine`` and the ``route`` by which the item was found:
    ``latent`` if the cosine threshold was met, otherwise ``phrase``, or ``short`` for an exact match of a short item.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last quarter of the text.
    It is indexed in blocks of about ``block_bytes``, and each machine loads at most one block at a time. All blocks
    share one latent space over the benchmark's 65,536 most frequent words, so the documents are read three times
    regardless of benchmark size. Rarer words still count as evidence. Case and punctuation are ignored.

    Null texts in either input are treated as empty, and an empty benchmark flags nothing. IDs may be null or
    duplicated. Each row's leaks are sorted and deduplicated by item ID, keeping the best evidence. Other benchmark
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    matches = empty_frame(spark, _LEAK_COLUMNS)
    blocks = _SharedObjectStore(spark, _iter_benchmark_blocks(benchmark, block_bytes))
    if blocks:
        item_texts = _SharedObjectStore(
            spark, (items["text"].combine_chunks() for items in blocks)
        )
        space = fit_latent_space(
            texts, item_texts, _find_most_frequent_words(item_texts), thresholds.rank
        )
        indexes = _SharedObjectStore(
            spark, (BenchmarkIndex(items, space, thresholds) for items in blocks)
        )
        matches = map_batches(texts, _search_indexes, _LEAK_COLUMNS, space, indexes)
    leaks = materialize(
        matches.groupBy("row_key", "text_key", "item_id")
        .agg(F.max(F.struct(*_EVIDENCE)).alias("leak"))
        .groupBy("row_key", "text_key")
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )
    flagged = join_results(documents, leaks, 64 + 48 * F.size("leaks"))
    return flagged.withColumn("leaks", F.coalesce("leaks", F.array()))


def filter_conclusive_leaks() -> Column:
    """Filter a flagged document's ``leaks`` to the conclusive matches."""
    return F.filter("leaks", lambda leak: leak["conclusive"])


class _SharedObjectStore[Item]:
    """Objects pickled to shared storage. The driver and tasks can iterate repeatedly, loading one at a time."""

    def __init__(self, spark: SparkSession, items: Iterable[Item]):
        directory = filesystem.qualify_path(spark, create_temp_dir(spark))
        self._files = []
        for i, item in enumerate(items):
            self._files.append(f"{directory}/{i}")
            with tasks.whole_file(self._files[-1]) as sink:
                pickle.dump(item, sink)

    def __len__(self) -> int:
        return len(self._files)

    def __iter__(self) -> Iterator[Item]:
        for path in self._files:
            with tasks.open_file(path) as source:
                yield pickle.loads(source.read_buffer())


def _find_most_frequent_words(blocks: Iterable[pa.Array]) -> np.ndarray:
    """Return the top words' hashes. Ties are broken by hash so that later blocks retain equally many rare words."""
    counts = Counter()
    for texts in blocks:
        counts.update(Words.normalised(texts).hashes().tolist())
        counts = Counter(
            dict(nlargest(_LATENT_WORDS, counts.items(), key=lambda entry: entry[::-1]))
        )
    return np.array(sorted(counts), np.uint64)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield blocks of non-empty items, with the answer appended to ``text`` and question and answer word counts."""
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + 16)
        ).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        ids, texts, answers = (
            column.combine_chunks() for column in block.sort_by("text")
        )
        full_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), answers.cast(pa.string()), " "
        )
        total_words, answer_words = (
            np.diff(Words.normalised(part).bounds) for part in (full_texts, answers)
        )
        lengths = {
            "question_words": total_words - answer_words,
            "answer_words": np.where(
                answer_words > 0, answer_words, -(-total_words // 4)
            ),
        }
        if len(
            block := pa.table({"item_id": ids, "text": full_texts, **lengths}).filter(
                total_words > 0
            )
        ):
            yield block


class BenchmarkIndex:
    """Search index for one block of benchmark items, embedded in a latent space fitted to all items and the corpus."""

    def __init__(self, items: pa.Table, space: LatentSpace, thresholds: LeakThresholds):
        texts = items["text"].combine_chunks()
        self.rules = thresholds
        self.item_ids = items["item_id"].combine_chunks()
        self._vocabulary = np.unique(Words.normalised(texts).hashes())
        self._items, self._idf = Passages(texts, self._vocabulary), space.weights(
            self._vocabulary
        )
        self._directions = space.directions(self._items.over(space.vocabulary))
        self._cells = CosineIndex(self._directions)
        self._lengths = np.diff(self._items.bounds)
        self._answer_words = items["answer_words"].to_numpy()
        question_words = items["question_words"].to_numpy()
        self._scored_words = np.where(
            question_words >= thresholds.min_words, question_words, self._lengths
        )
        self._weights = np.array(
            [self._idf[self._scored(item)].sum() for item in range(len(items))]
        )
        self._short = defaultdict(dict)
        for item, width in enumerate(
            np.where(question_words > 0, question_words, self._lengths).tolist()
        ):
            if width < thresholds.min_words:
                self._short[width].setdefault(
                    window_hashes(splitmix64(self._terms(item)), width)[0], []
                ).append(item)
        term_items = np.repeat(np.arange(len(items)), self._lengths)
        self._holdings, self._held_counts = np.unique(
            self._holding(term_items, self._items.terms), return_counts=True
        )
        self._weight_steps = np.zeros(
            min(len(items) * self._items.columns, _WEIGHT_SLOTS) + len(self._idf),
            np.uint8,
        )
        quantized_weights = np.ceil(
            self._idf[self._items.terms] * _STEPS_PER_WEIGHT
        ).astype(np.uint8)
        np.maximum.at(
            self._weight_steps,
            self._first_slot(term_items) + self._items.terms,
            quantized_weights,
        )
        self._run_words = np.clip(
            -(-self._lengths // 2), thresholds.half_run_words, thresholds.run_words
        )
        self._run_weights = np.array(
            [self._lightest_run(item) for item in range(len(items))]
        )
        ngrams, ngram_passages = _phrases(self._items, thresholds.min_words)
        order = np.lexsort([ngram_passages, ngrams])
        unique_idx = order[
            find_run_offsets(ngrams[order], self._items.texts[ngram_passages[order]])[
                :-1
            ]
        ]
        self._phrase_holders = ngram_passages[unique_idx]
        self._phrase_bounds = find_run_offsets(ngrams[unique_idx])
        self._phrases = pa.array(ngrams[unique_idx][self._phrase_bounds[:-1]])

    def leaks(self, passages: Passages, embeddings: np.ndarray) -> Iterator[tuple]:
        """Yield the text index, item index and evidence for each window that matches an item."""
        passages = passages.over(self._vocabulary)
        thresholds = self.rules
        row, item, start, end, cosine = self._stretches(passages, embeddings)
        min_subsequence = min(
            thresholds.subsequence, thresholds.subsequence_with_answer
        )
        min_weights = (
            np.minimum(min_subsequence * self._weights, self._run_weights)
            - 1e-6 * self._weights
        )
        for chunk in portions(end - start, _CELLS_AT_ONCE):
            upper_bounds = self._weight_bounds(
                item[chunk],
                *passages.strides_over(row[chunk], start[chunk], end[chunk]),
            )
            candidates = chunk.start + np.flatnonzero(
                upper_bounds >= min_weights[item[chunk]]
            )
            overlap_weights = self._shared_weights(
                passages.terms, item[candidates], start[candidates], end[candidates]
            )
            for i in candidates[overlap_weights >= min_weights[item[candidates]]]:
                window = passages.terms[start[i] : end[i]]
                subsequence, answer_share = self.evidence(item[i], window)
                cutoff = (
                    min_subsequence
                    if answer_share >= thresholds.answer_share
                    else thresholds.subsequence
                )
                if subsequence >= cutoff or self._holds_run(item[i], window):
                    route = LATENT if cosine[i] >= thresholds.cosine else PHRASE
                    yield row[i], item[i], True, subsequence, answer_share, round(
                        float(cosine[i]), 3
                    ), route
        yield from self._short_leaks(passages, embeddings)

    def evidence(self, item: int, window: np.ndarray) -> tuple[float, float]:
        """Return the IDF-weighted fractions of the item (in order) and its answer (in any order) in the window."""
        question = self._scored(item)
        answer = self._terms(item)[-self._answer_words[item] :]
        idf = self._idf
        subsequence = (
            max_common_subsequence_weight(
                question, idf[question], window[np.isin(window, question)]
            )
            / idf[question].sum()
        )
        answer_share = idf[answer] @ np.isin(answer, window) / idf[answer].sum()
        return round(float(subsequence), 6), round(float(answer_share), 6)

    def _terms(self, item: int) -> np.ndarray:
        return self._items.terms[
            self._items.bounds[item] : self._items.bounds[item + 1]
        ]

    def _scored(self, item: int) -> np.ndarray:
        """Return the item's question terms, including the answer only if the question is too short to score alone."""
        return self._terms(item)[: self._scored_words[item]]

    def _short_leaks(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple]:
        for width, items_by_ngram in self._short.items():
            ngrams, ngram_passages = _phrases(passages, width)
            hits = np.flatnonzero(
                np.isin(ngrams, np.array(list(items_by_ngram), np.uint64))
            )
            unique_hits = {
                (passages.texts[ngram_passages[hit]], ngrams[hit]): ngram_passages[hit]
                for hit in hits
            }
            for (row, ngram), passage in unique_hits.items():
                words = passages.terms[passages.bounds[row] : passages.bounds[row + 1]]
                conclusive = width > self.rules.chance_words or 2 * width >= len(words)
                for item in items_by_ngram[ngram]:
                    cosine = (
                        embeddings[passage]
                        @ self._directions[self._items.texts.searchsorted(item)]
                    )
                    yield row, item, conclusive, *self.evidence(item, words), round(
                        float(cosine), 3
                    ), SHORT

    def _lightest_run(self, item: int) -> float:
        """Return the minimum weight of a run that counts as a match, or infinity if the item is too short for one."""
        prefix_sums = np.append(0, np.cumsum(self._idf[self._terms(item)]))
        width = self._run_words[item]
        return (prefix_sums[width:] - prefix_sums[:-width]).min(initial=np.inf)

    def _holds_run(self, item: int, window: np.ndarray) -> bool:
        run_hashes = (
            window_hashes(splitmix64(terms), int(self._run_words[item]))
            for terms in (self._terms(item), window)
        )
        return np.isin(*run_hashes).any()

    def _stretches(
        self, passages: Passages, embeddings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return windows around candidate passages, wide enough to contain any item copy that overlaps the passage."""
        pairs = [
            *self._close_pairs(embeddings),
            *self._quoting_pairs(passages, embeddings),
        ]
        passage, item, cosine = map(np.concatenate, zip(*pairs))
        row = passages.texts[passage]
        length = self._lengths[item]
        bucket = passages.starts[passage] // length
        order = np.lexsort([-cosine, bucket, item, row])
        best = order[find_run_offsets(row[order], item[order], bucket[order])[:-1]]
        best = best[length[best] >= self.rules.min_words]
        text_start = passages.bounds[row]
        text_end = passages.bounds[row + 1]
        start = np.maximum(text_start + (bucket - 1) * length, text_start)
        end = np.minimum(text_start + (bucket + 2) * length + PASSAGE_WORDS, text_end)
        return row[best], item[best], start[best], end[best], cosine[best]

    def _close_pairs(self, embeddings: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for passage, neighbor, cosine in self._cells.close_pairs(
            embeddings, self.rules.cosine, self.rules.probes
        ):
            yield passage, self._items.texts[neighbor], cosine

    def _quoting_pairs(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield passage, item and cosine wherever an item n-gram starts, even if its context dilutes the similarity."""
        ngrams, ngram_passages = _phrases(passages, self.rules.min_words)
        ngram_idx = pc.index_in(ngrams, self._phrases).fill_null(-1).to_numpy()
        ngram_passages = ngram_passages[ngram_idx >= 0]
        ngram_idx = ngram_idx[ngram_idx >= 0]
        counts = np.diff(self._phrase_bounds)[ngram_idx]
        for chunk in portions(counts, _CELLS_AT_ONCE // embeddings.shape[1]):
            item_passage = self._phrase_holders[
                concat_ranges(self._phrase_bounds[ngram_idx[chunk]], counts[chunk])
            ]
            pairs = np.unique(
                np.repeat(ngram_passages[chunk], counts[chunk]) * len(self._items)
                + item_passage
            )
            passage, item_passage = np.divmod(pairs, len(self._items))
            yield passage, self._items.texts[item_passage], np.vecdot(
                embeddings[passage], self._directions[item_passage]
            )

    def _weight_bounds(
        self, item: np.ndarray, strides: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute a cheap upper bound on :meth:`_shared_weights` from a lookup table of rounded-up item weights."""
        quantized_weights = self._weight_steps.take(
            strides + np.repeat(self._first_slot(item), counts)[:, None]
        )
        starts = bounds(counts)[:-1] * quantized_weights.shape[1]
        return (
            np.add.reduceat(quantized_weights.ravel(), starts, dtype=np.uint32)
            / _STEPS_PER_WEIGHT
        )

    def _first_slot(self, items: np.ndarray) -> np.ndarray:
        return items * self._items.columns % _WEIGHT_SLOTS

    def _shared_weights(
        self, terms: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Compute each window's weighted bag-of-words overlap with its item, an upper bound on their LCS weight."""
        window_idx = np.repeat(np.arange(len(item)), end - start)
        terms = terms[concat_ranges(start, end - start)]
        key_idx = (
            pc.index_in(
                self._holding(item[window_idx], terms), pa.array(self._holdings)
            )
            .fill_null(-1)
            .to_numpy()
        )
        pairs, counts = np.unique(
            (window_idx * len(self._holdings) + key_idx)[key_idx >= 0],
            return_counts=True,
        )
        window_idx, key_idx = np.divmod(pairs, len(self._holdings))
        weights = self._idf[self._holdings[key_idx] % self._items.columns]
        return np.bincount(
            window_idx,
            weights * np.minimum(counts, self._held_counts[key_idx]),
            len(item),
        )

    def _holding(self, items: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return items * self._items.columns + terms


def _phrases(passages: Passages, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting passage of every n-gram of ``width`` in-vocabulary words within a text."""
    width = max(width, 1)
    oov_cumsum = np.append(0, np.cumsum(passages.terms == 0))
    positions = np.flatnonzero(oov_cumsum[width:] == oov_cumsum[:-width])
    text_idx = passages.bounds.searchsorted(positions, "right") - 1
    positions = positions[positions + width <= passages.bounds[text_idx + 1]]
    passage = (passages.bounds[passages.texts] + passages.starts).searchsorted(
        positions, "right"
    ) - 1
    return window_hashes(splitmix64(passages.terms), width)[positions], passage


def _search_indexes(
    batches: Batches, space: LatentSpace, indexes: Iterable[BenchmarkIndex]
) -> Batches:
    """Split and embed a few megabytes of text at a time, reusing the embeddings to search each block's index."""
    for batch_group in batched(split_text_batches(batches), _SLICES_PER_TURN):
        passages = [Passages(batch["text"], space.vocabulary) for batch in batch_group]
        embedded_batches = list(
            zip(batch_group, passages, map(space.directions, passages))
        )
        for index in indexes:
            for batch, *search_args in embedded_batches:
                if leaks := list(index.leaks(*search_args)):
                    rows, items, *evidence = map(np.array, zip(*leaks))
                    columns = [
                        batch["row_key"].take(rows),
                        batch["text_key"].take(rows),
                        index.item_ids.take(items),
                    ]
                    yield pa.record_batch(
                        [*columns, *evidence], ["row_key", "text_key", *_EVIDENCE]
                    )

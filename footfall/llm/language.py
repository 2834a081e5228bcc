"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import bounds, to_byte_buffer, split_text_batches
from footfall.llm.frames import sanitize_text, with_computed_columns
from footfall.tasks import Batches, map_batches

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

# N-grams with no letters hash to this bucket. It has no weight, so training reuses it to store the document count.
_BLANK = 0
_LANGUAGES_PER_FLUSH = 32
# Letters in a language's alphabet exceed this probability; most buckets that a foreign letter may hash to do not.
_USUAL_LETTER_CHANCE = 2e-5
# A language's typical n-grams are the most frequent ones that together cover this fraction of its text.
_USUAL_SHARE = 0.98
# When selecting typical n-grams, counts are clipped to this factor times the count of the n-gram at this rank.
_LEVEL_FACTOR, _LEVEL_RANK = 32, 256


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashed character n-grams of length 1 to ``longest``, taken from lowercased text with non-letters masked out."""

    longest: int = 4
    bucket_bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the column indices and row offsets of a sparse matrix of ones with one row per text."""
        padding = " " * self.longest
        padded = pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts.cast(pa.string())), padding, ""
        )
        row_offsets = bounds(pc.utf8_length(padded).to_numpy())[:-1]
        code_points = np.frombuffer(
            to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        letters = _build_letter_table().take(code_points)
        hashes = np.zeros(len(letters), np.uint32)
        for shift in range(self.longest):
            hashes = (hashes[: len(letters) - shift] + letters[shift:]) * np.uint32(
                0x9E3779B1
            )
            hashes ^= hashes >> 15
            ngram_hashes = hashes * np.uint32(pow(0x85EBCA6B, shift + 1, 1 << 32))
            yield (ngram_hashes >> (32 - self.bucket_bits)).astype(np.intp), row_offsets


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, 0)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's log prior and the log-likelihood of each n-gram bucket.

    ``usual`` is a mask of each language's typical n-grams; ``coverage`` is their expected fraction of unseen text.
    """

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    usual: np.ndarray
    coverage: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        if self.languages and has_letter.any():
            matrices = self.ngrams.sparse_rows(texts.filter(has_letter))
            unigrams = next(matrices)
            log_joint = self._log_joint(chain([unigrams], matrices), has_letter.sum())
            lang_ids[has_letter] = log_joint.argmax(axis=0)
            scores[has_letter] = self._in_learned_script(*unigrams) / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def fit(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return each text's ratio of observed to expected typical n-grams, capped at 1; 0 for an unknown language."""
        lang_ids = pc.index_in(languages, pa.array(self.languages, pa.string()))
        is_known = lang_ids.is_valid().to_numpy(zero_copy_only=False)
        fit_scores = np.zeros(len(texts))
        if is_known.any():
            lang_ids = lang_ids.drop_null().to_numpy()
            observed = 1
            expected = 1
            for columns, row_offsets in self.ngrams.sparse_rows(texts.filter(is_known)):
                rows = np.repeat(lang_ids, np.diff(row_offsets, append=len(columns)))
                observed += np.add.reduceat(
                    self.usual[rows, columns], row_offsets, dtype=np.int64
                )
                expected += self.coverage[lang_ids] * np.add.reduceat(
                    columns != _BLANK, row_offsets, dtype=np.int64
                )
            fit_scores[is_known] = np.minimum(observed / expected, 1)
        return fit_scores

    def _log_joint(
        self, matrices: Iterable[tuple[np.ndarray, np.ndarray]], count: int
    ) -> np.ndarray:
        log_joint = np.repeat(self.log_priors[:, None], count, axis=1)
        for columns, row_offsets in matrices:
            for lang_scores, weights in zip(log_joint, self.log_probabilities):
                lang_scores += np.add.reduceat(weights.take(columns), row_offsets)
        return log_joint

    def _in_learned_script(
        self, unigrams: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Check whether at least half of each text's letters are common in some training language."""
        return np.add.reduceat(self._letter_votes.take(unigrams), row_offsets) >= 0

    @cached_property
    def _letter_votes(self) -> np.ndarray:
        max_log_probs = self.log_probabilities.max(axis=0)
        seen = max_log_probs < 0
        votes = np.where(seen & (max_log_probs >= np.log(_USUAL_LETTER_CHANCE)), 1, -1)
        votes[_BLANK] = 0
        return votes


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def train_language_model(
    labelled_df: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Tasks pre-aggregate
    their counts, so a dominant language does not create a hot key. Only the model is collected to the driver; a
    ``ValueError`` is raised if languages times buckets exceeds ``MAX_MODEL_CELLS``.
    """
    train_df = labelled_df.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    if train_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"A model of {ngrams.buckets} buckets holds {max_languages} languages at most; use fewer bucket_bits."
        )
    totals = (
        map_batches(
            train_df, _count_ngrams, "lang string, bucket long, count long", ngrams
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), ngrams.buckets))
    lang_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_ids, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    log_priors = np.log(counts[:, _BLANK] / max(counts[:, _BLANK].sum(), 1))
    counts[:, _BLANK] = 0

    # Skip buckets unseen in training: they carry no signal, and smoothing them would favour the smallest language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        ngrams, languages, log_priors, log_probabilities, *_find_typical_ngrams(counts)
    )


def _find_typical_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each language's typical n-grams and their expected coverage of unseen text.

    Coverage discounts the first occurrence of each n-gram, so it is low for languages with little training data.
    The highest counts are clipped so that one long, repetitive text cannot make all the others look atypical.
    """
    is_typical = np.zeros(counts.shape, bool)
    coverage = np.zeros(len(counts))
    for lang_id, lang_counts in enumerate(counts):
        lang_counts = np.minimum(
            lang_counts, max(_LEVEL_FACTOR * np.sort(lang_counts)[-_LEVEL_RANK:][0], 1)
        )
        descending = np.sort(lang_counts)[::-1]
        is_typical[lang_id] = (
            lang_counts
            >= descending[
                np.searchsorted(descending.cumsum(), _USUAL_SHARE * lang_counts.sum())
            ]
        )
        coverage[lang_id] = (
            lang_counts[is_typical[lang_id]] - 1
        ).sum() / lang_counts.sum()
    return is_typical, coverage


def _count_ngrams(batches: Batches, ngrams: CharacterNgrams) -> Batches:
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Batches:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].filter(has_letter).unique().to_pylist():
            if (
                language not in counts_by_lang
                and len(counts_by_lang) == _LANGUAGES_PER_FLUSH
            ):
                yield from flush()
            counts = counts_by_lang.setdefault(
                language, np.zeros(ngrams.buckets, np.int64)
            )
            for chunk in split_text_batches(
                [batch.filter(pc.and_(has_letter, pc.equal(batch["lang"], language)))]
            ):
                doc_count = counts[_BLANK] + len(chunk)
                for columns, _ in ngrams.sparse_rows(chunk["text"]):
                    counts += np.bincount(columns, minlength=ngrams.buckets)
                counts[_BLANK] = doc_count
    yield from flush()


def identify_language(
    documents: DataFrame, model: LanguageModel, with_fit: bool = False
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its posterior probability.

    The posterior is normalised over the training languages, so it is near 1 even for text in none of them. The score
    is therefore set to 0 if most letters are rare in every training language, as with an unseen script. To detect
    gibberish in a known script, ``with_fit`` adds ``fit``, which is near 1 if the n-grams are typical of the language.

    Rows are scored independently, including duplicates. Only ``text`` is read, and existing columns with the output
    names are overwritten. Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model
    is empty. Ties are broken alphabetically. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        language, score = broadcast_model.value.predict(texts).flatten()
        fit = [pa.array(broadcast_model.value.fit(texts, language))] if with_fit else []
        return pa.StructArray.from_arrays(
            [language, score, *fit], ["lang_pred", "score", "fit"][: 2 + with_fit]
        )

    return with_computed_columns(
        documents,
        predict_batch,
        "lang_pred string, score double" + ", fit double" * with_fit,
    )

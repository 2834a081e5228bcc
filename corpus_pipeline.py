"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All stages but the last preserve the input schema, including any extra columns, and all return an
empty result for empty input. No stage truncates text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import filter_conclusive_leaks, flag_leaks
from footfall.llm.language import UNDETERMINED, identify_language, train_language_model
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.queries import encode_pieces_with_round_trip, read_corpus_table
from footfall.llm.secret_scan import scan_secrets
from footfall.workspace import materialize, scratch_tables

MIN_LANGUAGE_SCORE = 0.65
MIN_LANGUAGE_FIT = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify confidently.

    Drops texts that are null, empty, letterless, mostly in another script, gibberish or tied between two languages.
    Long texts are scored in full, and duplicate rows get the same result. Unlabelled documents are classified like any
    other; if no document has a label, no model can be trained and every document containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    predictions_df = identify_language(_wrap_input_rows(docs), model, with_fit=True)
    return predictions_df.filter(
        is_known_language & (F.col("fit") >= MIN_LANGUAGE_FIT)
    ).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact or near duplicates.

    Null and empty texts count as duplicates of each other, and long texts are aligned in full. Ties on id are broken
    by the smallest text, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, anywhere in a text of any length.

    Null and empty texts never match. Duplicate rows and rows that share an id are each checked on their own text.
    """
    flagged_df = flag_leaks(
        _wrap_input_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(F.size(filter_conclusive_leaks()) == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``; rows without secrets are unchanged.

    No rows are dropped, including duplicates. Null and empty texts have no secrets, long texts are scanned in full, and
    overlapping or tied matches share one placeholder.
    """
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.isnull("redacted"), F.col("row")).otherwise(redacted_row)
    return scan_secrets(_wrap_input_rows(docs)).select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece ``ids`` of each row and whether they round-trip to the original text.

    Produces one output row per input row, including duplicates. Null and empty texts have no ids, long texts are never
    truncated, and ties between segmentations are broken as in the SentencePiece library.
    """
    return encode_pieces_with_round_trip(docs)


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and nest the original row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as checkpoint:
        for stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

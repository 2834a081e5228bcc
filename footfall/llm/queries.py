"""Queries that run each operator on a full table of a data directory with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.byte_pair_codec import encode_byte_pairs
from footfall.llm.byte_pair_model import BytePairModel
from footfall.llm.chat import rotate_perspectives
from footfall.llm.conversation_repair import repair_conversations
from footfall.llm.decontamination import SHORT, filter_conclusive_leaks, flag_leaks
from footfall.llm.frames import sanitize_text
from footfall.llm.language import identify_language, train_language_model
from footfall.llm.near_duplicates import cluster_near_duplicates
from footfall.llm.piece_codec import encode_pieces
from footfall.llm.piece_model import PieceModel
from footfall.llm.repeated_passages import remove_repeated_passages
from footfall.llm.secret_scan import scan_secrets
from footfall.llm.source_divergence import audit_sources
from footfall.llm.token_store import write_token_store
from footfall.llm.top_k import top_k
from footfall.llm.warc import read_warc, with_originals, write_warc
from footfall.primitives.frames import with_pushdown_barrier
from footfall.sources.tables import table_location
from footfall.workspace import materialize, create_temp_dir


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``embeddings``, ``conversations`` or ``benchmark``."""
    return spark.read.parquet(table_location(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, defaulting to the local directory set in ``TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file:' + str(Path(os.environ['TOKENIZER_DIR']).absolute())}/{name}"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is a duplicate of another document."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the size and digest of each page's payload."""
    location = f"{create_temp_dir(spark)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), location)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_warc(spark, location).withColumns(payload_cols)
    record_metadata = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *payload_cols
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    return with_originals(record_metadata, "page_id", *payload_cols).select(
        "page_id",
        *(
            F.when(is_revisit, F.col("original")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in payload_cols
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
      FROM pages)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store every document's token ids, read them back through the index, and return their offset and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    location = f"{create_temp_dir(spark)}/tokens"
    store = write_token_store(
        documents,
        location,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return store.read(documents, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product of every 50th vector, with components quantised to 1/256.

    Vectors with a null or non-finite component are excluded.
    """

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(scaled)

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    vectors = with_pushdown_barrier(vectors, "embedding")
    return top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, whole_numbers=True
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.components, c.components)]), 0)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces_with_round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def encode_pieces_with_round_trip(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode the given documents and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``."""
    model = PieceModel.load(
        documents.sparkSession,
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    hashed_df = documents.withColumn("text_hash", F.xxhash64(sanitize_text()))
    return encode_pieces(
        hashed_df, model, keep=["doc_id", "text_hash"], with_decoded=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trip"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per conversation and participant, with the spans to train on."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word window, and hash the remaining text."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
  SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM places
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
  SELECT doc_id, place, word, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it contains, and its highest overlap with one."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size(filter_conclusive_leaks()) > 0).alias("contaminated"),
        filter_conclusive_leaks()["item_id"].alias("item_ids"),
        F.coalesce(
            F.array_max(filter_conclusive_leaks()["subsequence"]), F.lit(0.0)
        ).alias("overlap"),
        filter_conclusive_leaks()["route"].alias("routes"),
        F.filter("leaks", lambda leak: leak["route"] == SHORT)["item_id"].alias(
            "short_item_ids"
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all its secrets, encoded or not."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["layers"]) == 0
    )
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_kind, ["assign", "access", "hex"]),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, the pairwise divergence between sources and each source's 200 most distinctive terms."""
    return audit_sources(
        read_corpus_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
uses AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
overall AS (SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
  SELECT lang, source, term, n, q,
         1 + 1000000000 * (coalesce(n, 0) + 1) // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
  FROM sources JOIN overall USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)),
sums AS (
  SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
  SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
  FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source)
  LEFT JOIN sums USING (lang, source, item)
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the count and digest of every document's byte-level BPE ids, and the digest of the decoded text."""
    model = BytePairModel.load(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_byte_pairs(documents, model, packed=True, with_decoded=True).select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's faults, the minimum-cost edits that make roles alternate, and the repaired messages."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))

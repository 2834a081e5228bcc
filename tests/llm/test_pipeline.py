from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose.text(30, "item")
ARTICLE = prose.text(200, "article")
LONG = "a long text " * 100_000

# Synthetic documents; the password is fake.
TEXTS = {
    1: ARTICLE,
    2: prose.replace_words(ARTICLE, [5, 99], 1),
    3: f"{prose.text(50, 3)} {ITEM} {prose.text(50, 4)}",
    4: "log in with password=made-up-1 today",
    5: None,
    6: "12345",
    7: LONG,
    None: "this one has no id",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None if doc_id == 4 else "en", None, text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    documents_df = prose.with_extra_columns(
        spark.createDataFrame(rows + rows[:1], DOCUMENT_SCHEMA),
        "row",
        "score",
        "leaks",
        "secrets",
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_token_ids_reflect_all_pipeline_stages(spark, corpus_dir, tokenizer_dir):
    tokenizer = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    actual = Counter(
        (row.doc_id, tokenizer.decode(row.ids))
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    )
    assert actual == Counter(
        [
            (1, ARTICLE),
            (4, "log in with [SECRET] today"),
            (7, LONG),
            (None, TEXTS[None]),
        ]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [5, 6]),
        ("near_dedup", [1, 2]),
        ("decontamination", [3]),
        ("secret_scan", []),
    ],
)
def test_stage_preserves_schema_and_unaffected_rows(spark, corpus_dir, name, dropped):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, corpus_dir)
    assert result_df.dtypes == documents_df.dtypes
    before = Counter(documents_df.collect())
    after = Counter(result_df.collect())
    redacted = [(4, "log in with [SECRET] today", None, None, 26, *["extra"] * 4)] * (
        name == "secret_scan"
    )
    assert list(after - before) == redacted
    assert sorted(row.doc_id for row in (before - after).elements()) == dropped + [
        4
    ] * len(redacted)


def test_language_filter_drops_unlabeled_text_in_unknown_script(spark, corpus_dir):
    # Synthetic sentences.
    rows = [
        (1, "the children play", "en"),
        (2, "they lead the line", None),
        (3, "τα παιδιά παίζουν", None),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents_df, corpus_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_language_filter_drops_gibberish_and_keeps_sample(
    spark, sample_dir, sample_texts
):
    gibberish_df = spark.createDataFrame(
        [(-1, prose.text(80, "gibberish"), "en", "made-up", 0)], DOCUMENT_SCHEMA
    )
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(
        gibberish_df
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents_df, sample_dir)
    assert {
        row.doc_id for row in filtered_df.select("doc_id").collect()
    } == sample_texts.keys()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4]),
        ("near_dedup", [1, 3]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("secret_scan", [1, 2, 3, 3, 4]),
        ("sentencepiece", [1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_empty_texts_and_duplicate_ids_without_labels(
    spark, corpus_dir, name, kept
):
    rows = [
        (1, ""),
        (2, None),
        (3, "same words"),
        (3, "a tie for this id"),
        (4, "Same words!"),
    ]
    documents_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    assert (
        sorted(
            row.doc_id
            for row in dict(corpus_pipeline.STAGES)[name](
                spark, documents_df, corpus_dir
            ).collect()
        )
        == kept
    )


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus_dir).collect() == []

import math
import zlib
from collections import Counter

import pytest

from footfall.llm import language, queries
from footfall.llm.language import (
    CharacterNgrams,
    identify_language,
    train_language_model,
)
from tests.llm import prose

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("en", "The weather is fine and the children play with their friends."),
    ("en", "What would you think of this?"),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden."),
    ("ru", "Погода хорошая, и дети играют со своими друзьями."),
]

# Synthetic sentences in scripts that do not appear in the sample documents.
NON_LATIN_TEXTS = [
    "Ο καιρός είναι καλός και τα παιδιά παίζουν με τους φίλους τους. ",
    "今天天气很好，孩子们和朋友一起玩。",
    "الطقس جميل والأطفال يلعبون مع أصدقائهم. ",
    "날씨가 좋아서 아이들이 친구들과 놀고 있습니다. ",
]


def train(spark, rows, **options):
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


def ngrams(text):
    padded = (
        "    "
        + "".join(char if char.isalpha() else " " for char in text.lower())
        + "    "
    )
    return [
        gram
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
        if (gram := padded[start : start + n]).strip()
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 < row.score <= 1 for row in predictions
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    counts = {lang: Counter() for lang, _ in LABELLED_TEXTS}
    for lang, text in LABELLED_TEXTS:
        counts[lang].update(ngrams(text))
    vocabulary = set().union(*counts.values())

    def joint_score(lang, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        likelihoods = [
            (counts[lang][gram] + 0.1) / total
            for gram in ngrams(text)
            if gram in vocabulary
        ]
        return math.prod(likelihoods) * sum(
            label == lang for label, _ in LABELLED_TEXTS
        )

    texts = ["e", "in", "the Kinder", "дети", "r 2 d"]
    model = train(spark, LABELLED_TEXTS, ngrams=CharacterNgrams(bucket_bits=22))
    for row in identify_language(
        prose.documents(spark, enumerate(texts)), model
    ).collect():
        joint_scores = {lang: joint_score(lang, row.text) for lang in counts}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_handles_edge_case_rows(spark):
    model = train(
        spark, [*LABELLED_TEXTS, (None, "unlabelled"), ("xx", None), ("yy", "123")]
    )
    assert model.languages == ["de", "en", "ru"]
    german_with_english_prefix = (
        "the children play " * 20_000 + "die Kinder spielen " * 100_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (4, german_with_english_prefix),
        (None, "дети"),
        (5, "the play"),
        (5, "the play"),
    ]
    predictions_df = identify_language(
        prose.documents(spark, rows, "score", "lang", "odd.`name"), model
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang",
        "odd.`name",
        "lang_pred",
        "score",
    ]
    assert Counter(
        (row[0], row[1], round(row[2]))
        for row in predictions_df["doc_id", "lang_pred", "score"].collect()
    ) == {
        **{(1, "und", 0): 1, (2, "und", 0): 1, (3, "und", 0): 1},
        **{(4, "de", 1): 1, (None, "ru", 1): 1, (5, "en", 1): 2},
    }


def test_unseen_script_scores_zero(spark, sample_dir, sample_texts):
    model = train_language_model(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    training_text = max(sample_texts.values(), key=len)
    texts = [
        *(text * 20 for text in NON_LATIN_TEXTS),
        training_text,
        f"{training_text} {NON_LATIN_TEXTS[0]}",
    ]
    predictions = (
        identify_language(prose.documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [round(row.score, 3) for row in predictions] == [0] * len(
        NON_LATIN_TEXTS
    ) + [1, 1]
    assert {row.lang_pred for row in predictions} <= set(model.languages)


def test_score_is_positive_when_at_least_half_of_letters_are_in_known_scripts(spark):
    texts = ["the 12 αβγ", "the αβγδ", "the дети αβγδεζη"]
    predictions_df = identify_language(
        prose.documents(spark, enumerate(texts)), train(spark, LABELLED_TEXTS)
    ).orderBy("doc_id")
    assert [row.score > 0 for row in predictions_df.collect()] == [True, False, True]


def test_breaks_language_ties_alphabetically(spark):
    predictions_df = identify_language(
        prose.documents(spark, [(1, "same")]),
        train(spark, [("b", "same"), ("a", "same")]),
    )
    assert predictions_df.first()[2:] == ("a", 0.5)


def test_handles_empty_tables(spark):
    model = train(spark, [])
    assert identify_language(prose.documents(spark, [(1, "words")]), model).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(prose.documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 * CharacterNgrams().buckets)
    with pytest.raises(ValueError, match="2 languages"):
        train(spark, LABELLED_TEXTS)


def test_gibberish_has_low_fit_despite_high_posterior(spark, sample_dir, sample_texts):
    model = train_language_model(
        queries.read_corpus_table(spark, sample_dir, "documents").filter(
            "doc_id % 2 = 0"
        )
    )
    rows = [(-1, prose.text(80, "gibberish")), (-2, None), *sample_texts.items()]
    predictions = {
        row.doc_id: row
        for row in identify_language(
            prose.documents(spark, rows), model, with_fit=True
        ).collect()
    }
    assert (
        predictions[-1].score > 0.9
        and predictions[-1].fit < 0.35
        and predictions[-2].fit == 0
    )
    assert min(predictions[doc_id].fit for doc_id in sample_texts) > 0.5

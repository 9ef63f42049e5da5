import random
import zlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterbook.llm.language_id import (
    filter_identified,
    train_language_model,
    with_language,
)
from meterbook.llm.language_model import LanguageModel, TrainingConfig
from meterbook.llm.queries import DOCUMENTS, document_languages, is_held_out
from tests.llm.corpus import make_documents, records
from tests.support import assert_rows, make_df, get_query_plan, read_table, sample_dir

FAST_TRAINING = TrainingConfig(buckets=1 << 12, steps=300)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        DOCUMENTS.read(spark, sample_dir("sf0.01")).where(~is_held_out())
    )


@pytest.fixture(scope="module")
def held_out() -> dict[int, tuple[str, str]]:
    rows = read_table(sample_dir("sf0.01"), "documents")
    return {
        row[0]: row[1:3] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }


def test_held_out_documents_are_classified_correctly(spark, held_out):
    result = document_languages(spark, sample_dir("sf0.01"))
    rows = [row for row in records(result) if row["held_out"]]
    assert {row["doc_id"] for row in rows} == set(held_out)
    assert (
        np.mean([row["lang_pred"] == held_out[row["doc_id"]][1] for row in rows])
        >= 0.99
    )
    assert np.mean([row["rejected"] for row in rows]) <= 0.02
    assert "Exchange" not in get_query_plan(result)


def test_scores_are_calibrated_on_single_held_out_words(model, held_out):
    rng = random.Random(4)
    words, languages = zip(
        *(
            (rng.choice(text.split()), lang)
            for text, lang in list(held_out.values()) * 20
        )
    )
    probabilities, _ = model.predict(pa.array(words))
    scores = probabilities.max(axis=1)
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == languages
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert (
        is_correct[scores >= 0.9].mean() > 0.97 > 0.9 > is_correct[scores < 0.9].mean()
    )


def test_handles_edge_case_rows(spark, model, held_out):
    longest_by_lang = {
        lang: text
        for text, lang in sorted(held_out.values(), key=lambda row: len(row[0]))
    }
    mostly_german = longest_by_lang["en"] + " " + longest_by_lang["de"] * 300
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "Это предложение написано на другом языке. " * 20,
        mostly_german,
        mostly_german,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"score": F.lit("mine"), "verdict": F.lit("mine")}
    )
    rows = records(with_language(docs, model).drop("text").orderBy("doc_id"))
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert (
        rows[3]["lang_pred"] in model.languages
        and rows[4]["lang_pred"] == rows[5]["lang_pred"] == "de"
    )
    assert [row["rejected"] for row in rows] == [True] * 4 + [False] * 2
    assert_rows(
        filter_identified(docs, model).drop("text"),
        [(4, "mine", "mine"), (5, "mine", "mine")],
    )
    assert with_language(make_documents(spark, []), model).count() == 0


def test_accepts_foreign_quotes_but_rejects_text_without_dominant_language(
    spark, model, held_out
):
    rng, words_by_lang = random.Random(5), {}
    for text, lang in held_out.values():
        words_by_lang.setdefault(lang, []).extend(text.split())

    def text(*passages):
        return " ".join(
            word
            for lang, count in passages
            for word in rng.choices(words_by_lang[lang], k=count)
        )

    lang_pairs = list(permutations(model.languages, 2))
    texts_with_quotes = [
        text((main_lang, 60), (quoted_lang, 110), (main_lang, 90))
        for main_lang, quoted_lang in lang_pairs
    ]
    mixed_text = text(*[(lang, 1) for lang in model.languages] * 60)
    rows = records(
        with_language(
            make_documents(spark, [*texts_with_quotes, mixed_text]).coalesce(1), model
        ).orderBy("doc_id")
    )
    assert (model.predict(pa.array(texts_with_quotes))[0].max(axis=1) < 0.9).any()
    assert [(row["lang_pred"], row["rejected"]) for row in rows[:-1]] == [
        (main_lang, False) for main_lang, _ in lang_pairs
    ]
    assert rows[-1]["rejected"] and all(0 < row["score"] <= 1 for row in rows)


def test_language_shares_count_all_words_per_text(model, held_out):
    longest_by_lang = {
        lang: text
        for text, lang in sorted(held_out.values(), key=lambda row: len(row[0]))
    }
    german, french = (
        " ".join(longest_by_lang[lang].split()[:100]) + " " for lang in ("de", "fr")
    )
    texts = [None, german * 3000 + french * 1000, "", french, "?"]
    shares = model.language_shares(pa.array(texts), min_confidence=0.9)
    expected = [[0] * 4, [0.75, 0, 0, 0.25], [0] * 4, [0, 0, 0, 1], [0] * 4]
    assert shares == pytest.approx(np.array(expected), abs=0.05)


def test_detects_unseen_script_when_hash_buckets_are_saturated(held_out):
    texts, languages = zip(*held_out.values())
    saturated_model = LanguageModel.fit(
        texts, languages, TrainingConfig(buckets=1 << 10, steps=4000)
    )
    _, is_in_distribution = saturated_model.predict(
        pa.array([max(texts, key=len), "Это предложение написано на другом языке."])
    )
    assert saturated_model.embeddings.any(
        axis=1
    ).mean() > 0.99 and is_in_distribution.tolist() == [True, False]


def test_training_depends_only_on_texts_and_labels(spark):
    docs = DOCUMENTS.read(spark, sample_dir("sf0.001"))
    baseline = train_language_model(docs, max_examples=60, training=FAST_TRAINING)
    retrained = train_language_model(
        docs.select("lang", "text").repartition(5),
        max_examples=60,
        training=FAST_TRAINING,
    )
    assert baseline.languages == ("de", "en", "es", "fr") and np.array_equal(
        baseline.embeddings, retrained.embeddings
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], "und"),
        ([("some text", None), (None, "en"), ("42", "en")], "und"),
        ([("text", "xx")], "xx"),
    ],
)
def test_training_with_zero_or_one_usable_example(spark, rows, expected):
    model = train_language_model(
        make_df(spark, "text string, lang string", rows), training=FAST_TRAINING
    )
    assert_rows(
        with_language(make_documents(spark, ["some text"]), model).select("lang_pred"),
        [(expected,)],
    )

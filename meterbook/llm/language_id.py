"""Identify the language of each document and reject low-confidence predictions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.evaluation import prevent_filter_pushdown
from meterbook.llm.frames import unwrap_rows, wrap_rows
from meterbook.llm.language_model import LanguageModel, TrainingConfig

UNDETERMINED = "und"


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    example_chars: int = 1000,
    training: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a seeded sample of at most `max_examples` excerpts of at most `example_chars` characters each.

    The sample is stratified equally across languages. A text's hash determines whether and where it is excerpted,
    so the model depends only on the texts and labels. Rows with a null label or no letters are skipped, and
    duplicates count once. With no usable rows, the model has no languages and labels every text as undetermined.
    """
    df = labelled_docs.select(
        F.col(text_column).alias("text"),
        F.col(language_column).cast("string").alias("language"),
    )
    df = df.where("language IS NOT NULL").withColumn(
        "draw", F.xxhash64("text", F.lit(training.seed))
    )
    # The sample can cover at most `max_examples` languages, which bounds the size of this broadcast.
    language_counts = (
        df.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .limit(max_examples)
        .toArrow()
    )
    rank_in_language = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    start = (
        F.pmod("draw", F.greatest(F.length("text") - example_chars, F.lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    examples = (
        df.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(language_counts)),
            "language",
        )
        .where(rank_in_language * len(language_counts) < max_examples)
        .select(
            "language",
            "draw",
            prevent_filter_pushdown(
                F.substr("text", start, F.lit(example_chars))
            ).alias("excerpt"),
        )
        .where(F.col("excerpt").rlike(r"\p{L}"))
        .distinct()
        .orderBy(F.xxhash64("draw"), "language")
        .limit(max_examples)
        .toArrow()
    )
    return LanguageModel.fit(
        examples["excerpt"].to_pylist(), examples["language"].to_pylist(), training
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `rejected` columns, without a shuffle.

    `score` is the calibrated probability that the whole text is in `lang_pred`. A document is rejected if its
    score is below `min_confidence` or its subwords are mostly out of vocabulary. A text that is null or has
    no letters is labelled `und`, scores 0 and is rejected. Ties are broken by language name in ascending order,
    and duplicate rows get identical results.

    Quoting another known language does not cause rejection. An in-vocabulary text below `min_confidence` is rescored
    passage by passage, and accepted if the passages that meet the threshold contain most of its words. `lang_pred`
    is then the language with the largest fraction of the words, and `score` is that fraction.
    """
    predictions = wrap_rows(
        docs, verdict=_predict_language(F.col(text_column), model, min_confidence)
    )
    return unwrap_rows(
        predictions,
        **{name: F.col("verdict")[name] for name in ("lang_pred", "score", "rejected")},
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `with_language` does not reject, with their columns unchanged."""
    return docs.where(
        ~_predict_language(F.col(text_column), model, min_confidence)["rejected"]
    )


def _predict_language(
    text: Column, model: LanguageModel, min_confidence: float
) -> Column:
    if not model.languages:
        return F.expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, true AS rejected)"
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, is_identified = _score_texts(texts, model, min_confidence)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            top_language = pa.array(model.languages).take(scores.argmax(axis=1))
            language = pc.if_else(has_letter, top_language, UNDETERMINED)
            score = scores.max(axis=1) * has_letter
            accepted = has_letter & is_identified
            yield pa.StructArray.from_arrays(
                [language, score, ~accepted], ["lang_pred", "score", "rejected"]
            )

    return predict_batches(text)


def _score_texts(
    texts: pa.Array, model: LanguageModel, min_confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-language scores and whether it was identified, at either document or passage level."""
    scores, is_in_vocabulary = model.predict(texts)
    is_identified = is_in_vocabulary & (scores.max(axis=1) >= min_confidence)
    low_confidence_rows = np.flatnonzero(is_in_vocabulary & ~is_identified)
    shares = model.language_shares(texts.take(low_confidence_rows), min_confidence)
    is_mostly_identified = shares.sum(axis=1) > 0.5
    multilingual_rows = low_confidence_rows[is_mostly_identified]
    scores[multilingual_rows], is_identified[multilingual_rows] = (
        shares[is_mostly_identified],
        True,
    )
    return scores, is_identified

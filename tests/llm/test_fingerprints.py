import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from meterbook.llm.fingerprints import (
    LEXICON_SHARES,
    Lexicon,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from meterbook.llm.frames import BROADCAST_BYTES
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, records
from tests.support import assert_rows, make_df, collect_rows, settings

BLANK = ":" * (len(LEXICON_SHARES) - 1)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    originals = [["the", *random_words(rng, 120, vocabulary=3000)] for _ in range(200)]
    base = originals[0]
    uppercased = [word.upper() + "," for word in base[1:]]
    variants = [
        base[::-1] * 2,
        uppercased,
        [*base, "tpyo"],
        base[:90] + originals[1][:30],
    ]
    return [" ".join(words) for words in originals + variants] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def lexicon(spark, texts) -> Lexicon:
    return build_lexicon(make_documents(spark, texts))


@pytest.fixture(scope="module")
def fingerprints(spark, texts, lexicon) -> list[str]:
    return [
        row["fingerprint"]
        for row in records(
            with_fingerprint(make_documents(spark, texts), lexicon).orderBy("doc_id")
        )
    ]


def test_first_signatures_match_iff_terms_in_idf_band_match(
    texts, lexicon, fingerprints
):
    term_sets = [
        frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for text in texts
    ]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    band_terms = {
        term
        for term, count in doc_freqs.items()
        if 0.2 <= math.log(len(texts) / count, len(texts)) <= 0.85
    }
    assert lexicon.head_in_band.sum() == len(band_terms) and not band_terms & {
        "the",
        "tpyo",
    }

    signature_terms = [
        doc_terms & band_terms if len(doc_terms & band_terms) >= 5 else doc_terms
        for doc_terms in term_sets
    ]
    first_signatures = [fingerprint.split(":")[0] for fingerprint in fingerprints]
    assert (
        len(set(zip(signature_terms, first_signatures)))
        == len(set(signature_terms))
        == len(set(first_signatures))
    )


def test_fingerprint_ignores_order_case_stop_words_and_typos(fingerprints):
    assert fingerprints[200:203] == [fingerprints[0]] * 3
    assert fingerprints[204:208] == [BLANK] * 4 and len(set(fingerprints[207:])) == 5


def test_similarity_ranks_edited_text_between_identical_and_unrelated(
    spark, fingerprints
):
    pairs = [
        (fingerprints[0], other)
        for other in [*fingerprints[:1], fingerprints[203], BLANK, *fingerprints[2:200]]
    ]
    pairs = make_df(
        spark, "a string, b string", [(BLANK, BLANK), (None, BLANK), *pairs]
    )
    both_blank, with_null, same, edited, blank, *unrelated = (
        row[0] for row in collect_rows(pairs.select(fingerprint_similarity("a", "b")))
    )
    assert (both_blank, with_null, same, blank) == (1, None, 1, 0)
    assert max(unrelated) < edited < 1


@pytest.mark.parametrize("limit", [1, 9000])
def test_fingerprints_are_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, texts, lexicon, fingerprints, limit
):
    docs = make_documents(spark, texts).withColumns(
        {name: F.lit(0) for name in ("digest", "in_band", "fingerprint")}
    )
    with settings(spark, {BROADCAST_BYTES: limit}):
        split_lexicon = Lexicon.of(lexicon.terms)
        result = with_fingerprint(docs.union(docs), split_lexicon).select(
            "doc_id", "fingerprint"
        )
    assert (
        limit // 2
        <= split_lexicon.head.nbytes + split_lexicon.head_in_band.nbytes
        <= limit
        and split_lexicon.tail is not None
    )
    assert_rows(result, list(enumerate(fingerprints)) * 2)


def test_duplicate_texts_do_not_change_lexicon(spark, texts, lexicon, any_lookup_size):
    lexicon_with_duplicates = build_lexicon(
        make_documents(spark, texts + [texts[0]] * (len(texts) // 2) + [None])
    )
    assert_rows(lexicon_with_duplicates.terms, collect_rows(lexicon.terms))


@pytest.mark.parametrize(
    "copies, are_exact", [(100, True), (100, False), (4000, False)]
)
def test_edited_copy_remains_similar_to_heavily_duplicated_text(
    spark, copies, are_exact
):
    # The texts and their edits are synthetic.
    rng = random.Random(6)
    base = random_words(rng, 400, vocabulary=3000)
    others = [random_words(rng, 120, vocabulary=3000) for _ in range(200)]
    duplicates = [base if are_exact else [*base, f"copy{i}"] for i in range(copies)]
    lexicon_with_duplicates = build_lexicon(
        make_documents(spark, map(" ".join, others + duplicates))
    )

    docs = make_documents(
        spark, map(" ".join, [duplicates[0], base[:300] + others[0][:100], *others[1:]])
    )
    original, *rest = (
        row["fingerprint"]
        for row in records(
            with_fingerprint(docs, lexicon_with_duplicates).orderBy("doc_id")
        )
    )
    pairs = make_df(spark, "a string, b string", [(original, other) for other in rest])
    edited, *unrelated = (
        row[0] for row in collect_rows(pairs.select(fingerprint_similarity("a", "b")))
    )
    assert max(unrelated) < edited < 1


@pytest.mark.parametrize("few", [[], ["only one text"]])
def test_empty_or_single_document_corpus_has_empty_lexicon(spark, few):
    docs = make_documents(spark, few)
    lexicon = build_lexicon(docs)
    assert len(lexicon.head) == 0 and len(
        records(with_fingerprint(docs, lexicon))
    ) == len(few)

"""All benchmark questions in this module are synthetic."""

import re

from pyspark.sql import functions as F

from meterbook.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from meterbook.llm.queries import contaminated_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows, make_df, read_table, sample_dir

QUESTION_TEMPLATE = "{} carries {} of flour and {} hands {} another {}. How much flour does {} now have with {}?"
ITEM = QUESTION_TEMPLATE.format("Tom", "12 kg", "Ann", "Tom", "3 kg", "Tom", "him")
SHORT_ITEM = "Which planet lies closest to the sun?"


def make_benchmark(spark, *texts):
    return make_df(spark, "item_id bigint, text string", enumerate(texts, start=100))


def test_flags_only_verbatim_and_template_matches(spark, any_lookup_size):
    expected_by_text = {
        "filler " * 100_000 + ITEM: (100, 1, 0),
        ITEM.upper().replace(" ", " | "): (100, 1, 0),
        f"{ITEM.lower()} and again {ITEM.lower()}": (100, 2, 0),
        QUESTION_TEMPLATE.format(
            "Mary Jo",
            "4.5 pounds",
            "Émile",
            "Mary Jo",
            "forty two pounds",
            "Mary Jo",
            "her",
        ): (100, 0, 1),
        f"Exercise Book: {ITEM}": (100, 1, 0),
        QUESTION_TEMPLATE.format("Al", "1 kg", "Bo", "Al", "2 kg", "Al", "him")
        + f" Original: {ITEM}": (100, 1, 1),
        f"Quiz: {SHORT_ITEM} Mercury.": (101, 1, 0),
        QUESTION_TEMPLATE.format("Al", "1 kg", "Bo", "Cy", "2 kg", "Di", "him"): (
            None,
            0,
            0,
        ),
        QUESTION_TEMPLATE.format("Al", "1 kg", "Al", "Al", "2 kg", "Al", "him"): (
            None,
            0,
            0,
        ),
        "Tom carries 12 kg of flour home.": (None, 0, 0),
        "Which planet lies closest to the moon? Yes.": (None, 0, 0),
        "Oslo 1 Rome 2 Bern 3 Riga 4 Kyiv 5 Lima 6": (None, 0, 0),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, 0, 0)),
    }
    docs = make_documents(spark, expected_by_text)
    benchmark_df = make_benchmark(
        spark, ITEM, SHORT_ITEM, ITEM, "Yes.", "Al 9 Bo 8 Cy 7 Di 6 Ed 5 Jo 4", "", None
    )
    flagged_df = flag_contaminated(docs, find_leaks(docs, benchmark_df))
    assert_rows(
        flagged_df.select(
            "doc_id", "contaminated", "item_id", "n_copied", "n_refilled"
        ),
        [
            (doc_id, expected[0] is not None, *expected)
            for doc_id, expected in enumerate(expected_by_text.values())
        ],
    )


def assert_matched_items(spark, items, expected_by_text):
    docs = make_documents(spark, expected_by_text)
    flagged_df = flag_contaminated(
        docs, find_leaks(docs, make_benchmark(spark, *items))
    )
    assert_rows(flagged_df.select("text", "item_id"), list(expected_by_text.items()))


def test_template_matches_when_label_is_adjacent_to_name(spark):
    variant = QUESTION_TEMPLATE.format("Al", "1 kg", "Bo", "Al", "2 kg", "Al", "him")
    pears_template = "{0} picks {1} pears and a friend brings more to {0}. {2}How many pears now belong to {0}?"
    expected_by_text = {
        f"Question: {variant}": 100,
        f"Question\n{variant}": 100,
        f"Suppose {variant}": 100,
        "Story: "
        + pears_template.format("Mary Jo", 7, "Question: ")
        + " Answer: 9": 101,
        pears_template.format("Al", 7, ""): 101,
        "Question: "
        + QUESTION_TEMPLATE.format("Al", "1 kg", "Bo", "Cy", "2 kg", "Cy", "him"): None,
        "Question: "
        + QUESTION_TEMPLATE.format("Al", "1 kg", "Al", "Al", "2 kg", "Al", "him"): None,
    }
    assert_matched_items(
        spark, [ITEM, "Task: " + pears_template.format("Tom", 4, "")], expected_by_text
    )


def test_item_with_few_fixed_words_requires_full_template_match(spark):
    items = [
        "What is 15 percent of 240 dollars?",
        "Find 15 percent of 240 dollars plus 3 percent of 80 dollars.",
        "Mary Ann and Billy Bob",
    ]
    expected_by_text = {
        "Quiz: What is 20 percent of 90 euros? Answer: 18": 100,
        "Now find 2 percent of 50 euros plus 7 percent of 10 euros.": 101,
        "Now find 2 percent of 50 euros plus 7 percent of 10 apples.": None,
        "It is 20 percent of 90 euros.": None,
        "Al and Bo": None,
    }
    assert_matched_items(spark, items, expected_by_text)


def test_matches_report_word_offsets_and_never_span_documents(spark):
    words = ITEM.split()
    docs = make_documents(
        spark,
        [
            " ".join(words[:9]),
            " ".join(words[9:18]),
            "a b c " + " ".join(words[2:14]) + " d",
        ],
    )
    leaks = find_leaks(docs.coalesce(1), make_benchmark(spark, ITEM))
    assert_rows(leaks.select("document.id", "first_word", "end_word"), [(2, 3, 15)])


def test_prefix_shared_by_many_items_is_matched_once(spark):
    shared_prefix = (
        "read the following statement carefully and say whether it is true or false"
    )
    benchmark_df = make_benchmark(
        spark, *(f"{shared_prefix} {'x' * length}" for length in range(1, 200))
    )
    assert_rows(
        find_leaks(make_documents(spark, [shared_prefix]), benchmark_df).select(
            "item_id"
        ),
        [(100,)],
    )


def test_remove_contaminated_matches_on_id_and_text(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [*clean_rows, (1, ITEM), (None, ITEM), (None, ITEM)],
    )
    docs = docs.withColumn("document", F.lit("mine"))
    leaks = find_leaks(
        docs, make_df(spark, "item_id bigint, text string", [(None, ITEM)])
    )
    assert_rows(
        remove_contaminated(docs, leaks), [(*row, "mine") for row in clean_rows]
    )
    assert flag_contaminated(docs, leaks).where("contaminated").count() == 3


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(make_documents(spark, [ITEM]), make_benchmark(spark)).count() == 0
    assert (
        find_leaks(make_documents(spark, []), make_benchmark(spark, ITEM)).count() == 0
    )


def test_sample_corpus_matches_reference_ngram_search(spark):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    data_dir = sample_dir("sf0.01")
    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_table(data_dir, "benchmark"))
    )
    expected = [
        (row[0], bool(extract_ngrams(row[1]) & benchmark_ngrams))
        for row in read_table(data_dir, "documents")
    ]
    assert any(is_leak for _, is_leak in expected)
    assert_rows(
        contaminated_documents(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )

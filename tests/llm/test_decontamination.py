"""Tests for benchmark contamination detection, using synthetic items and a naive n-gram search."""

import re

import pytest

from plumbline.llm.decontamination import find_contamination
from plumbline.llm.reports import benchmark_leaks
from tests.support import assert_rows_equal, get_physical_plan, query

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
format_question = (
    "{0} walks {2} {4} to the market and then {3} {4} to the house of {1}. "
    "How much further than {1} does {5} walk on the way home?"
).format
BENCHMARK_ITEM = format_question("Alice", "Bob", "3", "4.5", "miles", "Alice")


@pytest.mark.usefixtures("either_size")
def test_detects_copies_and_consistent_rewordings(table, prose):
    texts = [
        f"{prose(30)} {BENCHMARK_ITEM} {prose(30, 1)}",
        BENCHMARK_ITEM.upper().replace(" ", " |\n"),
        format_question("Priya", "Chen", "twelve", "1,200", "km", "Priya"),
        format_question("Priya", "Chen", "7", "7", "km", "Chen"),
        " ".join(BENCHMARK_ITEM.split()[4:18]),
        " ".join(BENCHMARK_ITEM.split()[4:14]),
        " ".join(reversed(BENCHMARK_ITEM.split())),
    ]
    result_df = find_contamination(
        table(DOCS, *enumerate(texts)), table(ITEMS, (9, BENCHMARK_ITEM))
    )
    rows = result_df.collect()
    leaks = {
        row.doc_id: [(*leak[:2], leak.reworded) for leak in row.leaks] for row in rows
    }
    full_match = [(9, 28, False)]
    reworded_match = [(9, 28, True)]
    partial_match = [(9, 14, False)]
    assert leaks == {
        0: full_match,
        1: full_match,
        2: reworded_match,
        3: [],
        4: partial_match,
        5: [],
        6: [],
    }


def test_detects_item_with_inserted_words(table):
    edited = BENCHMARK_ITEM.replace("of Bob.", "of Bob, who is waiting there.")
    result_df = find_contamination(
        table(DOCS, (1, edited)), table(ITEMS, (9, BENCHMARK_ITEM))
    )
    assert result_df.first().leaks[0].coverage == 1


@pytest.mark.usefixtures("either_size")
def test_detects_mostly_numeric_item_with_different_values(table, prose):
    format_item = "Find the mean of {}, {}, {}, {}, {}, {}, {}, {}, {} and {}".format
    variant = format_item(*range(50, 60))
    numbers = " ".join(map(str, range(50, 70)))
    texts = [
        f"{prose(30)} {variant} {prose(30, 1)}",
        format_item(*range(50, 55), *[50] * 5),
        f"{numbers} and 70",
        f"Find the mean of 1, 2, 3, 4, 5 {prose(10)} {numbers} and 70",
    ]
    items_df = table(ITEMS, (None, format_item(*range(12, 40, 3))))
    rows = find_contamination(
        table(DOCS, *enumerate(texts), (None, variant)), items_df
    ).collect()
    leaks = {row.doc_id: [tuple(leak) for leak in row.leaks] for row in rows}
    full_match = [(None, 15, 1.0, True)]
    assert leaks == {0: full_match, 1: [], 2: [], 3: [], None: full_match}


def test_handles_short_null_and_duplicate_items(table):
    short_item = "name the capital of this land"
    numbers = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
    invalid_items = [(6, "of this"), (7, None), (8, "")]
    items_df = table(
        ITEMS, (5, short_item), (4, short_item), *invalid_items, (None, numbers)
    )
    texts = [
        f"please {short_item}",
        "the capital of this land",
        numbers,
        numbers.replace("1", "7"),
    ]
    result_df = find_contamination(table(DOCS, *enumerate(texts)), items_df)
    assert_rows_equal(
        result_df.select("doc_id", "leaks.item_id"),
        [(0, [4]), (1, []), (2, [None]), (3, [])],
    )


def test_handles_edge_case_rows(table, odd_docs):
    docs_df = odd_docs(BENCHMARK_ITEM)
    items_df = table(ITEMS, (9, BENCHMARK_ITEM))
    result_df = find_contamination(docs_df, items_df)
    assert result_df.columns == [*docs_df.columns, "contaminated", "leaks"]
    expected = [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (3, 0), (4, 1)]
    assert_rows_equal(result_df.selectExpr("doc_id", "int(contaminated)"), expected)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert (
        find_contamination(docs_df, items_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 7
    )


def test_matches_naive_13_gram_search_on_sample_data(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ngrams = {
        item_id: extract_ngrams(text)
        for item_id, text in query("FROM benchmark ORDER BY 1", sample)
    }
    doc_ngrams = {
        doc_id: extract_ngrams(text)
        for doc_id, text in query("SELECT doc_id, text FROM documents", sample)
    }
    expected = [
        (
            doc_id,
            ",".join(
                str(i) for i in item_ngrams if item_ngrams[i] & doc_ngrams[doc_id]
            ),
        )
        for doc_id in doc_ngrams
    ]
    result_df = benchmark_leaks(spark, sample)
    assert_rows_equal(result_df.select("doc_id", "items"), expected)
    assert any(leaked for _, leaked in expected) and "Python" not in get_physical_plan(
        result_df
    )

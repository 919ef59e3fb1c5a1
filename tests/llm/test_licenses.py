"""Tests for license detection, using notices at known offsets and a reference SQL phrase search."""

import re

import pytest

from plumbline.llm import licenses
from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.licenses import find_licenses, word_count
from plumbline.llm.reports import LICENSE_PHRASES_SQL, document_licenses
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"
WORDS = [f"w{number}" for number in range(40)]
LONG_TEMPLATE = Template("long", " ".join([*WORDS[:20], "{w20}", *WORDS[21:]]))


def collect_license_notices(table, texts, templates=TEMPLATES):
    rows = (
        find_licenses(table(DOCS_SCHEMA, *enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(notice) for notice in row.licenses] for row in rows]


def test_each_template_matches_its_own_text(table):
    for template, notices in zip(
        TEMPLATES, collect_license_notices(table, [f"See: {t.text}" for t in TEMPLATES])
    ):
        full_matches = [
            (first_word, label)
            for first_word, _, label, _, coverage in notices
            if coverage == 1
        ]
        assert (1, template.label) in full_matches


@pytest.mark.usefixtures("either_size")
def test_merges_adjacent_diagonals_and_verifies_spans(table):
    texts = [
        ["x", *WORDS[:10], "put", "in", *WORDS[10:30], *WORDS[33:]],
        [*WORDS, *WORDS],
        WORDS[:25],
        [*WORDS[:20], "other", *WORDS[21:]],
        [*WORDS[:24], *["far"] * 50, *WORDS[24:]],
        [*WORDS[18:], *WORDS[:18]],
    ]
    assert collect_license_notices(table, map(" ".join, texts), [LONG_TEMPLATE]) == [
        [(1, 40, "long", False, 37 / 40)],
        [(0, 40, "long", False, 1.0), (40, 80, "long", False, 1.0)],
        *[[]] * 4,
    ]


def test_distinguishes_similar_licenses(table):
    texts = [
        "the GNU Lesser General Public License, version 3",
        "the BSD License",
        "CC BY-SA",
    ]
    labels = [
        {notice[2] for notice in notices}
        for notices in collect_license_notices(table, texts)
    ]
    assert labels == [{"gpl", "lgpl"}, set(), {"cc-by", "cc-by-sa"}]


def test_handles_edge_case_rows(odd_docs):
    docs_df = odd_docs("ALL rights\n reserved")
    result_df = find_licenses(docs_df)
    assert result_df.columns == [*docs_df.columns, "licenses"]
    expected = [
        (1, []),
        (2, []),
        (None, [0]),
        (3, [0]),
        (3, [0]),
        (3, []),
        (4, [150_000]),
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses.first_word"), expected)
    assert find_licenses(docs_df.limit(0)).isEmpty()


def test_counts_words_without_materializing_tokens(spark, table):
    texts = ["", " ", "--", "a", " a  b\n", "é x 😀,İ", "." * 100_000, "a" * 100_000]
    texts += [f"a{chr(code)}b" for code in range(256)]
    docs_df = table(DOCS_SCHEMA, *enumerate(texts), (None, None))
    counts = [len(re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text)) for text in texts]
    assert_rows_equal(
        docs_df.select("doc_id", word_count(docs_df.text)),
        [*enumerate(counts), (None, None)],
    )
    numbers_df = spark.range(1).selectExpr("string(id) AS text")
    assert "regexp_extract_all" not in get_physical_plan(
        numbers_df.select(word_count(numbers_df.text))
    )


def test_tokenizes_only_candidate_documents(table, monkeypatch):
    candidate_ids = []
    matching_windows = licenses.matching_windows

    def spy_matching_windows(df, *args):
        candidate_ids.extend(row.key.id for row in df.collect())
        return matching_windows(df, *args)

    monkeypatch.setattr(licenses, "matching_windows", spy_matching_windows)
    collect_license_notices(
        table,
        [None, "", "a success by all rights", "CC -\nBY", "a copy of the license"],
    )
    assert candidate_ids == [3]


@pytest.mark.parametrize("most_phrases", [0, licenses.MAX_FILTER_PHRASES])
def test_prefilter_has_no_false_negatives(table, monkeypatch, most_phrases):
    monkeypatch.setattr(licenses, "MAX_FILTER_PHRASES", most_phrases)
    templates = [
        Template("loose", " ".join(WORDS[:12])),
        Template("accents", "{İZİN ΟΔΟΣ}"),
        Template("sign", "😀", exact=True),
    ]
    texts = [" ".join(WORDS[3:12]), "x\x00İzİn\t(οδος)", "a_😀", "a😀", None]
    assert collect_license_notices(table, texts, templates) == [
        [(0, 9, "loose", False, 0.75)],
        [(1, 3, "accents", False, 1.0)],
        [(1, 2, "sign", True, 1.0)],
        [],
        [],
    ]


def test_exact_phrases_match_reference_sql(spark, table, sample, tmp_path):
    texts = [
        "cc by cc by",
        "cc_by cc cc-BY",
        "éCC BY, cc\u00a0by",
        "all rİghts reserved",
    ]
    texts += ["cc", None]
    table(DOCS_SCHEMA, *enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample, str(tmp_path)):
        result_df = document_licenses(spark, data_dir).drop("labels", "score")
        assert_matches_sql(result_df, LICENSE_PHRASES_SQL, data_dir)

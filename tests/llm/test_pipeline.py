"""Tests that each pipeline stage filters or transforms the expected synthetic documents."""

import pytest

import corpus_pipeline
from plumbline.runtime import checkpoint
from tests.support import assert_rows_equal, measure_peak_bytes

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, n_chars long, toxicity string, contaminated string"
)


@pytest.fixture(scope="module")
def texts(prose):
    """Return synthetic texts keyed by document ID. The insult and the password are fake."""
    return {
        1: prose(2000, 1),
        2: prose(2000, 1).upper(),
        3: prose(2000, 1) + " more",
        4: f"{prose(50, 4)} snarfle you snarfle",
        5: f"{prose(50, 5)} {prose(20, 99)}",
        6: "log in with password=Hunter2Hunter2 today",
        7: None,
    }


@pytest.fixture(scope="module")
def folder(table, prose, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {doc_id: int(doc_id < 115) for doc_id in range(100, 200)}
    labelled_texts = {
        doc_id: f"{prose(30, doc_id)} {'snarfle' * is_toxic} {prose(30, doc_id + 100)}"
        for doc_id, is_toxic in labels.items()
    }
    rows = [
        (doc_id, text, len(text or ""), "own", "own")
        for doc_id, text in (texts | labelled_texts).items()
    ]
    tables = {
        "documents": table(DOCUMENTS_SCHEMA, *rows, rows[0]),
        "labels": table(
            "doc_id long, toxic int", *labels.items(), (1, None), (None, 1)
        ),
        "benchmark": table("item_id long, text string", (0, prose(20, 99))),
    }
    for name, rows in tables.items():
        rows.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, folder, texts):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 100")
    expected_ids_by_stage = [[1, 1, 2, 3, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = checkpoint(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows_equal(result_df.select("doc_id"), zip(expected_ids))
        docs_df = result_df
    expected = [
        (1, texts[1], len(texts[1])),
        (6, "log in with [REDACTED] today", 28),
        (7, None, 0),
    ]
    assert_rows_equal(docs_df, [(*row, "own", "own") for row in expected])


def test_toxicity_stage_has_low_driver_memory_usage(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        measure_peak_bytes(
            lambda: corpus_pipeline.drop_toxic(spark, docs_df, folder).count()
        )
        < 64 << 20
    )


def test_run_packs_exactly_the_documents_that_pass_all_filters(spark, folder):
    packed_ids_df = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    assert_rows_equal(packed_ids_df, zip([1, 6, 7, *range(115, 200)]))


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )

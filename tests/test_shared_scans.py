"""Tests that use cases produce the same outputs with shared scans as in separate runs."""

import pytest

from plumbline import Rule, RuleSet
from plumbline.plans.all_use_cases import run_all_use_cases
from plumbline.plans.quality_run import run_use_case
from plumbline.sources import config_files
from plumbline.sources.catalog import Catalog, FolderCatalog
from tests.support import assert_rows_equal

TOGETHER = "20240131_080500123"
ALONE = "20240201_080500123"
SALES_SCHEMA = "id int, price double, note string"
ROWS = [
    (1, 5.0, "7"),
    (2, -1.0, ""),
    (2, -1.0, ""),
    (3, -0.0, "x"),
    (None, float("nan"), None),
    (None, None, None),
]
POSITIVE_PRICE_RULE = Rule(2, "price", "price > 0", "positive")
CURRENT = [
    Rule(1, "id", check_uniqueness=True),
    POSITIVE_PRICE_RULE,
    Rule(3, "note", "note IS NOT NULL"),
]
PROPOSED = [
    Rule(1, "price", "price > 0", "above zero", check_uniqueness=True),
    Rule(2, "price", "price < 3 -- a comment"),
    Rule(3, "id", "price > 0"),
    Rule(4, "price", "price > 0", "once more"),
]


def write_use_case_config(spark, root, use_case, rules, where=None):
    source = {
        "sql_statement": f"SELECT * FROM sales WHERE {where or 'true'}",
        "table_name": "sales",
        "database_name": "shop",
        "where_clause": where,
    }
    sources_file = config_files.SOURCES_FILE
    sources_file.write(spark, sources_file.path(root, use_case), list(source), [source])
    config_files.write_rules(
        spark, RuleSet(rules), config_files.RULES_FILE.path(root, use_case)
    )


def read_output_lines(folder):
    return sorted(
        (path.parent.name, line)
        for path in folder.glob("*/*.csv")
        for line in path.read_text().splitlines()[1:]
    )


class TempViewCatalog(Catalog):
    def table_name(self, database, table):
        return table


def test_table_is_scanned_once_per_query_and_once_for_all_invalid_records(
    spark, tmp_path
):
    session = spark.newSession()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sales_df = session.range(10, numPartitions=1).selectExpr(
        "id", "-id AS price", "'' AS note"
    )
    sales_df.mapInArrow(count_rows, sales_df.schema).createTempView("sales")
    write_use_case_config(session, tmp_path, "CURRENT", CURRENT)
    write_use_case_config(session, tmp_path, "PROPOSED", PROPOSED)
    write_use_case_config(session, tmp_path, "LATE", [POSITIVE_PRICE_RULE], "id > 6")
    status_df = run_all_use_cases(
        session, str(tmp_path), catalog=TempViewCatalog(session)
    )
    expected = [("CURRENT", 10, 10), ("PROPOSED", 10, 30), ("LATE", 3, 3)]
    assert_rows_equal(
        status_df.select("use_case", "total_count", "invalid_total"), expected
    )
    assert rows_read.value == 3 * 10


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_shared_scan_outputs_match_separate_runs(spark, table, tmp_path, caplog, rows):
    table(SALES_SCHEMA, *rows).write.parquet(f"{tmp_path}/tables/sales.parquet")
    catalog = FolderCatalog(spark, f"{tmp_path}/tables")
    root = tmp_path / "root"
    use_cases = {
        "CURRENT": (CURRENT, None),
        "PROPOSED": (PROPOSED, None),
        "NO_RULES": ([], None),
        "NUMBERS": (
            [Rule(1, "note", "CAST(note AS int) > 7"), POSITIVE_PRICE_RULE],
            "note RLIKE '^[0-9]+$'",
        ),
        "REPEATED": (
            [POSITIVE_PRICE_RULE],
            "id IN (SELECT id FROM sales GROUP BY id HAVING count(*) > 1)",
        ),
    }
    for name, config in use_cases.items():
        write_use_case_config(spark, root, name, *config)
    status_df = run_all_use_cases(spark, str(root), stamp=TOGETHER, catalog=catalog)
    assert [row.status for row in status_df.collect()] == ["done"] * len(use_cases)
    assert "a shared scan failed" not in caplog.text
    for name in use_cases:
        run_use_case(spark, str(root), name, stamp=ALONE, catalog=catalog)
        executions = root / name / "Executions"
        assert read_output_lines(executions / TOGETHER) == read_output_lines(
            executions / ALONE
        )


def test_rule_error_in_shared_scan_fails_only_its_use_case(spark, table, tmp_path):
    table(SALES_SCHEMA, *ROWS).write.parquet(f"{tmp_path}/tables/sales.parquet")
    catalog = FolderCatalog(spark, f"{tmp_path}/tables")
    root = tmp_path / "root"
    write_use_case_config(spark, root, "CURRENT", CURRENT)
    write_use_case_config(
        spark, root, "RAISES", [Rule(1, "note", "CAST(note AS int) > 0")]
    )
    status_df = run_all_use_cases(spark, str(root), catalog=catalog).drop("error")
    assert_rows_equal(
        status_df,
        [("CURRENT", "done", 6, 3, 3, 5, 3), ("RAISES", "failed", *[None] * 5)],
    )
    assert not (root / "RAISES" / "Executions").exists()

"""Tests for config files, config validation and end-to-end quality runs."""

import csv
import json
from datetime import datetime

import pytest

from plumbline import ConfigError, Rule, RuleSet, Source, cli
from plumbline.insurance import quality_runs
from plumbline.operators.invalid import invalid_values
from plumbline.operators.summary import summarize
from plumbline.operators.validation import Finding, validate_source, validate_config
from plumbline.plans.all_use_cases import run_all_use_cases
from plumbline.plans.quality_run import (
    Execution,
    compare_latest,
    new_run_timestamp,
    run_use_case,
)
from plumbline.sources import config_files
from plumbline.sources.catalog import Catalog, FolderCatalog
from tests.support import assert_rows_equal

STAMP = "20240131_080500123"
LATER_STAMP = "20240201_080500123"
ORDERS_SOURCE = Source(
    "SELECT *, price * 2 AS doubled FROM shop.orders", "orders", "shop"
)
RULES_HEADER = "id;columnName;checkUniqueness;validityRule;validityRuleDescription\n"


@pytest.fixture(scope="module", autouse=True)
def shop_database(spark, table):
    spark.sql("CREATE DATABASE shop")
    rows = [(1, 5, "a"), (2, -1, "b"), (2, -1, None), (4, None, "7")]
    table("id int, price int, note string", *rows).write.saveAsTable("shop.orders")


def write_use_case_config(
    root,
    use_case,
    rules,
    statement=ORDERS_SOURCE.statement,
    where="",
    header=RULES_HEADER,
):
    folder = root / use_case / "Config"
    folder.mkdir(parents=True, exist_ok=True)
    sources_csv = "table_name,database_name,sql_statement,where_clause\n"
    sources_csv += f'orders,shop,"{statement}",{where}'
    (folder / "sources.csv").write_text(sources_csv)
    (folder / "fields_rules.csv").write_text(header + rules)


def read_output_rows(folder):
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_run_timestamp_format():
    assert new_run_timestamp(datetime(2024, 1, 31, 8, 5, 0, 123999)) == STAMP


def test_run_writes_three_outputs_from_catalog_tables(spark, tmp_path):
    rules = "1;id;true;;;\n2;price;0;price > 0;positive;sales\n3;price;;doubled < 9;cheap;sales\n"
    write_use_case_config(
        tmp_path,
        "SHOP",
        rules,
        where="id > 1",
        header=RULES_HEADER.strip() + ";owner\n",
    )
    execution = run_use_case(spark, str(tmp_path), "SHOP", stamp=STAMP)
    folder = tmp_path / "SHOP" / "Executions" / STAMP
    summary = [
        (r["column"], r["unique"], r["invalid"])
        for r in read_output_rows(folder / "summary")
    ]
    assert summary == [("id", "2", ""), ("price", "", "2"), ("price", "", "1")]
    assert [
        row["owner"] for row in read_output_rows(folder / "invalid_records_top")
    ] == ["sales"]
    invalid_df = execution.invalid_records()
    assert_rows_equal(
        invalid_df, [("orders", "-1", 2, "price", "positive", 2, "sales")]
    )


def test_folder_names_may_contain_spaces_commas_and_accents(spark, tmp_path):
    root = tmp_path / "Qualité, 100% checked"
    write_use_case_config(root, "MY SHOP", "1;price;0;price > 0;\n")
    status_df = run_all_use_cases(spark, str(root))
    assert_rows_equal(status_df, [("MY SHOP", "done", 4, 1, 1, 2, 1, None)])


def test_invalid_record_outputs_are_counted_without_header_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("plumbline.plans.quality_run.report_reader")
    rules = "1;price;0;price > 0;;sales;9\n2;note;0;note IS NOT NULL;;;\n"
    write_use_case_config(
        tmp_path, "SHOP", rules, header=RULES_HEADER.strip() + ";owner;Count\n"
    )
    write_use_case_config(tmp_path, "CLEAN", "1;id;0;id > 0;\n")
    expected = [
        ("SHOP", "done", 4, 2, 2, 3, 2, None),
        ("CLEAN", "done", 4, 1, 0, 0, 0, None),
    ]
    assert_rows_equal(run_all_use_cases(spark, str(tmp_path)), expected)


def test_rerun_overwrites_only_execution_with_same_timestamp(spark, tmp_path):
    for stamp, threshold in ((STAMP, -5), (LATER_STAMP, 9), (LATER_STAMP, 0)):
        write_use_case_config(tmp_path, "SHOP", f"1;price;0;price > {threshold};\n")
        run_use_case(spark, str(tmp_path), "SHOP", stamp=stamp)
    (tmp_path / "SHOP" / "Executions" / "20250101_000000000" / "summary").mkdir(
        parents=True
    )
    comparison_df = compare_latest(spark, str(tmp_path), "SHOP")
    assert_rows_equal(
        comparison_df.select("valid_before", "valid_after", "worse"),
        [(0.75, 0.25, True)],
    )
    assert cli.main(["compare", str(tmp_path), "SHOP"]) == cli.FOUND_PROBLEMS


@pytest.mark.parametrize(
    "faulty",
    [
        {"rules": "1;absent;0;;\n"},
        {"rules": "1;price;0;price >;\n"},
        {"rules": "1;price;0;;\n1;id;0;;\n"},
        {"rules": "1;price;0;price > 0;positive; not zero\n"},
        {"rules": "R7;price;0;price > 0;\n"},
        {"rules": "R7;price\n"},
        {"rules": "1;price;0;price > 0;;lost\n"},
        {"rules": "", "statement": "SELECT * FROM absent"},
        {"rules": "", "where": "absent = 1"},
        {"rules": "", "header": "id,columnName\n"},
    ],
)
def test_invalid_config_fails_before_writing_output(spark, tmp_path, faulty):
    write_use_case_config(tmp_path, "SHOP", **faulty)
    with pytest.raises(ConfigError):
        run_use_case(spark, str(tmp_path), "SHOP")
    assert not (tmp_path / "SHOP" / "Executions").exists()


def test_each_rule_is_validated_independently(spark):
    expected = {
        ("PRICE", "price > 0 -- a remark"): Finding.OK,
        ("price", "price IN (SELECT id FROM shop.orders)"): Finding.OK,
        ("price", "doubled > 0"): Finding.SUMMARY_ONLY,
        ("doubled", "price > 0"): Finding.SUMMARY_ONLY,
        ("price", "  "): Finding.NO_RULE,
        (None, "price >"): Finding.NO_COLUMN,
        ("absent", "price >"): Finding.UNKNOWN_COLUMN,
    }
    for condition in (
        "price > 0 AND",
        "price > 0) OR (true",
        "price > 0, id > 0",
        "price * 2",
        "'true'",
        "NULL",
        "*",
        "absent = 1",
        "no_such_function(price)",
        "max(price) > 0",
        "row_number() OVER (ORDER BY id) = 1",
        "explode(array(true))",
        "SELECT true",
        "price < 1" + "0" * 40,
    ):
        expected["price", condition] = Finding.BAD_RULE
    rules = RuleSet(
        Rule(rule_id, *rule_args) for rule_id, rule_args in enumerate(expected)
    )
    findings = validate_source(Catalog(spark), ORDERS_SOURCE, rules).findings
    assert dict(zip(expected, findings.values())) == expected


def test_rules_resolve_only_against_source_query_output(spark):
    grouped_source = Source(
        "SELECT id, count(*) AS n FROM shop.orders GROUP BY id", "orders", "shop"
    )
    rules = RuleSet([Rule(1, "id", "count(*) > 1"), Rule(2, "id", "price > 0")])
    sources = {"GROUPED": grouped_source, "GONE": Source("SELECT 1", "absent", "shop")}
    findings_df = validate_config(
        Catalog(spark), sources, dict.fromkeys([*sources, "NEW"], rules)
    )
    expected = {"GROUPED": "bad_rule", "GONE": "bad_source", "NEW": "no_source"}
    assert_rows_equal(
        findings_df, [(i, *finding) for finding in expected.items() for i in (1, 2)]
    )


def test_non_query_statement_is_rejected_without_being_executed(spark):
    ddl_source = Source(
        "CREATE TEMPORARY VIEW made_by_config AS SELECT 1", "orders", "shop"
    )
    with pytest.raises(ConfigError):
        validate_source(Catalog(spark), ddl_source, RuleSet([]))
    assert not spark.catalog.tableExists("made_by_config")


def test_config_text_round_trips_through_files(spark, table, tmp_path):
    statement = 'SELECT "a,b"\r\nFROM t'
    condition = "x NOT LIKE '%;%' AND x != '\\\"é'"
    sources = [(9, "A", "stale", "t", "d", None), (3, "A", statement, "t", "d", " ")]
    rules = [(2, "A", "x", 1, condition, ""), (1, "A", None, 2, None, None)]
    config_files.export_use_cases(
        table(config_files.SOURCES_SCHEMA, *sources),
        table(config_files.RULES_SCHEMA, *rules),
        str(tmp_path),
    )
    source, loaded_rules = config_files.read_use_case(spark, str(tmp_path), "A")
    assert source == Source(statement, "t", "d", " ")
    assert loaded_rules.lines == (
        Rule(1, None),
        Rule(2, "x", condition, "", check_uniqueness=True),
    )


def test_reads_spreadsheet_config_with_bom_and_crlf(spark, tmp_path):
    write_use_case_config(
        tmp_path, "SHOP", "1;price;1;price > 0;ok\r\n2;id;0\r\n\r\n", header=""
    )
    path = tmp_path / "SHOP" / "Config" / "fields_rules.csv"
    path.write_bytes(
        (RULES_HEADER.strip() + "\r\n").encode("utf-8-sig") + path.read_bytes()
    )
    _, rules = config_files.read_use_case(spark, str(tmp_path), "SHOP")
    assert rules.lines == (Rule(1, "price", "price > 0", "ok", True), Rule(2, "id"))


def test_failures_are_isolated_and_restart_reruns_only_unfinished_use_cases(
    spark, tmp_path
):
    write_use_case_config(tmp_path, "GOOD", "1;price;0;price > 0;\n")
    write_use_case_config(tmp_path, "CUT_SHORT", "1;id;1;;\n")
    write_use_case_config(tmp_path, "NO_COLUMNS", "")
    write_use_case_config(tmp_path, "RAISES", "1;note;0;CAST(note AS INT) > 0;\n")
    write_use_case_config(tmp_path, "UNSOUND", "1;absent;0;;\n")
    expected = [
        ("GOOD", "done", 4, 1, 1, 2, 1),
        ("CUT_SHORT", "done", 4, 1, 0, 0, 0),
        ("NO_COLUMNS", "done", 4, 0, 0, 0, 0),
        ("RAISES", "failed", *[None] * 5),
        ("UNSOUND", "failed", *[None] * 5),
    ]
    assert_rows_equal(
        run_all_use_cases(spark, str(tmp_path), stamp=STAMP).drop("error"), expected
    )
    status_folder = tmp_path / "_runs" / STAMP
    assert (
        "CAST_INVALID_INPUT"
        in json.loads((status_folder / "status-RAISES.json").read_text())["error"]
    )
    assert not (tmp_path / "RAISES" / "Executions").exists()

    files_before = set(tmp_path.glob("*/Executions/*/summary/*.csv"))
    (status_folder / "status-CUT_SHORT.json").unlink()
    assert_rows_equal(
        run_all_use_cases(spark, str(tmp_path), stamp=STAMP).drop("error"), expected
    )
    replaced_files = files_before - set(tmp_path.glob("*/Executions/*/summary/*.csv"))
    assert [path.parts[-5] for path in replaced_files] == ["CUT_SHORT"]


def test_folder_catalogs_are_isolated(spark, data_root):
    source = Source("SELECT * FROM policies", "policies", "insurance")
    for scale, row_count in (("sf0.001", 250), ("sf0.01", 2500), ("sf0.001", 250)):
        validated = validate_source(
            FolderCatalog(spark, str(data_root / scale)), source, RuleSet([])
        )
        assert (validated.extraction.count(), validated.base_rows.count()) == (
            row_count,
            row_count,
        )
    assert not spark.catalog.databaseExists("insurance")


def test_folder_catalog_reads_all_partitions_including_new_ones(spark, table, tmp_path):
    source = Source("SELECT * FROM sales", "sales", "shop", "day > 0")
    for day in (1, 2):
        sales_df = table("day int, x string", (day, "a"))
        sales_df.write.parquet(
            str(tmp_path / "sales.parquet"), mode="append", partitionBy="day"
        )
        validated = validate_source(
            FolderCatalog(spark, str(tmp_path)), source, RuleSet([])
        )
        assert (validated.extraction.count(), validated.base_rows.count()) == (day, day)


def test_cli_exit_codes(tmp_path, capsys):
    root = str(tmp_path)
    assert cli.main(["validate", root]) == cli.CANNOT_RUN
    write_use_case_config(tmp_path, "SHOP", "1;price;0;price > 0;\n")
    assert cli.main(["validate", root]) == cli.OK
    assert cli.main(["run", root, "SHOP", "--stamp", STAMP]) == cli.OK
    assert f"SHOP/Executions/{STAMP}" in capsys.readouterr().out
    assert cli.main(["run", root, "SHOP", "--stamp", "../elsewhere"]) == cli.CANNOT_RUN
    assert cli.main(["run", root, "ABSENT"]) == cli.CANNOT_RUN
    write_use_case_config(tmp_path, "SHOP", "1;price;0;price >;\n")
    assert cli.main(["validate", root]) == cli.FOUND_PROBLEMS
    assert cli.main(["run-all", root]) == cli.FOUND_PROBLEMS
    assert "bad_rule" in capsys.readouterr().out


def test_cli_writes_all_findings_to_output(spark, tmp_path):
    write_use_case_config(
        tmp_path, "SHOP", "".join(f"{rule_id};absent;0;;\n" for rule_id in range(300))
    )
    output_path = str(tmp_path / "findings")
    assert (
        cli.main(["validate", str(tmp_path), "--output", output_path])
        == cli.FOUND_PROBLEMS
    )
    assert spark.read.parquet(output_path).count() == 300


def test_failed_write_publishes_nothing_and_preserves_previous_run(spark, tmp_path):
    def run_with_failing_write():
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Execution, "write_invalid_records_top", lambda *_: 1 / 0)
            assert (
                run_all_use_cases(spark, str(tmp_path), stamp=STAMP).first().status
                == "failed"
            )
        return set((tmp_path / "SHOP").rglob("*"))

    write_use_case_config(tmp_path, "SHOP", "1;price;0;price > 0;\n")
    for _ in range(2):
        paths_before = set((tmp_path / "SHOP").rglob("*"))
        assert run_with_failing_write() == paths_before
        assert run_use_case(spark, str(tmp_path), "SHOP", stamp=STAMP).is_finished()


def test_subquery_validation_is_consistent_in_new_and_reused_sessions(
    spark, table, tmp_path
):
    for folder in ("whole", "lacking"):
        sales_df = table(
            "shop int, item string", (1, "pen"), (1, "ink"), (1, "ink"), (9, "hat")
        )
        sales_df.write.parquet(f"{tmp_path}/{folder}/sales.parquet")
    table("shop int", (1,)).write.parquet(f"{tmp_path}/whole/shops.parquet")
    table("name string", ("pen",)).write.parquet(f"{tmp_path}/whole/items.parquet")
    source = Source(
        "SELECT * FROM sales", "sales", "shop", "shop IN (SELECT shop FROM shops)"
    )
    rules = RuleSet([Rule(1, "item", "item IN (SELECT name FROM items)")])
    session = spark.newSession()
    for _ in range(2):
        with pytest.raises(ConfigError, match="filter"):
            validate_source(
                FolderCatalog(session, f"{tmp_path}/lacking"), source, rules
            )
        validated = validate_source(
            FolderCatalog(session, f"{tmp_path}/whole"), source, rules
        )
        assert validated.findings == {1: Finding.OK}
        assert_rows_equal(
            invalid_values(validated.base_rows, validated.listable_rules),
            [(1, "ink", 2)],
        )
    assert summarize(validated.extraction, rules).first().valid_count == 1


def test_validation_detects_errors_in_insurance_config(spark, data_root):
    rows = quality_runs.config_validation(spark, str(data_root / "sf0.001")).collect()
    rule_ids = {
        finding: {row.rule_id for row in rows if row.finding == finding}
        for finding in Finding
    }
    assert len(rows) == 209
    assert rule_ids[Finding.NO_SOURCE] == {209} and rule_ids[Finding.BAD_SOURCE] == {
        208
    }
    assert rule_ids[Finding.NO_COLUMN] == {18, 207} and rule_ids[
        Finding.UNKNOWN_COLUMN
    ] == {206}
    assert rule_ids[Finding.BAD_RULE] == {201, 202, 203, 204, 205}
    assert rule_ids[Finding.SUMMARY_ONLY] == {46, 47, 48, 50}
    assert {1, 13, 39} < rule_ids[Finding.NO_RULE] and {8, 49, 200} < rule_ids[
        Finding.OK
    ]

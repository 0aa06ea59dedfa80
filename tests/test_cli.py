"""End-to-end CLI tests, from zip files on disk to the warehouse."""

import json
from datetime import datetime
from uuid import uuid4

import pytest

from tests.support import collect_sorted_rows
from tests.zip_builder import build_zip
from weirhouse.cli import main
from weirhouse.lake import Lake
from weirhouse.plans.mart import MART_TABLE

ORDERS_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp\n"
CUSTOMERS_HEADER = "customer_id,customer_unique_id,customer_zip_code_prefix\n"
PAYMENTS_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"lake_{uuid4().hex}")


def run(lake, command, *options):
    return main([command, lake.root, "--prefix", lake.prefix, *options])


def make_export_args(directory, export_date, customer_unique_id, payment_type, amount):
    """Write a single-order export archive and return the CLI arguments to load it."""
    archive = directory / f"{export_date}.zip"
    archive.write_bytes(
        build_zip(
            ("orders.csv", ORDERS_HEADER + "007,01,delivered,2017-10-15 00:30:00"),
            ("people.csv", CUSTOMERS_HEADER + f"01,{customer_unique_id},01234"),
            (
                "payments.csv",
                PAYMENTS_HEADER + f"007,1,voucher,1,0\n007,2,{payment_type},3,{amount}",
            ),
        )
    )
    return (
        "--zips",
        str(archive),
        "--export-date",
        export_date,
        "--member",
        "people.csv=customers",
    )


def assert_mart_row(lake, customer_unique_id, total):
    row = (
        "007",
        "01",
        datetime(2017, 10, 15, 0, 30),
        "2017-10",
        customer_unique_id,
        None,
        total,
        2017,
    )
    assert collect_sorted_rows(
        lake.spark.table(f"{lake.prefix}_warehouse.{MART_TABLE}")
    ) == [row]


def test_stages_run_independently_from_persisted_data(lake, tmp_path, capsys):
    assert (
        run(
            lake,
            "land",
            *make_export_args(tmp_path, "2018-01-01", "u1", "cheque", 12.5),
        )
        == 0
    )
    assert run(lake, "audit") == 1
    with pytest.raises(SystemExit, match="there is no table"):
        run(lake, "consolidate")

    suite_path = tmp_path / "payments.json"
    suite_path.write_text(
        json.dumps({"name": "lenient", "checks": [{"type": "row_count_between"}]})
    )
    assert (
        run(lake, "audit", "--min-rows", "1", "--suite", f"payments={suite_path}") == 0
    )
    assert run(lake, "consolidate") == 0
    assert_mart_row(lake, "u1", 12.5)

    capsys.readouterr()
    assert run(lake, "report") == 0 and "lenient" in capsys.readouterr().out


def test_refresh_keeps_last_valid_version_and_is_idempotent(lake, tmp_path, capsys):
    valid_args = (
        *make_export_args(tmp_path, "2018-01-01", "u1", "boleto", 12.5),
        "--min-rows",
        "1",
    )
    invalid_args = (
        *make_export_args(tmp_path, "2018-02-01", "u2", "cheque", 99),
        "--min-rows",
        "1",
    )
    assert run(lake, "refresh", *valid_args) == 0
    assert run(lake, "refresh", *invalid_args) == 1
    failures_sql = f"SELECT column_name FROM {lake.prefix}_quality.validation_results WHERE NOT success"
    assert collect_sorted_rows(lake.spark.sql(failures_sql)) == [("payment_type",)]
    assert_mart_row(lake, "u2", 12.5)
    assert run(lake, "refresh", *valid_args) == 0
    assert_mart_row(lake, "u2", 12.5)

    capsys.readouterr()
    assert run(lake, "unused") == 0
    assert f"{MART_TABLE}/write_id=000001" in capsys.readouterr().out


def test_reconcile_fails_against_different_export(lake, tmp_path):
    export_args = make_export_args(tmp_path, "2018-01-01", "u1", "boleto", 12.5)
    assert run(lake, "land", *export_args) == 0
    assert run(lake, "reconcile", *export_args) == 0
    assert (
        run(
            lake,
            "reconcile",
            *make_export_args(tmp_path, "2018-02-01", "u1", "boleto", 99),
        )
        == 1
    )


def test_compacts_table_by_path(spark, table):
    with pytest.raises(SystemExit, match="no table has been written"):
        main(["compact", table.path.uri])
    table.append(spark.range(0, 3, 1, 3))
    assert main(["compact", table.path.uri]) == 0
    assert len(table.read().inputFiles()) == 1 and table.row_count() == 3


def test_jobs_are_listed_and_run_by_name(spark, sample_shop, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "preset_suite_results" in capsys.readouterr().out
    output = str(tmp_path / "results")
    assert main(["run", "preset_suite_results", sample_shop, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 6

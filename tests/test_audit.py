from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    with_failing_column,
    collect_sorted_rows,
    stop,
    collect_first_column,
)
from weirhouse.operators.frames import inline_table
from weirhouse.operators.validation import validate
from weirhouse.plans import audit
from weirhouse.plans.audit import Gate, shop_requirements
from weirhouse.quality.history import HISTORY_TABLE, REPORT_TABLE
from weirhouse.session import JOB_ERRORS
from weirhouse.shop import NON_EMPTY_CHECK, SCHEMAS
from weirhouse.sources.zones import Zone


def make_export(spark, label, **overrides):
    """Build three tables with one valid row each, using `label` as the ID to identify the export."""
    rows = {
        "orders": (label, "c", "delivered", None, None, None, None, None),
        "customers": (label, "u", 1, None, None),
        "payments": (label, 1, "voucher", 1, 0.0),
        **overrides,
    }
    return {
        name: inline_table(spark, [rows[name]], SCHEMAS[name].toNullable())
        for name in rows
    }


def get_staged_labels(gate):
    return [
        collect_first_column(gate.staging.read(req.table_name))[0]
        for req in gate.requirements
    ]


@pytest.fixture
def gate(spark, namespace, zone):
    gate = Gate(shop_requirements(NON_EMPTY_CHECK), namespace, zone)
    assert {o.outcome for o in gate.audit(make_export(spark, "old").get)} == {
        "promoted"
    }
    return gate


def test_tables_are_audited_independently_and_every_run_is_recorded(spark, gate):
    tables = make_export(
        spark, "new", orders=(None,) * 8, payments=("new", 1, "cheque", 1, 0.01)
    )
    outcomes = gate.audit(tables.get)
    assert [
        (o.outcome, o.source_rows, o.failed_checks, o.staged_rows) for o in outcomes
    ] == [
        ("error", 1, None, 1),
        ("promoted", 1, 0, 1),
        ("rejected", 1, 2, 1),
    ]
    assert get_staged_labels(gate) == ["old", "new", "old"]

    checks = gate.quality.read(HISTORY_TABLE).dropna(subset="check_id")
    assert collect_first_column(checks.groupBy("run_time").count().select("count")) == [
        3,
        6,
    ]
    failures = gate.quality.read(REPORT_TABLE).filter("NOT success")
    assert collect_sorted_rows(
        failures.select("table_name", "verdict", "failed_checks", "reason")
    ) == [
        ("orders", "error", 0, "1 nulls in required column order_id"),
        ("payments", "failed", 2, None),
    ]


def test_job_error_is_recorded_and_raised_after_other_tables_finish(spark, gate):
    tables = make_export(spark, "new")
    tables["customers"] = with_failing_column(tables["customers"])
    with pytest.raises(JOB_ERRORS):
        gate.audit(tables.get)
    assert get_staged_labels(gate) == ["new", "old", "new"]
    [error] = gate.quality.read(REPORT_TABLE).filter("verdict = 'error'").collect()
    assert error.table_name == "customers" and "lost" in error.reason


def test_interrupt_leaves_staging_unchanged_and_drops_scratch_database(spark, gate):
    with pytest.raises(KeyboardInterrupt):
        gate.audit(stop)
    assert get_staged_labels(gate) == ["old"] * 3
    assert spark.catalog.listDatabases("scratch*") == []


@pytest.mark.parametrize("step", ["append_runs", "publish_report", "copy_table"])
def test_interrupted_audit_is_recorded_exactly_once_before_promotion(
    spark, gate, monkeypatch, step
):
    audit_args = make_export(spark, "new").get, lambda name: date(2018, 1, 1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(audit, step, stop)
        gate.audit(*audit_args)
    assert get_staged_labels(gate) == ["old"] * 3
    assert gate.quality.read(REPORT_TABLE).count() == (6 if step == "copy_table" else 3)

    quality_zone = Zone(spark, gate.quality.path.uri)
    Gate(shop_requirements(NON_EMPTY_CHECK), gate.staging, quality_zone).audit(
        *audit_args
    )
    assert get_staged_labels(gate) == ["new"] * 3
    assert (
        quality_zone.read(HISTORY_TABLE).count(),
        quality_zone.read(REPORT_TABLE).count(),
    ) == (12, 6)


def test_long_error_reason_is_not_truncated(spark, gate):
    tables = make_export(spark, "new")
    extra_columns = [f"column_{'x' * 90}_{i}" for i in range(40)]
    tables["orders"] = tables["orders"].selectExpr(
        "*", *(f"1 AS {name}" for name in extra_columns)
    )
    gate.audit(tables.get)
    [reason] = collect_first_column(
        gate.quality.read(REPORT_TABLE).select("reason").dropna()
    )
    assert all(name in reason for name in extra_columns)


def test_preset_row_count_range_applies_by_default(spark, namespace, zone):
    outcomes = Gate(shop_requirements(), namespace, zone).audit(
        make_export(spark, "small").get
    )
    assert [(o.outcome, o.staged_rows) for o in outcomes] == [
        ("rejected", None),
        ("rejected", None),
        ("promoted", 1),
    ]


def test_appends_to_existing_history_without_verdict_column(spark, zone, namespace):
    tables, [orders_req, *_] = make_export(spark, "new"), shop_requirements(
        NON_EMPTY_CHECK
    )
    previous_run = validate(tables["orders"], orders_req.suite).withColumn(
        "run_time", F.localtimestamp()
    )
    audit.append_runs(namespace.table(HISTORY_TABLE), previous_run)
    Gate([orders_req], zone, namespace).audit(tables.get)
    verdicts = namespace.read(HISTORY_TABLE).groupBy("verdict").count()
    assert collect_sorted_rows(verdicts) == [("passed", 3), (None, 3)]

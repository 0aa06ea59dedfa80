"""Tests for the raw zone, which exposes each table to other tools as a plain Parquet folder."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    column,
    with_failing_column,
    local_path,
    collect_sorted_rows,
    stop,
    collect_first_column,
)
from tests.zip_builder import make_archives_df, build_zip
from weirhouse.plans.refresh import archives_to_mart
from weirhouse.session import JOB_ERRORS
from weirhouse.sources.exports import Exports
from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.zones import RawZone


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


def make_monthly_exports(spark, *exports):
    months = enumerate(exports, start=1)
    archives = (
        (date(2018, month, 1), build_zip(*files.items())) for month, files in months
    )
    return make_archives_df(spark, *archives)


def read_by_path(raw, table_name):
    """Read a table's folder with Spark and Arrow, assert they agree, and return the rows."""
    folder = local_path(raw.path / table_name)
    rows = collect_sorted_rows(raw.spark.read.parquet(str(folder)))
    assert rows == collect_sorted_rows(pq.read_table(folder))
    return rows


@pytest.mark.parametrize("moves, survivor", [(1, "old"), (2, "new"), (3, "new")])
def test_interrupted_swap_recovers_without_data_loss(
    spark, raw, monkeypatch, moves, survivor
):
    raw.table("t").replace(column(spark, ["old"]))
    allowed_moves = iter([StoragePath.move_to] * moves)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            StoragePath, "move_to", lambda *paths: next(allowed_moves, stop)(*paths)
        )
        raw.table("t").replace(column(spark, ["new"]))
    restarted = RawZone(spark, raw.path.uri)
    assert collect_first_column(restarted.read("t")) == [survivor]
    restarted.table("t").replace(column(spark, ["new"]))
    assert read_by_path(raw, "t") == [("new",)]


def test_task_failure_is_not_treated_as_invalid_export(spark, tmp_path, monkeypatch):
    exports = make_monthly_exports(spark, *[{"orders.csv": "order_id\no1"}] * 2)
    exports.write.parquet(str(tmp_path / "export_archives.parquet"))
    original_read = Exports.read

    def fail_on_latest_export(exports, export_date, name):
        df = original_read(exports, export_date, name)
        return with_failing_column(df) if export_date == exports.dates[-1] else df

    monkeypatch.setattr(Exports, "read", fail_on_latest_export)
    with pytest.raises(JOB_ERRORS, match="lost"):
        archives_to_mart(spark, str(tmp_path))

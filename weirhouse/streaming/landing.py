"""Land archives as they arrive, instead of waiting for an export to be complete."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.plans.landing import BAD_ARCHIVES_TABLE
from weirhouse.session import run_concurrently
from weirhouse.shop import SCHEMAS, ShopDataset
from weirhouse.sources.archives import bad_archives, build_csv_member_map, is_record
from weirhouse.sources.compaction import compact_if_needed
from weirhouse.sources.exports import ExportedTable, Exports, unpacked
from weirhouse.sources.zones import Zone, create_temp_zone
from weirhouse.streaming.replay import replay
from weirhouse.streaming.runner import MicroBatch, StreamRunner

MALFORMED_TABLE = "malformed_records"
LEDGER_TABLE = "landing_ledger"
LEDGER_SCHEMA = "export_date date, table_name string, file_count bigint"


def _is_storable(table: ExportedTable) -> bool:
    return table.has_usable_header and "export_date" not in map(
        str.lower, table.columns
    )


def _get_raw_rows(exports: Exports, name: str) -> DataFrame:
    return exports.well_formed(
        list(filter(_is_storable, exports.of_table(name))), "export_date"
    )


def _get_rejected_records(exports: Exports) -> DataFrame:
    """Return malformed records, plus all records whose header cannot be used as column names."""
    is_rejected = F.col("malformed")
    for table in exports.tables:
        if not _is_storable(table):
            is_rejected |= table.holds_row() & is_record()
    lineage_columns = (
        "archive_id",
        "export_date",
        "sender",
        "member_path",
        "record_number",
    )
    return exports.records.filter(is_rejected).select(
        *lineage_columns, "table_name", "fields"
    )


def _has_rejected_records(table: ExportedTable) -> bool:
    return (table.malformed_count if _is_storable(table) else table.record_count) > 0


def land_batch(batch: MicroBatch, raw: Zone, members: Mapping[str, str]) -> None:
    """Append one batch of archives to the raw tables and record its file counts in the ledger.

    Columns stay strings, because types inferred from one batch might not fit the next. Each table
    tracks its own last committed batch, so a retry writes only to the tables that missed it.
    """
    with unpacked(batch.rows, members) as exports:
        entries = [
            (table.export_date, table.name, table.file_count)
            for table in exports.tables
        ]
        ledger = inline_table(raw.spark, entries, LEDGER_SCHEMA)
        table_names = {table.name for table in exports.tables if _is_storable(table)}
        writes = {
            name: (_get_raw_rows(exports, name), "export_date")
            for name in sorted(table_names)
        }
        writes[LEDGER_TABLE] = ledger, None
        if any(map(_has_rejected_records, exports.tables)):
            writes[MALFORMED_TABLE] = _get_rejected_records(exports), None
        if exports.bad_archive_count:
            writes[BAD_ARCHIVES_TABLE] = bad_archives(exports.records), None

        def append(name: str) -> None:
            batch.once(raw.table(name), partial(raw.table(name).append, *writes[name]))
            compact_if_needed(raw.table(name))

        run_concurrently(raw.spark, append, writes)


def land_continuously(
    archives: DataFrame,
    *,
    raw: Zone,
    runner: StreamRunner,
    members: Mapping[str, str] | None = None,
) -> None:
    """Land a stream of archives with exactly-once semantics."""
    raw.table(LEDGER_TABLE).create_if_missing(LEDGER_SCHEMA)
    process_batch = partial(
        land_batch, raw=raw, members=members or build_csv_member_map(SCHEMAS)
    )
    runner.run(archives, process_batch)


def summarize_landing(raw: Zone) -> DataFrame:
    """Count the files, landed rows and rejected rows per export date and table."""
    group_keys = ["export_date", "table_name"]
    existing_tables = raw.table_names()

    def count_rows(name: str, table_name_col: Column, measure: str) -> DataFrame:
        return (
            raw.read(name)
            .groupBy("export_date", table_name_col)
            .count()
            .toDF(*group_keys, measure)
        )

    zero_counts = dict.fromkeys(["landed_rows", "malformed_rows"], F.lit(0))
    data_tables = set(existing_tables) - {
        LEDGER_TABLE,
        MALFORMED_TABLE,
        BAD_ARCHIVES_TABLE,
    }
    counts = [
        count_rows(name, F.lit(name), "landed_rows") for name in sorted(data_tables)
    ]
    if MALFORMED_TABLE in existing_tables:
        counts.append(
            count_rows(MALFORMED_TABLE, F.col("table_name"), "malformed_rows")
        )
    totals = (sum_or_zero(name).alias(name) for name in ("file_count", *zero_counts))
    ledger = raw.read(LEDGER_TABLE).withColumns(zero_counts)
    return union_all([ledger, *counts]).groupBy(*group_keys).agg(*totals)


def stream_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives in `data_dir` into a new raw zone and return the landing summary."""
    raw = create_temp_zone(spark, "raw")
    replay([ShopDataset(spark, data_dir).archives], partial(land_continuously, raw=raw))
    return summarize_landing(raw)

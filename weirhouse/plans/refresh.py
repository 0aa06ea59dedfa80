"""End-to-end refresh pipeline: land the exports, audit them and rebuild the mart."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.frames import inline_table
from weirhouse.plans.audit import Gate, Outcome, shop_requirements
from weirhouse.plans.landing import DECLARED_TEXT, Landing, RawLander, held_export
from weirhouse.plans.mart import MART_COLUMNS, MART_SCHEMA, MART_TABLE, consolidate
from weirhouse.session import run_concurrently
from weirhouse.shop import NON_EMPTY_CHECK, AUDITED_TABLES, SCHEMAS, ShopDataset
from weirhouse.sources.archives import build_csv_member_map
from weirhouse.sources.declared import get_string_columns
from weirhouse.sources.exports import Exports, unpacked
from weirhouse.sources.zones import (
    Zone,
    work_namespace,
    create_temp_raw_zone,
    create_temp_zone,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Results of each refresh stage. Staging tables may hold different exports, or none."""

    landings: list[Landing]
    outcomes: list[Outcome]
    staged_exports: Mapping[str, date | None]
    mart_rebuilt: bool


def _land_and_audit(
    exports: Exports, lander: RawLander, raw: Zone, gate: Gate, export_date: date
) -> tuple[list[Landing], list[Outcome]]:
    """Land one export's audited tables and run them through the quality gate."""
    exported_tables = {table.name: table for table in exports.of_date(export_date)}
    # Land each table lazily when the gate reads it, so one table cannot block or fail another.
    land_table = cache(lambda name: lander.land(exported_tables[name]))

    def read_table(name: str) -> DataFrame:
        # If the raw zone holds a different export, audit this export's source files instead.
        is_landed = name in exported_tables and land_table(name).outcome == "landed"
        return raw.read(name) if is_landed else exports.read(export_date, name)

    outcomes = gate.audit(read_table, lambda name: export_date)
    return [
        land_table(name) for name in gate.table_names if name in exported_tables
    ], outcomes


def refresh(
    archives: DataFrame,
    raw: Zone,
    gate: Gate,
    warehouse: Zone,
    members: Mapping[str, str] | None = None,
) -> RefreshReport:
    """Land and audit each export, oldest first, then rebuild the mart from staging.

    Every step replaces tables atomically and never reverts one to an older export, so rerunning an
    interrupted refresh produces the same tables. The stages can also be run individually:
    `land_archives`, `Gate.audit_zone` and `consolidate`.

    Cluster and storage errors propagate, so they are never mistaken for a bad export and the mart
    is not rebuilt from stale data.
    """
    landings, outcomes = [], []
    string_columns = {
        req.table_name: get_string_columns(req.schema) for req in gate.requirements
    }
    with unpacked(archives, members or build_csv_member_map(SCHEMAS)) as exports:
        lander = RawLander(exports, raw, DECLARED_TEXT | string_columns)

        def audit_sequentially() -> None:
            for export_date in exports.dates:
                landed, audited = _land_and_audit(
                    exports, lander, raw, gate, export_date
                )
                landings.extend(landed)
                outcomes.extend(audited)

        def land_sequentially(name: str) -> None:
            landings.extend(map(lander.land, exports.of_table(name)))

        raw_only_tables = (
            name for name in exports.table_names if name not in gate.table_names
        )
        steps = [audit_sequentially, lander.report_bad_archives]
        steps += [partial(land_sequentially, name) for name in raw_only_tables]
        run_concurrently(raw.spark, lambda step: step(), steps)

    staging_tables = {name: gate.staging.table(name) for name in AUDITED_TABLES}
    staged_exports = {
        name: held_export(table) for name, table in staging_tables.items()
    }
    log.info("staging holds these exports: %s", staged_exports)
    all_staged = all(table.exists() for table in staging_tables.values())
    if all_staged:
        consolidate(gate.staging, warehouse)
    return RefreshReport(
        sorted(landings), outcomes, staged_exports, mart_rebuilt=all_staged
    )


def archives_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives in `data_dir` into a new warehouse and return its mart.

    The result is empty unless orders, customers and payments each pass at least one audit.
    """
    with work_namespace(spark, "staging") as staging, work_namespace(
        spark, "mart"
    ) as warehouse:
        gate = Gate(
            shop_requirements(NON_EMPTY_CHECK),
            staging,
            create_temp_zone(spark, "quality"),
        )
        report = refresh(
            ShopDataset(spark, data_dir).archives,
            create_temp_raw_zone(spark),
            gate,
            warehouse,
        )
        if not report.mart_rebuilt:
            return inline_table(spark, [], MART_SCHEMA)
        return warehouse.read(MART_TABLE).select(*MART_COLUMNS)

"""Quality gate: promote a table to staging only if it matches its schema and passes all checks.

Each table is loaded into a scratch namespace, validated there and copied from there, so the
promoted rows are exactly the validated rows. Results are stored and the quality report is refreshed
before the copy, so an interrupted run never leaves a promotion missing from the audit history.
Each table passes or fails as a whole, independently of the others. On any failure, staging keeps
that table's last good copy.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from weirhouse.operators.checks import InvalidCheckError, RowCountBetween, Suite
from weirhouse.operators.frames import as_schema, inline_table
from weirhouse.operators.validation import RESULT_SCHEMA, validate
from weirhouse.plans.landing import export_tags, held_export, is_superseded
from weirhouse.quality.history import HISTORY_TABLE, append_runs, publish_report
from weirhouse.session import (
    JOB_ERRORS,
    describe_error,
    is_input_error,
    run_concurrently,
)
from weirhouse.shop import (
    NON_EMPTY_CHECK,
    AUDITED_TABLES,
    DEFAULT_ROW_COUNT_CHECK,
    SCHEMAS,
    ShopDataset,
    build_default_suites,
)
from weirhouse.sources.archives import build_csv_member_map
from weirhouse.sources.declared import SchemaViolationError, load_table
from weirhouse.sources.exports import InvalidExportError, unpacked
from weirhouse.sources.tables import MissingTable, Table, Tags, copy_table
from weirhouse.sources.zones import (
    Zone,
    scratch_namespace,
    work_namespace,
    create_temp_zone,
)

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]
ExportDateLookup = Callable[[str], date | None]

INPUT_ERRORS = (
    SchemaViolationError,
    InvalidExportError,
    MissingTable,
    InvalidCheckError,
)
VERDICT_TO_OUTCOME = {"passed": "promoted", "failed": "rejected"}
RECORDED_TAG = "recorded_findings"
ENTRY_SCHEMA = (
    "run_time timestamp_ntz, export_date date, table_name string, verdict string, "
    f"source_rows bigint, reason string, {RESULT_SCHEMA}"
)


@dataclass(frozen=True)
class TableRequirement:
    """The schema and check suite that a table must satisfy to be promoted."""

    table_name: str
    schema: StructType
    suite: Suite


class Outcome(NamedTuple):
    """The audit outcome for one table and the resulting state of its staging copy.

    The outcome is `promoted`, `rejected` (a check failed), `error` (the table could not be loaded
    or validated; see `reason`), or `superseded` (staging already contains a later export).
    """

    run_time: datetime
    suite: str
    export_date: date | None
    table_name: str
    outcome: str
    source_rows: int | None = None
    failed_checks: int | None = None
    reason: str | None = None
    staged_export_date: date | None = None
    staged_rows: int | None = None


OUTCOME_SCHEMA = (
    "run_time timestamp_ntz, suite string, export_date date, table_name string, outcome string, "
    "source_rows bigint, failed_checks int, reason string, staged_export_date date, "
    "staged_rows bigint"
)


def shop_requirements(
    row_count: RowCountBetween = DEFAULT_ROW_COUNT_CHECK,
) -> list[TableRequirement]:
    """Return the declared schemas and default suites for orders, customers and payments."""
    suites = build_default_suites(row_count)
    return [
        TableRequirement(name, SCHEMAS[name], suites[name]) for name in AUDITED_TABLES
    ]


def promote_if_valid(
    source: DataFrame, destination: Table, suite: Suite, tags: Tags | None = None
) -> list[Row]:
    """Replace `destination` with `source` if every check passes, and return the results."""
    results = validate(source, suite).collect()
    if all(result.success for result in results):
        copy_table(source, destination, tags=tags)
    return results


@dataclass(frozen=True)
class AuditFinding:
    """The validation result for one table: `passed`, `failed`, `error` or `superseded`.

    `failure` holds any exception that was not caused by the input data.
    """

    requirement: TableRequirement
    export_date: date | None
    run_time: datetime = field(repr=False)
    loaded: Table = field(repr=False)
    verdict: str = "superseded"
    source_rows: int | None = None
    results: Sequence[Row] = ()
    reason: str | None = None
    failure: Exception | None = field(default=None, repr=False)

    @property
    def table_name(self) -> str:
        return self.requirement.table_name

    @property
    def identity(self) -> str:
        """Deduplication key, stable across audits with the same table, export and results."""
        digest = hashlib.sha256(repr(self).encode()).hexdigest()[:16]
        return f"{self.table_name}/{self.export_date}/{digest}"

    def entries(self) -> list[tuple]:
        """Return one `ENTRY_SCHEMA` row per check, or a single row if no checks ran."""
        metadata = (
            self.export_date,
            self.table_name,
            self.verdict,
            self.source_rows,
            self.reason,
        )
        results = self.results or [
            (self.requirement.suite.name, *[None] * (len(as_schema(RESULT_SCHEMA)) - 1))
        ]
        return [(self.run_time, *metadata, *result) for result in results]


def _audit_table(finding: AuditFinding, reader: TableReader) -> AuditFinding:
    """Load a table into the scratch namespace and run its suite there."""
    requirement = finding.requirement
    source_rows = None
    try:
        source_rows = load_table(
            reader(finding.table_name), finding.loaded, requirement.schema
        )
        results = sorted(validate(finding.loaded.read(), requirement.suite).collect())
    except (*INPUT_ERRORS, *JOB_ERRORS) as error:
        if isinstance(error, SchemaViolationError):
            source_rows = error.row_count
        if not (isinstance(error, INPUT_ERRORS) or is_input_error(error)):
            finding = replace(finding, failure=error)
        reason = describe_error(error)
        log.warning("%s could not be audited: %s", finding.table_name, reason)
        return replace(finding, verdict="error", source_rows=source_rows, reason=reason)
    verdict = "passed" if all(result.success for result in results) else "failed"
    return replace(finding, verdict=verdict, source_rows=source_rows, results=results)


@dataclass(frozen=True)
class Gate:
    """Promotes valid tables to `staging` and stores the audit history and report in `quality`."""

    requirements: Sequence[TableRequirement]
    staging: Zone
    quality: Zone

    @property
    def table_names(self) -> list[str]:
        return [requirement.table_name for requirement in self.requirements]

    def audit(
        self, reader: TableReader, get_export_date: ExportDateLookup = lambda name: None
    ) -> list[Outcome]:
        """Audit all tables, using `reader` for their rows and `get_export_date` for their dates.

        A cluster or storage failure on one table is recorded as that table's error and re-raised
        after the other tables finish.
        """
        with self.examined(reader, get_export_date) as findings:
            outcomes = run_concurrently(self.staging.spark, self._conclude, findings)
        for finding in findings:
            if finding.failure:
                raise finding.failure
        return outcomes

    def audit_zone(self, raw: Zone) -> list[Outcome]:
        """Audit the tables currently in a raw zone."""
        return self.audit(raw.read, lambda name: held_export(raw.table(name)))

    @contextmanager
    def examined(
        self, reader: TableReader, get_export_date: ExportDateLookup
    ) -> Iterator[list[AuditFinding]]:
        """Run every audit step except promotion: load, validate, record and report.

        The loaded tables remain available until the context exits.
        """
        run_time = datetime.now(timezone.utc).replace(tzinfo=None)

        def check_requirement(requirement: TableRequirement) -> AuditFinding:
            name = requirement.table_name
            finding = AuditFinding(
                requirement, get_export_date(name), run_time, scratch.table(name)
            )
            if finding.export_date and is_superseded(
                self.staging.table(name), finding.export_date
            ):
                return finding
            return _audit_table(finding, reader)

        with scratch_namespace(self.staging.spark) as scratch:
            findings = run_concurrently(
                scratch.spark, check_requirement, self.requirements
            )
            self._record(
                [finding for finding in findings if finding.verdict != "superseded"]
            )
            yield findings

    def _record(self, findings: Sequence[AuditFinding]) -> None:
        """Append findings to the history, skipping any already recorded by an interrupted run."""
        history = self.quality.table(HISTORY_TABLE)
        recorded_ids = history.tags().get(RECORDED_TAG, "").split()
        if new_findings := [
            finding for finding in findings if finding.identity not in recorded_ids
        ]:
            recorded_ids += [
                finding.identity for finding in new_findings if finding.export_date
            ]
            entries = [entry for finding in new_findings for entry in finding.entries()]
            tags = {RECORDED_TAG: " ".join(filter(self._may_recur, recorded_ids))}
            append_runs(
                history, inline_table(history.spark, entries, ENTRY_SCHEMA), tags
            )
        if history.exists():
            publish_report(self.quality)

    def _may_recur(self, finding_id: str) -> bool:
        name, export_date, _ = finding_id.split("/")
        return not is_superseded(
            self.staging.table(name), date.fromisoformat(export_date)
        )

    def _conclude(self, finding: AuditFinding) -> Outcome:
        staging_table = self.staging.table(finding.table_name)
        if finding.verdict == "passed":
            tags = export_tags(finding.export_date) if finding.export_date else None
            copy_table(finding.loaded.read(), staging_table, tags=tags)
        return Outcome(
            finding.run_time,
            finding.requirement.suite.name,
            finding.export_date,
            finding.table_name,
            VERDICT_TO_OUTCOME.get(finding.verdict, finding.verdict),
            finding.source_rows,
            (
                sum(not result.success for result in finding.results)
                if finding.results
                else None
            ),
            finding.reason,
            held_export(staging_table),
            staging_table.row_count(),
        )


def audit_exports(archives: DataFrame, gate: Gate) -> list[Outcome]:
    """Audit each export directly from its CSV files, oldest first."""
    with unpacked(archives, build_csv_member_map(gate.table_names)) as exports:

        def audit_export(export_date: date) -> list[Outcome]:
            return gate.audit(
                lambda name: exports.read(export_date, name), lambda _: export_date
            )

        return [
            outcome
            for export_date in exports.dates
            for outcome in audit_export(export_date)
        ]


def audit_and_promote(
    spark: SparkSession,
    data_dir: str,
    row_count: RowCountBetween = DEFAULT_ROW_COUNT_CHECK,
) -> DataFrame:
    """Audit orders, customers and payments, promoting valid tables to a new staging namespace."""
    with work_namespace(spark, "staging") as staging:
        gate = Gate(
            shop_requirements(row_count), staging, create_temp_zone(spark, "quality")
        )
        outcomes = gate.audit(ShopDataset(spark, data_dir).as_stored)
    return inline_table(spark, outcomes, OUTCOME_SCHEMA).select(
        "table_name", "outcome", "source_rows", "failed_checks", "staged_rows"
    )


def audit_successive_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exports in `data_dir` in order and report which one is in staging after each."""
    with work_namespace(spark, "staging") as staging:
        gate = Gate(
            shop_requirements(NON_EMPTY_CHECK),
            staging,
            create_temp_zone(spark, "quality"),
        )
        outcomes = audit_exports(ShopDataset(spark, data_dir).archives, gate)
    return inline_table(spark, outcomes, OUTCOME_SCHEMA).select(
        "export_date", "table_name", "outcome", "staged_export_date", "staged_rows"
    )

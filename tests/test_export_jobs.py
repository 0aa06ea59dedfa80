"""Compare the jobs that read archives with pure Python reference implementations."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, read_dicts
from weirhouse.jobs import all_jobs
from weirhouse.shop import (
    AUDITED_TABLES,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    PURCHASED_AT,
    SCHEMAS,
)

csv.field_size_limit(2**31 - 1)

File = namedtuple("File", "archive_id sender path header records")
INVALID = object()
PARSERS = {
    "bigint": (
        r"-?\d+",
        lambda text: int(text) if -(2**63) <= int(text) < 2**63 else INVALID,
    ),
    "boolean": ("true|false", lambda text: text == "true"),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
    "double": (r"-?(\d+\.?\d*|\.\d+)([eE][-+]?\d\d?)?", float),
}


def parse(text, dtype):
    if dtype == "string":
        return text
    if text in (None, "", "NA"):
        return None
    pattern, convert = PARSERS[dtype]
    try:
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else INVALID
    except ValueError:
        return INVALID


def get_column_types(table):
    return {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}


def unzip(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {
            member.filename: archive.read(member) for member in archive.infolist()
        }
    except (zipfile.BadZipFile, zlib.error):
        return "unreadable", {}
    if any(path[0] == "/" or "/../" in f"/{path}/" for path in members):
        return "unsafe", {}
    return "extracted", {
        path: data for path, data in members.items() if path[-1] != "/"
    }


def get_check_results(table, rows):
    def get_valid_values(name):
        return [row[name] for row in rows if row[name] not in (None, INVALID)]

    if table == "orders":
        ids = get_valid_values("order_id")
        statuses = set(get_valid_values("order_status"))
        return [bool(rows), len(ids) == len(set(ids)), statuses <= {*ORDER_STATUSES}]
    if table == "payments":
        min_payment = min(get_valid_values("payment_value"), default=None)
        return [
            min_payment == 0,
            set(get_valid_values("payment_type")) <= {*PAYMENT_TYPES},
        ]
    return [bool(rows)]


class ExpectedResults:
    """Compute each job's expected result in memory, in a method named after the job."""

    def __init__(self, data_dir):
        self.archives = read_dicts(data_dir, "export_archives")
        self.dates = sorted({archive["export_date"] for archive in self.archives})
        files = defaultdict(list)
        for archive in self.archives:
            for path, data in unzip(archive["zip_bytes"])[1].items():
                table = path.split("/")[-1].removesuffix(".csv")
                if path.endswith(".csv") and table in SCHEMAS:
                    header, *records = csv.reader(
                        io.StringIO(data.decode("utf-8-sig"), newline="")
                    )
                    file = File(
                        archive["archive_id"], archive["sender"], path, header, records
                    )
                    files[archive["export_date"], table].append(file)
        self.files = dict(sorted(files.items()))

    def text(self, day, table):
        return [
            dict(zip(file.header, record))
            for file in self.files.get((day, table), [])
            for record in file.records
            if len(record) == len(file.header)
        ]

    def typed(self, day, table):
        dtypes = get_column_types(table).items()
        return [
            {n: parse(row.get(n), dtype) for n, dtype in dtypes}
            for row in self.text(day, table)
        ]

    def malformed(self, day, table):
        record_count = sum(len(file.records) for file in self.files[day, table])
        return record_count - len(self.text(day, table))

    def header(self, day, table):
        return self.files[day, table][0].header

    def converted(self, day, table):
        if (day, table) not in self.files or self.malformed(day, table):
            return None
        rows = self.typed(day, table)
        return None if any(INVALID in row.values() for row in rows) else rows

    def loaded(self, day, table):
        rows = self.converted(day, table)
        required = {field.name for field in SCHEMAS[table] if not field.nullable}
        if rows is None or not required <= set(self.header(day, table)) <= set(
            get_column_types(table)
        ):
            return None
        return (
            None
            if any(row[name] is None for row in rows for name in required)
            else rows
        )

    def successive(self, table, date_filter=lambda day: True):
        days = [day for day, name in self.files if name == table and date_filter(day)]
        return zip(days, days[1:])

    def expand_archives(self):
        for archive in self.archives:
            outcome, members = unzip(archive["zip_bytes"])
            if outcome != "extracted":
                yield archive["archive_id"], None, outcome, None, None
            for path, data in members.items():
                digest = hashlib.sha256(data).hexdigest()
                yield archive["archive_id"], path, outcome, len(data), digest

    def land_raw_zone(self):
        raw_state = defaultdict(lambda: (None, None, None))
        for (day, table), files in self.files.items():
            if not (malformed_count := self.malformed(day, table)):
                raw_state[table] = (
                    day,
                    len(self.text(day, table)),
                    len(self.header(day, table)),
                )
            yield day, table, "failed" if malformed_count else "landed", len(
                files
            ), *raw_state[table]

    def stream_archive_landing(self):
        for (day, table), files in self.files.items():
            yield day, table, len(files), len(self.text(day, table)), self.malformed(
                day, table
            )

    def infer_csv_schemas(self):
        for day, table in self.files:
            rows = self.text(day, table)
            for name in self.header(day, table):
                values = [row[name] for row in rows if row[name] not in ("", "NA")]
                candidate_types = [
                    t
                    for t in PARSERS
                    if all(parse(v, t) is not INVALID for v in values)
                ]
                dtype = candidate_types[0] if values and candidate_types else "string"
                yield day, table, name, dtype, len(values), len(rows) - len(values)

    def reviews_csv_to_parquet(self):
        valid_exports = [
            rows
            for day in self.dates
            if (rows := self.converted(day, "reviews")) is not None
        ]
        return [row.values() for rows in valid_exports[-1:] for row in rows]

    def load_declared_schema(self):
        valid_exports = [
            rows
            for day in self.dates
            if (rows := self.loaded(day, "customers")) is not None
        ]
        return [row.values() for rows in valid_exports[-1:] for row in rows]

    def audit_successive_exports(self):
        for table in AUDITED_TABLES:
            staged = None, None
            for day in self.dates:
                rows, outcome = self.loaded(day, table), "error"
                if rows is not None:
                    outcome = (
                        "promoted"
                        if all(get_check_results(table, rows))
                        else "rejected"
                    )
                staged = (day, len(rows)) if outcome == "promoted" else staged
                yield day, table, outcome, *staged

    def promotion_audit_trail(self):
        checks = defaultdict(list)
        previous_staged = defaultdict(lambda: (None, None))
        for day, table, outcome, *staged in self.audit_successive_exports():
            checks[table] += (
                []
                if outcome == "error"
                else get_check_results(table, self.loaded(day, table))
            )
            status = {"promoted": "passed", "rejected": "failed"}.get(outcome, outcome)
            audit_fields = table, status, len(checks[table]), checks[table].count(False)
            yield day, "stopped", *audit_fields, *previous_staged[table]
            yield day, "resumed", *audit_fields, *staged
            previous_staged[table] = staged

    def reconcile_raw_zone(self):
        landed_dates = {
            table: day for day, table in self.files if not self.malformed(day, table)
        }
        for table, day in landed_dates.items():
            rows = self.text(day, table)
            for name in self.header(day, table):
                values = [row[name] for row in rows if row[name] not in ("", "NA")]
                dtype = get_column_types(table).get(name)
                numbers = [parse(v, "double") for v in values]
                total_length = (
                    sum(map(len, values)) if values and dtype == "string" else None
                )
                is_numeric = (
                    values and dtype in ("bigint", "double") and INVALID not in numbers
                )
                counts = len(rows), len(rows), len(rows) - len(values)
                yield table, name, day, *counts, total_length, (
                    sum(numbers) if is_numeric else None
                ), True

    def archives_to_mart(self):
        staged_dates = {
            table: day for _, table, _, day, _ in self.audit_successive_exports()
        }
        orders, customers, payments = (
            self.typed(staged_dates.get(t), t) for t in AUDITED_TABLES
        )
        for order in orders:
            amounts = [
                p["payment_value"]
                for p in payments
                if p["order_id"] == order["order_id"]
            ]
            non_null_amounts = [value for value in amounts if value is not None]
            ts = order[PURCHASED_AT]
            for customer in (
                customers if amounts and order["order_status"] == "delivered" else []
            ):
                if customer["customer_id"] == order["customer_id"]:
                    yield (
                        *(
                            order["order_id"],
                            order["customer_id"],
                            ts,
                            ts and f"{ts:%Y-%m}",
                        ),
                        *(customer["customer_unique_id"], customer["customer_state"]),
                        sum(non_null_amounts) if non_null_amounts else None,
                    )

    def quality_report(self):
        for table, column_count in {"orders": 2, "customers": 0, "payments": 2}.items():
            last_successful_run = None
            for day in self.dates:
                run_name = f"{day:%Y%m%d}-000000"
                outcomes = Counter(get_check_results(table, self.typed(day, table)))
                last_successful_run = (
                    last_successful_run if outcomes[False] else run_name
                )
                counts = outcomes.total(), column_count, outcomes[True], outcomes[False]
                yield run_name, table, *counts, not outcomes[False], last_successful_run

    def quarantine_malformed_records(self):
        for (_, table), files in self.files.items():
            dtypes = defaultdict(lambda: "string", get_column_types(table))
            for file in files:
                for record_number, record in enumerate(file.records, 1):
                    invalid_columns = [
                        n
                        for n, v in zip(file.header, record)
                        if parse(v, dtypes[n]) is INVALID
                    ]
                    if len(record) < len(file.header):
                        yield *file[:3], record_number, "too_few_fields", None
                    elif len(record) > len(file.header):
                        yield *file[:3], record_number, "too_many_fields", None
                    elif invalid_columns:
                        yield *file[:3], record_number, "bad_value", invalid_columns[0]

    def sender_scorecard(self):
        for sender in {archive["sender"] for archive in self.archives}:
            archives = [
                archive for archive in self.archives if archive["sender"] == sender
            ]
            failed_count = sum(
                unzip(archive["zip_bytes"])[0] != "extracted" for archive in archives
            )
            files = [
                file
                for group in self.files.values()
                for file in group
                if file.sender == sender
            ]
            malformed = [
                len(record) != len(file.header)
                for file in files
                for record in file.records
            ]
            error_rate = sum(malformed) / len(malformed) if malformed else None
            last_date = max(archive["export_date"] for archive in archives)
            yield sender, len(archives), failed_count, len(files), len(malformed), sum(
                malformed
            ), error_rate, last_date

    def export_schema_drift(self):
        for table in SCHEMAS:
            for days in self.successive(table):
                old, new = (
                    {n: i for i, n in enumerate(self.header(d, table), 1)} for d in days
                )
                for name in old | new:
                    change = (
                        "added"
                        if name not in old
                        else "moved" if name in new else "removed"
                    )
                    if old.get(name) != new.get(name):
                        yield days[1], table, name, change, days[0], old.get(
                            name
                        ), new.get(name)

    def export_order_changes(self):
        def get_orders_by_id(day):
            orders = defaultdict(set)
            for row in self.text(day, "orders"):
                record = tuple(
                    row.get(name, "")
                    for name in ["order_status", *get_column_types("orders")]
                )
                orders[row.get("order_id", "")].add(record)
            return dict(orders)

        for days in self.successive("orders", get_orders_by_id):
            old, new = map(get_orders_by_id, days)
            for key in old | new:
                change = (
                    "added"
                    if key not in old
                    else "changed" if key in new else "removed"
                )
                if old.get(key) != new.get(key):
                    statuses = (
                        min(snapshot[key])[0] if key in snapshot else None
                        for snapshot in (old, new)
                    )
                    yield days[1], key, change, *statuses


@pytest.mark.parametrize(
    "job_name", [name for name in all_jobs() if hasattr(ExpectedResults, name)]
)
def test_job_matches_python_reference(job_name, any_shop, job_result):
    assert_same_rows(job_result, list(getattr(ExpectedResults(any_shop), job_name)()))

"""Build synthetic zip archives and exports for tests, including deliberately corrupt ones."""

import csv
import io
import random
import warnings
import zipfile
from datetime import date

from weirhouse.operators.frames import inline_table
from weirhouse.shop import SCHEMAS
from weirhouse.sources.archives import ARCHIVE_SCHEMA

EDGE_CASE_STRINGS = [
    "",
    "NA",
    " padded ",
    'say "hi"',
    "a\r\nb\nc\rd",
    "back\\",
    "e\u0301\t😀",
    "007",
]
DEFECT_TYPES = ["short", "long", "unfit", "blank", "twice", "extra", "less", "none"]
VALID_VALUES = {
    "bigint": ["1", "01234", "-7", "9223372036854775807"],
    "double": ["0", "19.99", "3", "0.50"],
    "date": ["2018-02-28", "2016-02-29"],
    "timestamp_ntz": ["2017-10-15 00:30:00", "2018-12-31 23:59:59"],
}
INVALID_VALUES = {
    "bigint": ["1.5", "1.0", " 1", "one", "9223372036854775808", "1\n"],
    "double": ["free", "1,5", "NaN", "1d"],
    "date": ["2018-02-30", "2018", "2018-02-28 00:00:00"],
    "timestamp_ntz": ["2018-02-28", "2018-02-28T10:00:00", "2018-02-28 24:00:00"],
}


def build_zip(*members):
    """Build a zip from (path, content) members, stored uncompressed so tests can corrupt them."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def build_zip_with_bad_checksum(*members):
    return build_zip(*members, ("last.txt", "intact")).replace(b"intact", b"broken")


def make_archives_df(spark, *exports):
    """Create an archives DataFrame from (export_date, zip bytes) pairs."""
    rows = [
        (i, export_date, "tester", content)
        for i, (export_date, content) in enumerate(exports, 1)
    ]
    return inline_table(spark, rows, ARCHIVE_SCHEMA)


def _value(rng, field, row_index):
    overrides = {
        "order_id": f"00{row_index}",
        "customer_id": f"0{row_index % 5}",
        "order_status": rng.choice(["delivered", "delivered", "shipped"]),
        "payment_type": "voucher",
        "payment_value": (
            "0.00" if row_index == 0 else rng.choice(["12.5", "7", "NA", ""])
        ),
    }
    if field.name in overrides:
        return overrides[field.name]
    type_name = field.dataType.simpleString()
    return rng.choice(
        VALID_VALUES.get(type_name, EDGE_CASE_STRINGS)
        + (["", "NA"] if field.nullable else [])
    )


def _generate_table(rng, schema):
    """Generate a header and records with at most one type of defect."""
    fields = (
        rng.sample(schema.fields, len(schema)) if rng.random() < 0.4 else list(schema)
    )
    defect = rng.choice([None] * 6 + DEFECT_TYPES)
    if defect == "less":
        fields.pop(rng.randrange(len(fields)))
    header = [field.name for field in fields]
    records = [
        [_value(random.Random(i), field, i) for field in fields] for i in range(12)
    ]
    records = [
        record for i, record in enumerate(records) if i == 0 or rng.random() < 0.8
    ]
    target_record = rng.choice(records)
    column_index = rng.randrange(len(fields))
    if defect == "short":
        target_record.pop()
    elif defect == "long":
        target_record.append("")
    elif defect == "unfit":
        for index, field in enumerate(fields):
            target_record[index] = rng.choice(
                INVALID_VALUES.get(
                    field.dataType.simpleString(), [target_record[index]]
                )
            )
    elif defect == "blank":
        target_record[column_index] = ""
    elif defect == "twice":
        records.append(target_record)
    elif defect == "extra":
        header, records = [*header, "is odd.flag"], [
            [*record, "true"] for record in records
        ]
    return header, [] if defect == "none" else records


def _encode_csv(rng, header, records):
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return content.encode(rng.choice(["utf-8", "utf-8-sig"]))


def generate_malformed_archives(seed):
    """Generate archive rows: five defective three-archive exports and one entirely invalid export."""
    rng, archives = random.Random(seed), []
    sentinel_member = ("orders.csv", "order_id\nmust-not-be-read\n")
    for month in range(1, 6):
        tables = {
            name: _generate_table(rng, schema)
            for name, schema in SCHEMAS.items()
            if rng.random() < 0.9
        }
        for part, folder in enumerate(["", "dump/", "dump/deep/"]):
            csv_members = [
                (f"{folder}{name}.csv", _encode_csv(rng, header, records[part::3]))
                for name, (header, records) in tables.items()
            ]
            extra_members = [
                ("dump/", ""),
                ("notes.txt", "hello"),
                (csv_members[0][0], "stale,copy\n"),
            ]
            archives.append(
                (date(2018, month, 1), build_zip(*extra_members, *csv_members))
            )
    for export_date in (date(2018, 2, 1), date(2018, 2, 2)):
        archives += [
            (export_date, b"not a zip"),
            (export_date, build_zip(sentinel_member)[:-20]),
            (export_date, build_zip_with_bad_checksum(sentinel_member, ("../x", ""))),
            (export_date, build_zip(sentinel_member, ("a/../../x.csv", ""))),
            (export_date, build_zip(sentinel_member, ("/x.csv", ""))),
        ]
    return [
        (i, export_date, f"sender-{i % 2}", content)
        for i, (export_date, content) in enumerate(archives)
    ]

import csv
import io
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tests.zip_builder import make_archives_df, build_zip_with_bad_checksum, build_zip
from weirhouse.sources.archives import extract_members, is_record, read_records
from weirhouse.sources.workspace import materialize

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)


def read_files_recursively(root):
    return {
        str(p.relative_to(root)): p.read_text() for p in root.rglob("*") if p.is_file()
    }


def collect_records(spark, content):
    archives = make_archives_df(spark, (JANUARY, build_zip(("t.csv", content))))
    return (
        read_records(archives, {"t.csv": "t"})
        .filter(is_record())
        .sort("record_number")
        .collect()
    )


def test_extraction_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    archives = make_archives_df(
        spark,
        (
            JANUARY,
            build_zip(
                ("a/", ""), ("a/x.txt", "old"), ("a/x.txt", "new"), ("b.gz", "plain")
            ),
        ),
        (JANUARY, build_zip(("a/x.txt", "other"))),
        (JANUARY, build_zip(("fine.txt", "x"), ("../../escape.txt", "x"))),
        (JANUARY, build_zip((f"{tmp_path}/absolute.txt", "x"))),
        (JANUARY, build_zip_with_bad_checksum(("fine.txt", "x"))),
    )
    for _ in range(2):
        report = extract_members(archives, str(tmp_path / "out 100%"))
        outcomes = dict(report.select("archive_id", "outcome").collect())
        assert [outcomes[archive_id] for archive_id in (3, 4, 5)] == [
            "unsafe",
            "unsafe",
            "unreadable",
        ]
        assert read_files_recursively(tmp_path) == {
            "out 100%/1/a/x.txt": "new",
            "out 100%/1/b.gz": "plain",
            "out 100%/2/a/x.txt": "other",
        }


def test_extraction_does_not_overwrite_file_with_different_content(spark, tmp_path):
    (tmp_path / "1").mkdir()
    (tmp_path / "1/x.txt").write_text("precious")
    archives = make_archives_df(spark, (JANUARY, build_zip(("x.txt", "new"))))
    with pytest.raises(PythonException, match="exists with other content"):
        extract_members(archives, str(tmp_path)).collect()
    assert read_files_recursively(tmp_path) == {"1/x.txt": "precious"}


def test_extracts_all_members_with_colliding_paths(spark, tmp_path):
    members = [
        ("a", "1"),
        ("a/b", "2"),
        ("./a/b", "3"),
        ("a//b", "4"),
        ("x" * 300, "5"),
    ]
    report = extract_members(
        make_archives_df(spark, (JANUARY, build_zip(*members))), str(tmp_path)
    )
    assert {row.member_path for row in report.collect()} == {
        path for path, _ in members
    }
    assert sorted(read_files_recursively(tmp_path).values()) == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(), min_size=2, max_size=2)),
    st.sampled_from(["\n", "\r\n"]),
)
def test_arbitrary_csv_fields_round_trip(spark, records, line_ending):
    content = io.StringIO()
    writer = csv.writer(content, lineterminator=line_ending, quoting=csv.QUOTE_ALL)
    writer.writerows([["a", "b"], *records])
    assert [row.fields for row in collect_records(spark, content.getvalue())] == records


def test_skips_blank_lines_but_keeps_records_with_empty_fields(spark):
    records = collect_records(spark, 'a,b\r\n\r\n,\r\n""\r\n\r\n')
    assert [(row.record_number, row.malformed) for row in records] == [
        (1, False),
        (2, True),
    ]


def test_large_members_and_values_are_not_truncated(spark):
    long_text = "word\n" * 100_000
    content = (
        "n,text\n"
        + "".join(f"{n},x\n" for n in range(1, 25_000))
        + f'25000,"{long_text}"'
    )
    records = collect_records(spark, content)
    assert [int(row.fields[0]) for row in records] == [
        row.record_number for row in records
    ]
    assert records[-1].fields == ["25000", long_text]


def test_large_archive_is_split_across_tasks_without_duplicates(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    members = [
        (f"{n}/t.csv", f"text\n{random_bytes(1_000_000).hex()}") for n in range(3)
    ]
    archives = materialize(
        make_archives_df(
            spark,
            (JANUARY, build_zip(*members)),
            (JANUARY, build_zip_with_bad_checksum(*members)),
        )
    )
    records = read_records(archives, {"t.csv": "t"})
    assert (
        len(set(records.filter(is_record()).select(F.spark_partition_id()).collect()))
        == 3
    )
    assert collect_sorted_rows(records.groupBy("table_name").count()) == [
        ("t", 6),
        (None, 2),
    ]
    outcomes = extract_members(archives, str(tmp_path)).groupBy("outcome").count()
    assert collect_sorted_rows(outcomes) == [("extracted", 3), ("unreadable", 1)]

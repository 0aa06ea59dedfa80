import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from weirhouse.shop import SCHEMAS
from weirhouse.sources.csv_files import read_csv
from weirhouse.sources.declared import SchemaViolationError
from weirhouse.sources.exports import InvalidExportError

MIXED_TYPES_CSV = """id,zip,ts,d,s,v,e,b
a,01234,2018-01-02 03:04:05,2018-01-02,,1.5,,true
b,99999,,,"x ""q""
y\\",NA,,false
c,7,2018-01-02 03:04:05,2018-01-03,NA,2,,true
"""


def write_csv_file(directory, text, encoding="utf-8", name="table.csv"):
    (directory / name).write_bytes(text.encode(encoding))
    return str(directory / name)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_types_are_inferred_from_all_values(spark, tmp_path, encoding):
    df = read_csv(spark, write_csv_file(tmp_path, MIXED_TYPES_CSV, encoding))
    ts = datetime(2018, 1, 2, 3, 4, 5)
    assert df.schema.simpleString() == (
        "struct<id:string,zip:bigint,ts:timestamp_ntz,d:date,s:string,v:double,e:string,b:boolean>"
    )
    assert collect_sorted_rows(df) == [
        ("a", 1234, ts, date(2018, 1, 2), "", 1.5, "", True),
        ("b", 99999, None, None, 'x "q"\ny\\', None, "", False),
        ("c", 7, ts, date(2018, 1, 3), "NA", 2.0, "", True),
    ]


def test_crlf_delimits_records_but_is_preserved_in_quoted_fields(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, 'a.b,n\r\n"x\r\ny",1\r\n,\r\n\r\n'))
    assert df.columns == ["a.b", "n"] and collect_sorted_rows(df) == [
        ("", None),
        ("x\r\ny", 1),
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    texts=st.lists(st.text('a ,"\\\r\n\t#é😀'), min_size=1),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_arbitrary_text_round_trips(spark, tmp_path_factory, texts, ending):
    buffer = io.StringIO()
    records = [(text, text, n) for n, text in enumerate(texts)]
    csv.writer(buffer, lineterminator=ending).writerows(
        [("first", "second", "n"), *records]
    )
    path = write_csv_file(tmp_path_factory.mktemp("csv"), buffer.getvalue())
    assert collect_sorted_rows(read_csv(spark, path)) == collect_sorted_rows(records)


def test_accepts_mixed_formatting_but_rejects_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "id,n\r\na,1\r\n", name="1.csv")
    write_csv_file(tmp_path, '"id","n"\nb,2', "utf-8-sig", name="2.csv")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [("a", 1), ("b", 2)]
    write_csv_file(tmp_path, "n,id\n3,c\n", name="3.csv")
    with pytest.raises(InvalidExportError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_value_in_last_row_widens_inferred_type(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b,id\n" + "1,1,007\n" * 5000 + "1.5,x,008\n")
    df = read_csv(spark, path, multiline=False, keep_as_text=["id"])
    assert df.dtypes == [("a", "double"), ("b", "string"), ("id", "string")]


def test_declared_schema_is_enforced(spark, tmp_path):
    header = "payment_installments,order_id,payment_sequential\n"
    df = read_csv(
        spark, write_csv_file(tmp_path, header + "3,007,1\n"), SCHEMAS["payments"]
    )
    assert collect_sorted_rows(df) == [("007", 1, None, 3, None)]
    with pytest.raises(SchemaViolationError):
        read_csv(
            spark, write_csv_file(tmp_path, header + "NA,007,1\n"), SCHEMAS["payments"]
        )

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import column, collect_sorted_rows
from weirhouse.functions import calendar
from weirhouse.functions.csv_values import parse_sql, is_invalid_sql
from weirhouse.functions.money import cents, money_sum
from weirhouse.functions.text import normalize_text, tokenize
from weirhouse.session import temporary_settings


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    "time", [datetime(2017, 10, 15, 0, 30), datetime(1994, 12, 31, 12, 0, 5)]
)
def test_timestamps_in_time_zone_gaps_are_not_shifted(spark, zone, time):
    day_before = time - timedelta(days=1)
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = column(spark, [time], "timestamp_ntz").select(
            calendar.year_month("value"),
            calendar.month_label(calendar.month_number("value")),
            calendar.time_bucket("value", "year"),
            calendar.time_bucket("value", "day"),
            calendar.run_name("value"),
            calendar.seconds_between(calendar.timestamp_ntz_lit(day_before), "value"),
        )
        month = f"{time:%Y-%m}"
        run_name = f"{time:%Y%m%d-%H%M%S}"
        assert collect_sorted_rows(actual) == [
            (month, month, time.year, time.date(), run_name, Decimal(86400))
        ]


def test_null_timestamps_stay_null(spark):
    labels = calendar.year_month("value"), calendar.month_label(
        calendar.month_number("value")
    )
    assert collect_sorted_rows(
        column(spark, [None], "timestamp_ntz").select(*labels)
    ) == [(None, None)]


def test_money_arithmetic_is_exact(spark):
    amounts = column(spark, [0.1, 0.2, 1.15, None], "double")
    assert collect_sorted_rows(amounts.select(money_sum("value"))) == [(1.45,)]
    assert sorted(amounts.select(cents("value")).collect()) == [
        (0,),
        (10,),
        (20,),
        (115,),
    ]


def test_money_sum_is_null_for_all_null_input_and_can_skip_rounding(spark):
    assert column(spark, [None], "double").select(money_sum("value")).first() == (None,)
    assert column(spark, [0.125], "double").select(
        money_sum("value", None)
    ).first() == (0.125,)


@pytest.mark.parametrize(
    ("type_name", "fitting", "unfit"),
    [
        (
            "bigint",
            {"01234": 1234, "-7": -7},
            ["1.0", "+1", " 1", "1\n", str(2**63), "١"],
        ),
        (
            "double",
            {"3": 3.0, "-0.50": -0.5, "1.0E7": 1e7},
            ["NaN", "1d", "1,5", ".", "1e999"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "1", "yes"]),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2018", "2018-02-29", "2018-01-01 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2018-01-02 03:04:05": datetime(2018, 1, 2, 3, 4, 5)},
            ["2018-01-02"],
        ),
    ],
)
def test_csv_values_are_parsed_strictly_by_type(spark, type_name, fitting, unfit):
    expected = {text: (value, False) for text, value in fitting.items()}
    expected |= dict.fromkeys(unfit, (None, True)) | dict.fromkeys(
        ["", "NA", None], (None, False)
    )
    exprs = parse_sql("value", type_name), is_invalid_sql("value", type_name)
    actual = column(spark, expected).selectExpr("value", *exprs).collect()
    assert {text: tuple(parse_result) for text, *parse_result in actual} == expected


def test_normalize_text_ignores_case_accents_and_extra_whitespace(spark):
    expected = {
        " São\t\r\nTal ": "sao tal",
        "SA\u0303O TAL": "sao tal",
        "Øre": "øre",
        " ": "",
    }
    normalized_df = column(spark, expected).select("value", normalize_text("value"))
    assert dict(normalized_df.collect()) == expected


def test_tokenize_normalizes_case_and_unicode(spark):
    texts = column(spark, ["Ótimo, fim!😀", "o\u0301TIMO\n\ufb01m 😀"])
    assert (
        texts.select(tokenize("value")).collect()
        == [(["o\u0301timo", "fim", "😀"],)] * 2
    )

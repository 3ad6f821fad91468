"""Column helpers on made-up raw text: null markers, units, id lists, exact numbers and calendars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlytics.functions.dates import (anchored_period, day_of_year_week, iso_week, parse_dmy, seconds_between,
                                       weekday_name_padded, weekday_sunday0)
from bizlytics.functions.numbers import int_div, percent_rounded, percent_truncated, ratio_rounded, safe_ratio
from bizlytics.functions.text import (DISTANCE_UNITS, DURATION_UNITS, blank_to_null, id_list, is_present, map_codes,
                                      parse_measure, parse_timestamp, raw_tokens)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text,ids", [
    (None, []), ("", []), ("null", []), ("4", [4]), ("2, 6", [2, 6]), (" 1,5", [1, 5]), ("7 , 4", [7, 4]),
    ("1,,2", [1, 2]), ("x, 3", [3]), ("10, 2", [10, 2]), ("1, 1", [1, 1]), ("99", [99]), ("4.5, 2", [2]),
    ("+3", [3]), (" , ", []), ("12345678901234567890", []),
])
def test_id_list(spark, text, ids):
    assert one_col(spark, [text], "string", id_list) == [ids]


def test_markers_and_raw_tokens(spark):
    values = [None, "", "null", " 4", "1, 2", "NULL"]
    assert one_col(spark, values, "string", is_present) == [False, False, False, True, True, True]
    assert one_col(spark, values, "string", blank_to_null) == [None, None, None, " 4", "1, 2", "NULL"]
    assert one_col(spark, [" null ", "  "], "string", lambda c: blank_to_null(c, trim=True)) == [None, None]
    assert one_col(spark, values, "string", raw_tokens) == [[], [], [], [" 4"], ["1", " 2"], ["NULL"]]


def test_parse_measures(spark):
    km = ["20km", "13.4 km", "8", "25km ", "null", None, "unknown", " 8.5 "]
    got = one_col(spark, km, "string", lambda c: parse_measure(c, DISTANCE_UNITS))
    assert [None if g is None else float(g) for g in got] == [20, 13.4, 8, 25, None, None, None, 8.5]
    mins = ["32 minutes", "25mins", "15 minute", "10minutes", "20 mins", "40", ""]
    got = one_col(spark, mins, "string", lambda c: parse_measure(c, DURATION_UNITS))
    assert [None if g is None else float(g) for g in got] == [32, 25, 15, 10, 20, 40, None]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2021-01-01 18:15:34", " 2021-01-02 00:12:37", "null", "garbage"], "string", parse_timestamp)
    assert got == [dt.datetime(2021, 1, 1, 18, 15, 34), dt.datetime(2021, 1, 2, 0, 12, 37), None, None]


def test_map_codes_first_rule_and_default(spark):
    rules = [("1", "young"), (("3", "4"), "old")]
    got = one_col(spark, ["C1", "F4", "C3", "C2", "null", None], "string",
                  lambda c: map_codes(c, rules, "unknown"))
    assert got == ["young", "old", "old", "unknown", "unknown", "unknown"]
    got = one_col(spark, ["C1", "F4", "c1"], "string", lambda c: map_codes(c, [("C", "couples")], None, "startswith"))
    assert got == ["couples", None, None]


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, None, None]
    assert [r[0] for r in df.select(percent_truncated("a", "b")).collect()] == [350, -350, None, None]
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [3.5, -3.5, None, None]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (1, 200)], "a int, b int")
    assert [r[0] for r in df.select(ratio_rounded("a", "b", 2)).collect()] == [0.13, -0.13, 0.33, 0.67, None, 0.01]
    assert [r[0] for r in df.select(percent_rounded("a", "b", 1)).collect()] == [12.5, -12.5, 33.3, 66.7, None, 0.5]


def test_calendar_fields(spark):
    days = [dt.date(2019, 3, 4), dt.date(2020, 12, 27), dt.date(2021, 1, 3), dt.date(2021, 1, 1), dt.date(2020, 12, 31)]
    assert one_col(spark, days, "date", weekday_sunday0) == [1, 0, 0, 5, 4]
    assert one_col(spark, days, "date", weekday_name_padded) == ["Monday   ", "Sunday   ", "Sunday   ",
                                                                  "Friday   ", "Thursday "]
    assert one_col(spark, days, "date", iso_week) == [10, 52, 53, 53, 53]
    assert one_col(spark, days, "date", day_of_year_week) == [9, 52, 1, 1, 53]


def test_anchored_period_truncates_before_the_origin(spark):
    origin = dt.date(2021, 1, 1)
    days = [dt.date(2020, 12, 26), dt.date(2020, 12, 25), dt.date(2021, 1, 1), dt.date(2021, 1, 7), dt.date(2021, 1, 8)]
    assert one_col(spark, days, "date", lambda c: anchored_period(c, origin)) == [1, 0, 1, 1, 2]


def test_parse_dmy_one_digit_fields(spark):
    got = one_col(spark, ["4/3/19", "31/8/20", "7/10/22", "32/1/20", None], "string", parse_dmy)
    assert got == [dt.date(2019, 3, 4), dt.date(2020, 8, 31), dt.date(2022, 10, 7), None, None]


def test_seconds_between_crosses_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23, 50), dt.datetime(2021, 1, 2, 0, 10, 5))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 1205

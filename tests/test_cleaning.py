"""Cleaning the raw exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.functions.parsing import parse_wallclock, truncated_id
from monthwise.functions.predicates import name_matches
from monthwise.operators import cleaning
from monthwise.schemas import SUBSCRIPTIONS_RAW, USERS_RAW


def users_raw(spark, rows):
    return spark.createDataFrame(rows, USERS_RAW)


def test_ids_truncate_toward_zero(spark):
    df = spark.createDataFrame([("7.0",), ("267.9",), ("-1.9",), ("1e2",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(truncated_id("s")).collect()]
    assert got == [7, 267, -1, 100, None, None]


@pytest.mark.parametrize("bad", ["abc", "NaN", "3e30"])
def test_bad_id_text_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception):
        df.select(truncated_id("s")).collect()


def test_timestamps_parse_as_wall_clock_and_invalid_text_is_null(spark):
    df = spark.createDataFrame([("2023-03-12 02:30:00.123",), ("2024-13-41 25:61:07.000",),
                                ("2023-01-01",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [dt.datetime(2023, 3, 12, 2, 30, 0, 123000), None, None, None]


def test_clean_users_keeps_first_created_at_and_copies_text(spark):
    # Made-up export rows; the name holds a comma, quotes and spaces.
    raw = users_raw(spark, [("5.0", ' Doe, "J" ', "third_year", "17.0",
                             "2020-01-01 00:00:00.000", "2020-02-01 00:00:00.000",
                             "2021-01-01 00:00:00.000"),
                            ("5.0", None, None, "", "2020-01-01 00:00:00.000",
                             "2020-02-01 00:00:00.000", "bad")])
    rows = cleaning.clean_users(raw).collect()
    assert rows[0].asDict() == {"id": 5, "name": ' Doe, "J" ', "program_year": "third_year",
                                "university_id": 17,
                                "created_at": dt.datetime(2020, 1, 1),
                                "updated_at": dt.datetime(2021, 1, 1)}
    assert rows[1].university_id is None and rows[1].updated_at is None


def test_repair_swaps_only_reversed_bounds_and_is_idempotent(spark):
    raw = spark.createDataFrame([
        ("1", "2", "2023-04-07 08:00:00.000", "2023-03-27 08:00:00.000", " PAID"),
        ("2", None, "2023-01-01 00:00:00.000", "2023-01-01 00:00:00.000", None),
        ("3", "4", None, "2023-01-01 00:00:00.000", "PAID"),
        ("3", "4", "2023-05-01 00:00:00.000", "2023-13-01 00:00:00.000", "PAID"),
    ], SUBSCRIPTIONS_RAW)
    once = cleaning.clean_subscriptions(raw)
    rows = once.collect()
    assert (rows[0].term_start, rows[0].term_end) == (dt.datetime(2023, 3, 27, 8),
                                                      dt.datetime(2023, 4, 7, 8))
    assert rows[0].transaction_type == " PAID"
    assert rows[1].term_start == rows[1].term_end
    assert rows[2].term_start is None and rows[3].term_end is None
    assert len(rows) == 4
    twice = cleaning.repair_intervals(once)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_defaults_fill_only_absent_columns(spark):
    raw = users_raw(spark, [("1.0", "A", None, None, "2020-01-01 00:00:00.000",
                             "2020-01-02 00:00:00.000", None)]).drop("updated_at")
    now = dt.datetime(2027, 1, 1)
    row = cleaning.clean_users_with_defaults(raw, now).first()
    assert row.updated_at == now
    present = users_raw(spark, [("1.0", "A", None, None, "2020-01-01 00:00:00.000",
                                 "2020-01-02 00:00:00.000", None)])
    assert cleaning.clean_users_with_defaults(present, now).first().updated_at is None


def test_row_count_rides_along_with_the_write(spark, tmp_path):
    from monthwise.sources.csv import write_csv
    df = spark.range(25).withColumn("x", F.lit("a"))
    observed, obs = cleaning.count_rows(df)
    write_csv(observed, str(tmp_path / "out"))
    assert obs.get["rows"] == 25


def test_drop_column_at_uses_position_not_name(spark):
    df = spark.createDataFrame([(1, "a", "b", 2)], "x long, c string, c2 string, y long") \
        .toDF("x", "c", "c", "y")
    out = cleaning.drop_column_at(df, 2)
    assert out.columns == ["x", "c", "y"] and tuple(out.first()) == (1, "a", 2)


@pytest.mark.parametrize("text,value", [("9007199254740993", 9007199254740993), ("-1.9", -1),
                                        (".5", 0), ("7.", 7), (" 8.0 ", 8), ("", None), (None, None)])
def test_decimal_ids_keep_every_digit(spark, text, value):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(truncated_id("c")).first()[0] == value


@pytest.mark.parametrize("text", ["7d", "7.0f", "0x1p3", " ", ".", "1e", "NaN", "9223372036854775808"])
def test_other_text_is_no_id(spark, text):
    df = spark.createDataFrame([(text,)], "c string")
    with pytest.raises(Exception, match="not a numeric id"):
        df.select(truncated_id("c")).collect()


@pytest.mark.parametrize("text", ["2024-01-01 23:59:60.000", "2024-01-01 10:00:00.000\n"])
def test_impossible_timestamps_are_null(spark, text):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_wallclock("c")).first()[0] is None


def test_backslash_pairs_stay_together(spark):
    # Made-up school name with a backslash.
    df = spark.createDataFrame([("a\\x school",)], "name string")
    assert df.where(name_matches("a\\\\x")).count() == 1

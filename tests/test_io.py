"""CSV, JSON and snapshot round trips."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from monthwise.sources import csv as csv_io
from monthwise.sources import snapshot
from monthwise.sources.json import to_json_records
from monthwise.schemas import USERS_RAW_FIELDS


def test_raw_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    # Made-up export with a repeated header name, as the user export has.
    path = tmp_path / "users.csv"
    path.write_text('id,name,program_year,university_id,created_at,created_at,updated_at\n'
                    '7.0,"Doe, ""J""", THIRD_YEAR ,17.0,2020-01-01 00:00:00.000,'
                    '2020-01-02 00:00:00.000,2020-01-03 00:00:00.000\n')
    df = csv_io.read_raw_csv(spark, str(path), USERS_RAW_FIELDS)
    row = df.first()
    assert row.name == 'Doe, "J"' and row.program_year == " THIRD_YEAR "
    assert row.created_at_2 == "2020-01-02 00:00:00.000"
    out = str(tmp_path / "out")
    csv_io.write_csv(df, out)
    again = csv_io.read_raw_csv(spark, out, USERS_RAW_FIELDS).first()
    assert again == row


def test_report_is_one_sorted_file_with_empty_nulls(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2023, 2, 1), 5, None), (dt.date(2023, 1, 1), 3, 1)],
                               "month date, subs bigint, free_trials bigint")
    out = str(tmp_path / "report")
    csv_io.export_report(df, out, ["month"])
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0])).read().splitlines()
    assert lines == ["month,subs,free_trials", "2023-01-01,3,1", "2023-02-01,5,"]


def test_json_records_keep_null_fields(spark):
    df = spark.createDataFrame([("2020-03-01", 412), ("2020-04-01", None)], "date string, total int")
    got = [json.loads(r.value) for r in to_json_records(df).collect()]
    assert got == [{"date": "2020-03-01", "total": 412}, {"date": "2020-04-01", "total": None}]


def test_snapshot_readers_see_the_newest_committed_version(spark, tmp_path):
    table = str(tmp_path / "rollup")
    first = snapshot.publish(spark.range(3), table)
    second = snapshot.publish(spark.range(5), table)
    assert snapshot.current_version(spark, table).endswith(os.path.basename(second))
    assert snapshot.read_current(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3
    os.makedirs(os.path.join(table, "vzzzz-unfinished"))
    assert snapshot.read_current(spark, table).count() == 5


def test_clustered_write_round_trips(spark, tiny_dir, tmp_path):
    from monthwise.sources.tables import read_table
    subs = read_table(spark, tiny_dir, "subscriptions")
    out = str(tmp_path / "clustered")
    snapshot.write_clustered(subs, out, ["term_start"], ["user_id", "term_start"])
    back = spark.read.parquet(out)
    assert back.exceptAll(subs).count() == 0 and subs.exceptAll(back).count() == 0
    plan = back.where(F.col("term_start") >= F.lit("2024-01-01").cast("timestamp_ntz")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term_start), GreaterThanOrEqual(term_start" in plan

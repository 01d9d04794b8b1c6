"""Laid-out copies hold the same rows and let filters skip most row groups."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from monthwise.plans import layouts, monthly
from monthwise.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.fixture
def many_files(spark):
    """Small tables in 64 files, as large ones would be."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def row_groups_read(table, **bounds):
    """Share of row groups that may hold rows with each column in its (least, greatest) range."""
    read = total = 0
    for path in {file.removeprefix("file://") for file in table.inputFiles()}:
        meta = pq.ParquetFile(path).metadata
        for group in range(meta.num_row_groups):
            columns = [meta.row_group(group).column(i) for i in range(meta.num_columns)]
            found = {c.path_in_schema: c.statistics for c in columns}
            total += 1
            read += all(found[c].min <= high and found[c].max >= low for c, (low, high) in bounds.items())
    assert total >= 30
    return read / total


def test_curve_serves_filters_on_each_column(spark, small_dir, many_files):
    copy = layouts.subscriptions_by_curve(spark, small_dir)
    assert_matches_sql(copy, layouts.LOOKUP_COPY_SQL, small_dir)
    day = dt.datetime(2023, 5, 10), dt.datetime(2023, 5, 11)
    users = [r.user_id for r in copy.select("user_id").where("user_id > 100001").distinct().limit(20).collect()]
    shares = [row_groups_read(copy, user_id=(user, user)) for user in users]
    assert sum(shares) / len(shares) < 0.4
    assert row_groups_read(copy, term_start=day) < 0.5 and row_groups_read(copy, term_end=day) < 0.5


def test_length_classes_serve_filters_on_both_ends(spark, small_dir, many_files):
    want = monthly.active_count(spark, small_dir).first()
    # Each class of length needs several files to tell starts apart.
    spark.conf.set("spark.sql.shuffle.partitions", "256")
    copy = layouts.subscriptions_by_length(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_matches_sql(copy, layouts.LOOKUP_COPY_SQL, small_dir)
    far = dt.datetime(1900, 1, 1), dt.datetime(2300, 1, 1)
    month = dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1)
    assert row_groups_read(copy, term_start=(far[0], month[1]), term_end=(month[0], far[1])) < 0.2
    counted = layouts.subscriptions_for_intervals(spark, small_dir)
    assert set(counted.inputFiles()) == set(copy.inputFiles())
    assert monthly.active_count(spark, small_dir).first() == want


def test_layouts_of_empty_and_null_rows(spark, tmp_path):
    for name, rows in (("none", []), ("odd", [(None,) * 5, (1, None, None, dt.datetime(2020, 1, 1), "PAID")] * 2)):
        folder = tmp_path / name
        spark.createDataFrame(rows, "id long, user_id long, term_start timestamp_ntz, term_end timestamp_ntz, "
                                    "transaction_type string").write.parquet(str(folder / "subscriptions.parquet"))
        for job in (layouts.subscriptions_by_curve, layouts.subscriptions_by_length):
            assert sorted(map(str, job(spark, str(folder)).collect())) == sorted(
                map(str, read_table(spark, str(folder), "subscriptions").collect()))

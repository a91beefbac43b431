"""Feed-file reports over the share listing, checked against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from pricedocs.operators import feeds
from pricedocs.plans import feeds as plans


def test_cursor_lookup_fails_without_cursor(spark):
    # Made-up cursor rows: another feed, and the feed name with a trailing blank.
    cursors = spark.createDataFrame([("other", 5), ("pchg_audit ", 7)], "file_name string, uploaded_time long")
    with pytest.raises(PySparkException):
        feeds.cursor_lookup(cursors).collect()


def test_stamp_needs_fourteen_digits(spark):
    names = ["a.txt", "price_changes_2024xx.csv.gz", "pchgaudit_exp_20260101120000_x.gz"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.s for r in df.select(feeds.name_stamp(df.name).alias("s")).collect()]
    assert got == [None, None, 20260101120000]


def _archive(spark, n):
    import datetime as dt
    rows = [Row(path=f"/a/f{i:02d}", dir_name="archive", name=f"f{i:02d}", is_directory=False,
                modified=dt.datetime(2026, 1, 1 + i // 2), size_bytes=1) for i in range(n)]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize("n,expired", [(30, 0), (31, 1)])
def test_retention_keeps_thirty_newest(spark, n, expired):
    plan = feeds.archive_retention(_archive(spark, n)).collect()
    assert sum(not r.keep for r in plan) == expired
    if expired:
        assert [r.name for r in plan if not r.keep] == ["f00"]


def test_header_layouts_report_missing_and_reordered(spark):
    listing = spark.createDataFrame(
        [Row(path="/i/x", dir_name="inbound", name="pchgaudit_exp_20260101000000_a",
             is_directory=False, modified=None, size_bytes=1, file_header="ROG|USER_ID|EXTRA")],
        "path string, dir_name string, name string, is_directory boolean, modified timestamp, "
        "size_bytes long, file_header string")
    row = feeds.feed_header_layouts(listing).first()
    assert row.reordered and row.extra_columns == ["EXTRA"]
    assert "USER_EMAIL_ID" in row.missing_columns and "ROG" not in row.missing_columns

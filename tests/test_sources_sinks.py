"""Feed-file reading, versioned tables, batch collections, file copies and the error log."""

from __future__ import annotations

import gzip
import os
import tempfile

import pyarrow as pa
import pytest
from pricedocs.schemas import CURSOR
from pricedocs.sinks.log import append_log, read_log
from pricedocs.sinks.tables import VersionedTable

FULL_HEADER = ("USER_EMAIL_ID|USER_ID|ROG|PRICE_AREA|PRICE_AREA_SL|PRICE_GROUP_ID|NEW_PRICE|"
               "NEW_PRICE_EFFECTIVE_DATE|CURRENT_PRICE|CALCULATED_PRICE|CURRENT_COST|"
               "CURRENT_COST_EFFECTIVE_DATE|FUTURE_COST|FUTURE_COST_EFFECTIVE_DATE|"
               "MULTI_FACTOR_PRICE|MULTI_FACTOR_QUANTITY|WORKFLOW_STATE|WORKFLOW_TIME_STAMP|"
               "EXPORT_TIME_STAMP|WORKFLOW_TRANSITION_COMMENTS|MSGSEQNBR|TOTALMSGCOUNT")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="pricedocs-files-")


def _gz(path, text):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_versioned_table_hides_unmarked_writes(spark, folder):
    table = VersionedTable(spark, f"{folder}/cursors", schema=CURSOR)
    assert table.read().count() == 0
    first = table.publish(spark.createDataFrame([("pchg_audit", 1)], CURSOR))
    # A stopped attempt: files written, no marker.
    spark.createDataFrame([("pchg_audit", 99)], CURSOR).write.parquet(table.data_path("zz-stopped"))
    assert [r.uploaded_time for r in table.read().collect()] == [1]
    table.reset()
    assert table.read().count() == 0
    table.append(spark.createDataFrame([("pchg_audit", 2)], CURSOR))
    assert [r.uploaded_time for r in table.read().collect()] == [2]
    assert [r.uploaded_time for r in table.read(first).collect()] == [1]


def test_error_log_appends(spark, folder):
    log = f"{folder}/log"
    assert read_log(spark, log).count() == 0
    append_log(spark, log, "E", "boom")
    append_log(spark, log, "E", "again")
    assert sorted(r.message for r in read_log(spark, log).collect()) == ["again", "boom"]

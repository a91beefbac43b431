"""The incremental load on small hand-made shares: missing cursor, empty files, a normal run."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from pricedocs.plans import incremental
from pricedocs.schemas import CURSOR

HEADER = "ROG|PRICE_AREA|PRICE_GROUP_ID|EXPORT_TIME_STAMP|WORKFLOW_TIME_STAMP|CURRENT_PRICE"


def _layout(spark, cursors):
    root = tempfile.mkdtemp(prefix="pricedocs-load-")
    layout = incremental.LoadLayout(inbound_dir=f"{root}/in", state_root=f"{root}/state",
                                    collection_root=f"{root}/docs")
    os.makedirs(layout.inbound_dir)
    incremental.cursor_table(spark, layout).publish(spark.createDataFrame(cursors, CURSOR))
    return layout


def _write(layout, name, text):
    path = os.path.join(layout.inbound_dir, name)
    if text is None:
        open(path, "wb").close()
    else:
        with gzip.open(path, "wt", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return path


def test_run_fails_without_a_cursor(spark):
    layout = _layout(spark, [("other_feed", 5)])
    with pytest.raises(PySparkException):
        incremental.run_incremental_audit_load(spark, layout)


def test_only_empty_files_are_archived_without_publishing(spark):
    layout = _layout(spark, [("pchg_audit", 20260101000000)])
    # Made-up uploads: one header-only file, one zero-byte file.
    _write(layout, "pchgaudit_exp_20260102000000_a.gz", HEADER + "\n")
    _write(layout, "pchgaudit_exp_20260103000000_b.gz", None)
    result = incremental.run_incremental_audit_load(spark, layout)
    assert result.documents.count() == 0 and result.cursor_after == 20260101000000
    cursor = incremental.cursor_table(spark, layout).read().collect()
    assert [(r.file_name, r.uploaded_time) for r in cursor] == [("pchg_audit", 20260101000000)]
    assert sorted(os.listdir(layout.archive)) == ["pchgaudit_exp_20260102000000_a.gz",
                                                  "pchgaudit_exp_20260103000000_b.gz"]


def test_run_loads_new_files_only_and_advances_to_the_largest_stamp(spark):
    layout = _layout(spark, [("pchg_audit", 20260101000000), ("other", 7)])
    # Made-up feed records: three messages of one price group over two files, plus a late file.
    _write(layout, "pchgaudit_exp_20260105000000_a.gz",
           HEADER + "\nMESA|07|G1|2026-01-05 08:00:00|2026-01-04 10:00:00|3.49\n")
    _write(layout, "pchgaudit_exp_20260102000000_b.gz",
           HEADER + "\nMESA|7|G1|2026-01-05 17:00:00|2026-01-03 10:00:00|3.59\n"
           "MESA|7|G2|2026-01-05 17:00:00|2026-01-03 10:00:00|1.00\n")
    _write(layout, "pchgaudit_exp_20260101000000_late.gz",
           HEADER + "\nMESA|7|G9|2026-01-01 00:00:00|2026-01-01 00:00:00|9.99\n")
    _write(layout, "ReadMe.txt", "not a feed file")
    result = incremental.run_incremental_audit_load(spark, layout)
    docs = result.documents.collect()
    assert result.cursor_after == 20260105000000 and result.staged_rows == 3
    groups = sorted((d["_id"]["priceGroupId"], len(d["auditEvents"])) for d in docs)
    assert groups == [("G1", 2), ("G1", 2), ("G2", 1)]
    cursor = {r.file_name: r.uploaded_time
              for r in incremental.cursor_table(spark, layout).read().collect()}
    assert cursor == {"pchg_audit": 20260105000000, "other": 7}
    assert "pchgaudit_exp_20260101000000_late.gz" not in os.listdir(layout.archive)

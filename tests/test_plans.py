"""Physical-plan checks: filters reach the scans, Python runs only where intended, few shuffles."""

from __future__ import annotations

import re

from pricedocs.operators import audit, locations
from pricedocs.plans import audit as audit_plans
from pricedocs.plans import price_area as area_plans
from pricedocs.schemas import FEED_COLUMN_NAMES
from pricedocs.sources.tables import LOCATION_TABLES, read_tables


def _plan(df) -> str:
    """The formatted physical plan, with scan metadata (pushed filters) written out in full."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        return df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_version_flags_are_pushed_into_every_location_scan(spark, sf_dir):
    plan = _plan(locations.price_area_extract(read_tables(spark, sf_dir, LOCATION_TABLES)))
    assert plan.count("EqualTo(dw_current_version_ind,true)") == len(LOCATION_TABLES)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_feed_typing_stays_in_the_jvm(spark, sf_dir):
    plan = _plan(audit.cast_to_schema(audit_plans.records(spark, sf_dir)))
    assert "EvalPython" not in plan and not re.findall(r"Exchange \(\d+\)", plan)


def test_audit_documents_shuffle_once_on_the_key(spark, sf_dir):
    plan = _plan(audit.price_audit_documents_from_text(audit_plans.records(spark, sf_dir)))
    assert len(re.findall(r"[-+:] *Exchange \(\d+\)", plan)) == 1
    assert "Window" not in plan and "EvalPython" not in plan


def test_price_area_documents_read_only_needed_columns(spark, sf_dir):
    plan = _plan(area_plans.build_documents(spark, sf_dir))
    assert "store_type_cd" not in plan and "department_cd" not in plan


def test_repeated_records_are_found_by_digest(spark):
    texts = ", ".join(f"{name.lower()} string" for name in FEED_COLUMN_NAMES)
    rest = [None] * (len(FEED_COLUMN_NAMES) - 3)
    # Made-up records: texts that join to the same letters, or differ only by NULL, are not equal.
    rows = [("f", 1, "a", "bc", None), ("f", 2, "ab", "c", None), ("f", 3, "ab", "c", ""), ("g", 1, "ab", "c", "")]
    repeated = audit.duplicate_feed_records(
        spark.createDataFrame([(*row, *rest) for row in rows], f"file_name string, record_no int, {texts}"))
    shuffles = [line for line in _plan(repeated).splitlines() if "hashpartitioning(" in line]
    assert shuffles and all("digest" in line for line in shuffles)
    assert [tuple(r) for r in repeated.collect()] == [("f", 3, 2, 2)]

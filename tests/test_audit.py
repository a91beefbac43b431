"""Audit operators checked against their reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricedocs.operators import audit
from pricedocs.operators import audit_sql as ref
from pricedocs.plans import audit as plans
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("cast_to_schema", ref.CAST_TO_SCHEMA_SQL),
    ("audit_projection", ref.AUDIT_PROJECTION_SQL),
    ("price_audit_documents", ref.PRICE_AUDIT_DOCUMENTS_SQL),
    ("audit_documents_one_per_key", ref.AUDIT_DOCUMENTS_ONE_PER_KEY_SQL),
    ("collect_audit_events", ref.COLLECT_AUDIT_EVENTS_SQL),
    ("audit_key_fanout", ref.AUDIT_KEY_FANOUT_SQL),
    ("audit_price_area_keys", ref.AUDIT_PRICE_AREA_KEYS_SQL),
    ("dropped_audit_records", ref.DROPPED_AUDIT_RECORDS_SQL),
    ("feed_cast_failures", ref.FEED_CAST_FAILURES_SQL),
    ("duplicate_feed_records", ref.DUPLICATE_FEED_RECORDS_SQL),
    ("audit_keys_across_files", ref.AUDIT_KEYS_ACROSS_FILES_SQL),
    ("audit_collection_compact", ref.AUDIT_COLLECTION_COMPACT_SQL),
    ("audit_event_history", ref.AUDIT_EVENT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    base = f"{data_dir}/{folder}"
    assert_same_rows(getattr(plans, name)(spark, base), duck_for(base), sql)


def test_upsert_keeps_one_document_per_id(spark, sf_dir):
    docs = plans.audit_document_upsert(spark, sf_dir)
    assert docs.count() == docs.select("_id").distinct().count()
    assert docs.count() == plans.collect_audit_events(spark, sf_dir).count()


def _records(spark, rows):
    columns = ["file_name", "record_no"] + [name.lower() for name, _ in audit.FEED_COLUMNS]
    full = [tuple(r.get(c) for c in columns) for r in rows]
    schema = ", ".join(f"{c} {'int' if c == 'record_no' else 'string'}" for c in columns)
    return spark.createDataFrame(full, schema)


def test_typing_edge_cases(spark):
    # Made-up feed records with dirty prices, areas and timestamps.
    rows = [
        {"file_name": "f", "record_no": 1, "calculated_price": "12.7", "new_price": " 3.49",
         "price_area": "07", "export_time_stamp": "2026-03-01 08:00:00", "price_group_id": "007"},
        {"file_name": "f", "record_no": 2, "calculated_price": "-12.7", "new_price": "$3.49",
         "price_area": "7", "export_time_stamp": "2026-03-01T17:00:00"},
        {"file_name": "f", "record_no": 3, "calculated_price": "abc", "new_price": "1,299.00",
         "msgseqnbr": "3000000000", "export_time_stamp": "2026-02-30 00:00:00"},
        {"file_name": "f", "record_no": 4, "calculated_price": "1e3", "new_price": "N/A",
         "export_time_stamp": "03/01/2026 10:00"},
    ]
    typed = {r.record_no: r for r in audit.cast_to_schema(_records(spark, rows)).collect()}
    assert [typed[i].CALCULATED_PRICE for i in (1, 2, 3, 4)] == [12, -12, None, 1000]
    assert [typed[i].NEW_PRICE for i in (1, 2, 3, 4)] == [3.49, None, None, None]
    assert typed[1].PRICE_AREA == 7 and typed[1].PRICE_GROUP_ID == "007"
    assert typed[3].MSGSEQNBR is None
    assert [typed[i].EXPORT_TIME_STAMP for i in (1, 2, 3, 4)] == [
        dt.date(2026, 3, 1), dt.date(2026, 3, 1), None, None]


def test_documents_per_record_and_one_per_key(spark):
    # Made-up records: three messages of one price group, and one without a group.
    base = {"rog": "MESA", "price_area": "07", "price_group_id": "G1",
            "export_time_stamp": "2026-03-01 08:00:00"}
    rows = [dict(base, file_name="a", record_no=i, msgseqnbr=str(i), current_price=str(i),
                 workflow_time_stamp=f"2026-02-0{4 - i} 00:00:00") for i in (1, 2, 3)]
    rows.append(dict(base, file_name="a", record_no=9, price_group_id=None))
    staged = audit.cast_to_schema(_records(spark, rows))
    docs = audit.price_audit_documents(staged).collect()
    assert len(docs) == 3
    assert {d["_id"]["priceAreaId"] for d in docs} == {"MESA-7"}
    days = [e["workflowTs"].day for e in docs[0]["auditEvents"]]
    assert days == [1, 2, 3]
    one = audit.audit_documents_one_per_key(staged).collect()
    assert len(one) == 1 and one[0]["currentPrice"] == 3.0 and len(one[0]["auditEvents"]) == 3


def test_price_area_id_skips_null_parts(spark):
    rows = [{"file_name": "f", "record_no": i, "rog": rog, "price_area": area}
            for i, (rog, area) in enumerate([("MESA", "7"), ("MESA", None), (None, "7"), (None, None)])]
    keys = audit.audit_price_area_keys(audit.cast_to_schema(_records(spark, rows)))
    assert sorted(r.priceAreaId for r in keys.collect()) == ["", "7", "MESA", "MESA-7"]


def test_window_and_aggregate_event_lists_agree(spark, sf_dir):
    staged = plans.staged(spark, sf_dir)
    per_record = (audit.price_audit_documents(staged)
                  .select(F.col("_id.priceAreaId").alias("priceAreaId"),
                          F.col("_id.priceGroupId").alias("priceGroupId"),
                          F.col("_id.exportTimeStamp").alias("exportTimeStamp"), "auditEvents")
                  .distinct())
    per_key = audit.collect_audit_events(staged)
    assert per_record.exceptAll(per_key).count() == 0
    assert per_key.exceptAll(per_record).count() == 0


def test_documents_from_text_equal_documents_from_staging(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        for from_text, from_staging in (
                (audit.price_audit_documents_from_text, audit.price_audit_documents),
                (audit.audit_documents_one_per_key_from_text, audit.audit_documents_one_per_key)):
            a = from_text(plans.records(spark, base))
            b = from_staging(plans.staged(spark, base))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

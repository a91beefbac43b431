"""Price history against its reference SQL, and on hand-made records with ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt

import pytest

from pricedocs.operators import audit, prices
from pricedocs.operators import prices_sql as ref
from pricedocs.plans import audit as audit_plans
from pricedocs.plans import prices as plans
from pricedocs.schemas import FEED_TEXT
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (plans.price_schedule, ref.PRICE_SCHEDULE_SQL),
    (plans.price_margins, ref.PRICE_MARGINS_SQL),
    (plans.store_price_changes, ref.STORE_PRICE_CHANGES_SQL),
    (plans.price_change_report, ref.PRICE_CHANGE_REPORT_SQL),
    (audit_plans.incomplete_message_sets, ref.INCOMPLETE_MESSAGE_SETS_SQL),
    (audit_plans.price_workflow_transitions, ref.PRICE_WORKFLOW_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    base = f"{data_dir}/{folder}"
    result = query(spark, base)
    assert_same_rows(result, duck_for(base), sql)
    assert result.count() > 0


def _records(spark, rows):
    """Made-up feed records of one price group, exported on 2026-03-01 unless they say otherwise."""
    common = {"file_name": "a", "rog": "MESA", "price_area": "07", "price_group_id": "G", "workflow_state": "EXPORTED",
              "export_time_stamp": "2026-03-01 08:00:00"}
    full = [{**common, "record_no": number, **row} for number, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in FEED_TEXT.names) for row in full], FEED_TEXT)


def _day(month, day):
    return dt.date(2026, month, day)


def test_schedule_takes_the_last_export_of_a_day_and_closes_periods(spark):
    rows = [
        {"new_price": "1.0", "new_price_effective_date": "2026-03-05", "msgseqnbr": "2"},
        {"new_price": "2.0", "new_price_effective_date": "2026-03-05", "msgseqnbr": "2"},
        {"new_price": "3.0", "new_price_effective_date": "2026-03-05"},
        {"new_price": "4.0", "new_price_effective_date": "2026-03-05", "msgseqnbr": "9", "export_time_stamp": None},
        {"new_price": "2.0", "new_price_effective_date": "2026-03-09 10:00", "workflow_state": " Exported\n"},
        {"new_price": "5.0", "new_price_effective_date": "2026-03-07", "workflow_state": "APPROVED"},
        {"new_price": "N/A", "new_price_effective_date": "2026-03-08"},
        {"new_price": "6.0", "new_price_effective_date": "2026-02-30"},
        {"new_price": "7.0", "new_price_effective_date": "2026-03-06", "price_area": None},
        {"new_price": "2.0", "new_price_effective_date": "2026-03-09", "file_name": "0"},
    ]
    found = prices.price_schedule(_records(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [
        ("MESA", 7, "G", _day(3, 5), _day(3, 9), 2.0), ("MESA", 7, "G", _day(3, 9), None, 2.0)]


def test_margins_cover_the_days_with_price_and_cost(spark):
    rows = [
        {"new_price": "10", "new_price_effective_date": "2026-03-05", "current_cost": "6",
         "current_cost_effective_date": "2026-03-01", "future_cost": "7", "future_cost_effective_date": "2026-03-10"},
        {"new_price": "12", "new_price_effective_date": "2026-03-10", "workflow_state": "EXPORTED",
         "current_cost": "8", "current_cost_effective_date": "2026-03-20", "future_cost": "99",
         "future_cost_effective_date": "2026-03-20"},
    ]
    found = prices.price_margins(_records(spark, rows)).select("valid_from", "valid_to", "price", "cost", "margin")
    assert sorted(map(tuple, found.collect())) == [
        (_day(3, 5), _day(3, 10), 10.0, 6.0, 4.0), (_day(3, 10), _day(3, 20), 12.0, 7.0, 5.0),
        (_day(3, 20), None, 12.0, 8.0, 4.0)]


def test_store_changes_count_once_for_several_sections_and_versions(spark):
    rows = [{"new_price": "1", "new_price_effective_date": "2026-03-05", "price_group_id": group, "price_area": area}
            for group, area in (("G", "7"), ("H", "7"), ("H", "7"), ("G", "8"), ("G", "9"))]
    flags = "dw_current_version_ind boolean, dw_logical_delete_ind boolean"
    stores = spark.createDataFrame(
        [(1, "MESA", True, False)] * 2 + [(1, "OTHER", True, False), (2, "MESA", True, None), (3, None, True, False)],
        f"facility_integration_id long, rog_id string, {flags}")
    sections = spark.createDataFrame(
        [(1, "100", "07", True, False), (1, "200", " 7", True, False), (1, "300", "8", True, False),
         (1, "400", None, True, False), (1, "500", "9", False, False), (2, "100", "7", True, False)],
        f"facility_integration_id long, section_cd string, price_area_cd string, {flags}")
    found = prices.store_price_changes(_records(spark, rows), stores, sections)
    assert list(map(tuple, found.collect())) == [(1, _day(3, 5), 3)]


def test_message_sets_ignore_repeats_and_numbers_out_of_range(spark):
    rows = [{"totalmsgcount": total, "msgseqnbr": number, "file_name": name} for total, number, name in (
        ("3", "1", "a"), ("3", "1", "b"), ("3", "4", "a"), ("3", "0", "a"), ("3", None, "a"), ("2", "1", "a"),
        ("2", "2", "b"), ("0", "1", "a"), (None, "1", "a"), ("1", "5", "a"))]
    staged = audit.cast_to_schema(_records(spark, rows))
    found = audit.incomplete_message_sets(staged).drop("priceAreaId", "priceGroupId", "exportTimeStamp")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1, 1), (3, 1, 2, 5)]

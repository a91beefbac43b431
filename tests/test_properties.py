"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from pricedocs.operators import audit

def test_audit_documents_do_not_depend_on_partitioning(spark, sf_dir):
    records = spark.read.parquet(f"{sf_dir}/price_change_records.parquet")
    one = audit.price_audit_documents(audit.cast_to_schema(records.coalesce(1)))
    many = audit.price_audit_documents(audit.cast_to_schema(records.repartition(7)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_price_area_documents_do_not_depend_on_partitioning(spark, sf_dir):
    from pricedocs.operators import locations, price_area
    from pricedocs.sources.tables import LOCATION_TABLES, read_tables

    tables = read_tables(spark, sf_dir, LOCATION_TABLES)
    one = price_area.price_area_documents(locations.price_area_extract(
        {k: v.coalesce(1) for k, v in tables.items()}))
    many = price_area.price_area_documents(locations.price_area_extract(
        {k: v.repartition(5) for k, v in tables.items()}))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0

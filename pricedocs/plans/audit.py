"""Audit reports over the exported price-change records, each a function of (spark, tables folder).

The records table holds every feed record as text; these reports type it the
way the staging table does and build the audit documents and their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedocs.operators import audit, locations
from pricedocs.plans.price_area import DEFAULT_AS_OF
from pricedocs.schemas import AUDIT_DOCUMENT
from pricedocs.session import new_work_dir
from pricedocs.sinks.collection import BatchedCollection
from pricedocs.sinks.tables import VersionedTable
from pricedocs.sources.tables import LOCATION_TABLES, read_table, read_tables


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_change_records")


def staged(spark: SparkSession, base: str) -> DataFrame:
    return audit.cast_to_schema(records(spark, base))


def cast_to_schema(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base)


def audit_projection(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_projection(staged(spark, base), DEFAULT_AS_OF)


def price_audit_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents appended to an audit collection as one batch, then read back."""
    collection = BatchedCollection(spark, f"{new_work_dir(spark, 'audit-documents')}/collection",
                                   AUDIT_DOCUMENT)
    collection.publish_batch(
        audit.price_audit_documents_from_text(records(spark, base), DEFAULT_AS_OF), 0)
    return collection.read_batch(0)


def audit_documents_one_per_key(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_documents_one_per_key_from_text(records(spark, base), DEFAULT_AS_OF)


def audit_document_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Documents written into a collection keyed by `_id`, then read back."""
    collection = VersionedTable(spark, f"{new_work_dir(spark, 'audit-upsert')}/collection",
                                schema=AUDIT_DOCUMENT)
    documents = audit.audit_documents_one_per_key_from_text(records(spark, base), DEFAULT_AS_OF)
    collection.publish(audit.upsert_by_id(collection.read(), documents))
    return collection.read()


def collect_audit_events(spark: SparkSession, base: str) -> DataFrame:
    return audit.collect_audit_events(staged(spark, base))


def audit_key_fanout(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_key_fanout(staged(spark, base))


def audit_keys_across_files(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_keys_across_files(staged(spark, base))


def audit_price_area_keys(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_price_area_keys(staged(spark, base))


def compact_collection(collection: BatchedCollection) -> str:
    """Merge what several runs published of a key; readers see the old documents until all is written."""
    return collection.rewrite(audit.compacted_documents)


def audit_collection_compact(spark: SparkSession, base: str) -> DataFrame:
    """The published documents, taken over into a collection and compacted there."""
    collection = BatchedCollection(spark, f"{new_work_dir(spark, 'audit-compact')}/collection", AUDIT_DOCUMENT)
    published = read_table(spark, base, "audit_collection")
    collection.rewrite(lambda _: published)
    compact_collection(collection)
    return collection.read()


def audit_event_history(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_event_history(read_table(spark, base, "audit_collection"))


def incomplete_message_sets(spark: SparkSession, base: str) -> DataFrame:
    return audit.incomplete_message_sets(staged(spark, base))


def price_workflow_transitions(spark: SparkSession, base: str) -> DataFrame:
    return audit.price_workflow_transitions(records(spark, base))


def audit_price_area_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    extract = locations.price_area_extract(read_tables(spark, base, LOCATION_TABLES))
    return audit.audit_price_area_reconciliation(staged(spark, base), extract)


def dropped_audit_records(spark: SparkSession, base: str) -> DataFrame:
    return audit.dropped_audit_records(records(spark, base))


def feed_cast_failures(spark: SparkSession, base: str) -> DataFrame:
    return audit.feed_cast_failures(records(spark, base))


def duplicate_feed_records(spark: SparkSession, base: str) -> DataFrame:
    return audit.duplicate_feed_records(records(spark, base))

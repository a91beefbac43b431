"""Price-change audit documents from typed feed records.

An audit key is (priceAreaId, price group, export date). Every record of a key
becomes one document carrying the key's whole, sorted event list, so the event
list is attached with a window over the key: one shuffle on the key and one
scan of the records, instead of aggregating and joining back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedocs.functions.columns import concat_lenient, load_timestamp
from pricedocs.functions.typing import PARSERS, type_feed_records
from pricedocs.schemas import FEED_COLUMNS

KEY = ["priceAreaId", "PRICE_GROUP_ID", "EXPORT_TIME_STAMP"]

# A workflow time to the second; a fraction is cut off.
WORKFLOW_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?$"

# Columns the audit documents read from staging, in staging order.
AUDIT_COLUMNS = [
    "ROG", "PRICE_AREA", "PRICE_GROUP_ID", "NEW_PRICE", "NEW_PRICE_EFFECTIVE_DATE",
    "NEXT_PRICE", "NEXT_PRICE_EFFECTIVE_DATE", "CURRENT_PRICE", "CALCULATED_PRICE",
    "CURRENT_COST", "CURRENT_COST_EFFECTIVE_DATE", "FUTURE_COST", "FUTURE_COST_EFFECTIVE_DATE",
    "MULTI_FACTOR_PRICE", "MULTI_FACTOR_QUANTITY", "WORKFLOW_STATE", "WORKFLOW_TIME_STAMP",
    "EXPORT_TIME_STAMP", "WORKFLOW_TRANSITION_COMMENTS",
]

# Event fields in document order, with the staging column each copies.
EVENT_FIELDS = [
    ("newPrice", "NEW_PRICE"),
    ("newPriceEffectiveDate", "NEW_PRICE_EFFECTIVE_DATE"),
    ("multiFactorPrice", "MULTI_FACTOR_PRICE"),
    ("multiFactorQuantity", "MULTI_FACTOR_QUANTITY"),
    ("workflowTs", "WORKFLOW_TIME_STAMP"),
    ("workflowState", "WORKFLOW_STATE"),
    ("workflowTransitionComments", "WORKFLOW_TRANSITION_COMMENTS"),
]

# Scalar document fields after `_id`, with their staging columns.
SCALAR_FIELDS = [
    ("currentPrice", "CURRENT_PRICE"),
    ("calculatedPrice", "CALCULATED_PRICE"),
    ("currentCost", "CURRENT_COST"),
    ("currentCostEffectiveDate", "CURRENT_COST_EFFECTIVE_DATE"),
    ("futureCost", "FUTURE_COST"),
    ("futureCostEffectiveDate", "FUTURE_COST_EFFECTIVE_DATE"),
    ("multiFactorPrice", "MULTI_FACTOR_PRICE"),
    ("multiFactorQuantity", "MULTI_FACTOR_QUANTITY"),
]


# -- typing -------------------------------------------------------------------

def cast_to_schema(records: DataFrame) -> DataFrame:
    """Typed staging rows from text records (lower-case field names)."""
    return type_feed_records(records)


def feed_cast_failures(records: DataFrame) -> DataFrame:
    """(record, column, text) for every non-NULL text its type rejects."""
    checks = [
        F.struct(F.lit(name).alias("column_name"), F.col(name.lower()).alias("raw_text"),
                 PARSERS[kind](F.col(name.lower())).isNull().alias("failed"))
        for name, kind in FEED_COLUMNS if kind != "string"
    ]
    return (records
            .select("file_name", "record_no", F.explode(
                F.filter(F.array(*checks), lambda c: c["raw_text"].isNotNull() & c["failed"])
            ).alias("f"))
            .select("file_name", "record_no", "f.column_name", "f.raw_text"))


def dropped_audit_records(records: DataFrame) -> DataFrame:
    """Records without a price group or a valid export date, which give no document."""
    group = F.col("price_group_id")
    export = PARSERS["date"](F.col("export_time_stamp"))
    return (records
            .where(group.isNull() | export.isNull())
            .select("file_name", "record_no",
                    F.when(group.isNull(), F.lit("price_group")).otherwise(F.lit("export_date"))
                    .alias("reason"),
                    F.col("export_time_stamp").alias("raw_export_time_stamp")))


def duplicate_feed_records(records: DataFrame) -> DataFrame:
    """Groups of records with identical field texts (NULLs equal).

    Records are told apart by a SHA-256 digest of their fields, so the shuffles carry 32 bytes
    for the 24 texts. Two aggregation levels keep every aggregate constant-size and let map-side
    partial aggregation fold repeats before each shuffle: first per (digest, file), then per digest.
    """
    # Each text after its length, so that no two records give the same bytes.
    fields = [F.coalesce(F.concat(F.length(name.lower()).cast("string"), F.lit(":"), F.col(name.lower())), F.lit("-"))
              for name, _ in FEED_COLUMNS]
    digest = F.unhex(F.sha2(F.concat(*fields), 256))
    per_file = (records.select(digest.alias("digest"), "file_name", "record_no").groupBy("digest", "file_name")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("record_no").alias("first_record_no")))
    return (per_file.groupBy("digest")
            .agg(F.sum("copies").alias("copies"),
                 F.count(F.lit(1)).alias("files"),
                 F.min(F.struct("file_name", "first_record_no")).alias("first"))
            .where(F.col("copies") > 1)
            .select(F.col("first.file_name").alias("first_file_name"),
                    F.col("first.first_record_no").alias("first_record_no"),
                    "copies", "files"))


# -- projection and keys ------------------------------------------------------

def audit_price_area_id(rog: Column | None = None, area: Column | None = None) -> Column:
    """ROG and integer price area joined by '-', NULL parts skipped; never NULL."""
    return concat_lenient(F.col("ROG") if rog is None else rog,
                          F.col("PRICE_AREA") if area is None else area)


def audit_projection(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The 19 staged columns the documents use, plus priceAreaId and the load time."""
    return staged.select(
        "file_name", "record_no", *AUDIT_COLUMNS,
        audit_price_area_id().alias("priceAreaId"),
        load_timestamp(as_of).alias("createdTimestamp"),
    )


def audit_price_area_keys(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("ROG", "PRICE_AREA")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("ROG", "PRICE_AREA", audit_price_area_id().alias("priceAreaId"), "records"))


def keyed_records(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Projected records that have a complete key (price group and export date)."""
    return (audit_projection(staged, as_of)
            .where(F.col("PRICE_GROUP_ID").isNotNull() & F.col("EXPORT_TIME_STAMP").isNotNull()))


# -- events -------------------------------------------------------------------

def _struct_of(fields: list[tuple[str, str]]) -> Column:
    """A struct of (name, source column) pairs."""
    return F.expr(f"struct({', '.join(f'{src} AS {name}' for name, src in fields)})")


def _event_sort_struct() -> Column:
    """Event fields with the workflow date first, so struct order is event order."""
    ordered = [("workflowTs", "WORKFLOW_TIME_STAMP")] + [f for f in EVENT_FIELDS
                                                         if f[0] != "workflowTs"]
    return _struct_of(ordered)


def _events_from_sorted(sorted_events: Column) -> Column:
    return F.transform(sorted_events,
                       lambda e: F.struct(*[e[name].alias(name) for name, _ in EVENT_FIELDS]))


def sorted_event_list(collected: Column) -> Column:
    """Events sorted by workflow date, then the other fields in order, NULLs first."""
    return _events_from_sorted(F.sort_array(collected))


def audit_id() -> Column:
    return F.struct(F.col("priceAreaId").alias("priceAreaId"),
                    F.col("PRICE_GROUP_ID").alias("priceGroupId"),
                    F.col("EXPORT_TIME_STAMP").alias("exportTimeStamp"))


def price_audit_documents(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One document per keyed record, nesting every event of its key."""
    return _one_per_record(keyed_records(staged, as_of))


def keyed_from_text(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed records with a complete key, hash-partitioned on the key, from text records.

    Only the three key fields are typed before the shuffle on the key; every
    other field is typed after it, in the key's partitions. The typing work is
    then spread over the shuffle partitions whatever the input file layout,
    and a window or aggregate on the key reuses the shuffle's partitioning.
    Suited to operators that keep every row of a key (event lists); counts are
    better served by map-side partial aggregation over typed rows.
    """
    area = PARSERS["int"](F.col("price_area"))
    keyed = (records
             .withColumn("priceAreaId", audit_price_area_id(F.col("rog"), area))
             .withColumn("PRICE_GROUP_ID", F.col("price_group_id"))
             .withColumn("EXPORT_TIME_STAMP", PARSERS["date"](F.col("export_time_stamp")))
             .where(F.col("PRICE_GROUP_ID").isNotNull() & F.col("EXPORT_TIME_STAMP").isNotNull())
             .repartition(*KEY))
    others = [(name, kind) for name, kind in FEED_COLUMNS
              if name not in ("PRICE_GROUP_ID", "EXPORT_TIME_STAMP")]
    keep = [*KEY, "file_name", "record_no"]
    typed = type_feed_records(
        keyed.select(*keep, *[F.col(name.lower()) for name, _ in others]),
        keep=keep, columns=others)
    return typed.withColumn("createdTimestamp", load_timestamp(as_of))


def price_audit_documents_from_text(records: DataFrame,
                                    as_of: dt.datetime | None = None) -> DataFrame:
    """The same documents as ``price_audit_documents``, straight from text records."""
    return _one_per_record(keyed_from_text(records, as_of))


def _one_per_record(rows: DataFrame) -> DataFrame:
    """Sort each key's events once, then repeat the list for every record of the key."""
    own = _struct_of(SCALAR_FIELDS)
    keys = rows.groupBy(*KEY).agg(
        sorted_event_list(F.collect_list(_event_sort_struct())).alias("auditEvents"),
        F.collect_list(own).alias("records"), F.first("createdTimestamp").alias("createdTimestamp"))
    documents = keys.select(*KEY, "auditEvents", "createdTimestamp", F.explode("records").alias("record"))
    return documents.select(audit_id().alias("_id"), "record.*", "auditEvents", "createdTimestamp")


def collect_audit_events(staged: DataFrame) -> DataFrame:
    """The event list of each audit key."""
    return (keyed_records(staged)
            .groupBy(*KEY)
            .agg(sorted_event_list(F.collect_list(_event_sort_struct())).alias("auditEvents"))
            .select(F.col("priceAreaId"), F.col("PRICE_GROUP_ID").alias("priceGroupId"),
                    F.col("EXPORT_TIME_STAMP").alias("exportTimeStamp"), "auditEvents"))


def audit_documents_one_per_key(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One document per key; scalar fields from its latest message.

    The latest record is the greatest (MSGSEQNBR, file_name, record_no), NULL
    sequence numbers lowest.
    """
    return _one_per_key(_keyed_with_sequence(staged, as_of))


def audit_documents_one_per_key_from_text(records: DataFrame,
                                          as_of: dt.datetime | None = None) -> DataFrame:
    """The same documents as ``audit_documents_one_per_key``, straight from text records."""
    return _one_per_key(keyed_from_text(records, as_of))


def _one_per_key(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(src).alias(name) for name, src in SCALAR_FIELDS]),
                      F.struct("MSGSEQNBR", "file_name", "record_no"))
    grouped = rows.groupBy(*KEY).agg(
        latest.alias("latest"),
        sorted_event_list(F.collect_list(_event_sort_struct())).alias("auditEvents"),
        F.first("createdTimestamp").alias("createdTimestamp"),
    )
    return grouped.select(
        audit_id().alias("_id"),
        *[F.col(f"latest.{name}").alias(name) for name, _ in SCALAR_FIELDS],
        "auditEvents", "createdTimestamp")


def _keyed_with_sequence(staged: DataFrame, as_of, *more: str) -> DataFrame:
    return (staged.select(
        "file_name", "record_no", "MSGSEQNBR", *more, *AUDIT_COLUMNS,
        audit_price_area_id().alias("priceAreaId"),
        load_timestamp(as_of).alias("createdTimestamp"))
        .where(F.col("PRICE_GROUP_ID").isNotNull() & F.col("EXPORT_TIME_STAMP").isNotNull()))


def audit_key_fanout(staged: DataFrame) -> DataFrame:
    """Records per key and the events their per-record documents carry in total."""
    return (keyed_records(staged)
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("priceAreaId"), F.col("PRICE_GROUP_ID").alias("priceGroupId"),
                    F.col("EXPORT_TIME_STAMP").alias("exportTimeStamp"), "records",
                    (F.col("records") * F.col("records")).alias("nested_events")))


def audit_keys_across_files(staged: DataFrame) -> DataFrame:
    """Audit keys whose records come from more than one feed file.

    Batches are built per run (or per stream micro-batch), so such a key is
    published again with a partial event list by each batch holding one of its
    files. Counted in two levels, per (key, file) then per key, so each shuffle
    carries pre-aggregated rows.
    """
    per_file = (keyed_records(staged).groupBy(*KEY, "file_name")
                .agg(F.count(F.lit(1)).alias("records")))
    return (per_file.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"))
            .where(F.col("files") > 1)
            .select(F.col("priceAreaId"), F.col("PRICE_GROUP_ID").alias("priceGroupId"),
                    F.col("EXPORT_TIME_STAMP").alias("exportTimeStamp"), "files", "records"))


def incomplete_message_sets(staged: DataFrame) -> DataFrame:
    """Message sets (records of a key with one total) of which not every number arrived.

    Counted per message number first, so repeated messages fold before each shuffle.
    """
    total, number = F.col("TOTALMSGCOUNT"), F.col("MSGSEQNBR")
    per_message = (_keyed_with_sequence(staged, None, "TOTALMSGCOUNT").where(total >= 1)
                   .groupBy(*KEY, "TOTALMSGCOUNT", "MSGSEQNBR").agg(F.count(F.lit(1)).alias("records")))
    return (per_message.groupBy(*KEY, "TOTALMSGCOUNT")
            .agg(F.count(F.when(number.between(1, total), 1)).alias("received"), F.sum("records").alias("records"))
            .where(F.col("received") < total)
            .select("priceAreaId", F.col("PRICE_GROUP_ID").alias("priceGroupId"),
                    F.col("EXPORT_TIME_STAMP").alias("exportTimeStamp"), "TOTALMSGCOUNT", "received",
                    (total - F.col("received")).alias("missing"), "records"))


def price_workflow_transitions(records: DataFrame) -> DataFrame:
    """How often a workflow state follows another within an audit key, and after how many seconds.

    Takes text records: the staged date has lost the time of day.
    """
    state = F.upper(F.regexp_replace(F.col("workflow_state"), r"^\s+|\s+$", ""))
    time = F.regexp_extract("workflow_time_stamp", WORKFLOW_TIME_PATTERN, 1)
    moment = F.try_to_timestamp(F.translate(time, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    states = (records.select(
        audit_price_area_id(F.col("rog"), PARSERS["int"](F.col("price_area"))).alias("priceAreaId"),
        F.col("price_group_id").alias("PRICE_GROUP_ID"),
        PARSERS["date"](F.col("export_time_stamp")).alias("EXPORT_TIME_STAMP"),
        PARSERS["int"](F.col("msgseqnbr")).alias("MSGSEQNBR"), state.alias("state"), moment.alias("moment"))
        .dropna(subset=["PRICE_GROUP_ID", "EXPORT_TIME_STAMP", "state", "moment"]).distinct())
    in_order = Window.partitionBy(*KEY).orderBy("moment", "MSGSEQNBR", "state")
    steps = states.select(
        F.lag("state").over(in_order).alias("from_state"), F.col("state").alias("to_state"),
        (F.unix_timestamp("moment") - F.unix_timestamp(F.lag("moment").over(in_order))).alias("seconds"))
    # Equal durations are counted first, which keeps the exact median's state small.
    return (steps.where(F.col("from_state").isNotNull())
            .groupBy("from_state", "to_state", "seconds").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("from_state", "to_state")
            .agg(F.sum("times").alias("transitions"), F.percentile("seconds", 0.5, F.col("times")).alias("median_seconds"),
                 F.max("seconds").alias("max_seconds")))


def audit_price_area_reconciliation(staged: DataFrame, price_area_extract: DataFrame) -> DataFrame:
    """Audit price-area ids with their document counts and whether a price-area document has the id.

    The documents' ids are those of the extract they are made from, so none need be built.
    """
    audit_ids = (keyed_records(staged).groupBy("priceAreaId")
                 .agg(F.count(F.lit(1)).alias("audit_documents")))
    area_ids = (price_area_extract.select("priceAreaId")
                .where(F.col("priceAreaId").isNotNull())
                .distinct()
                .withColumn("has_price_area_document", F.lit(True)))
    return (audit_ids.join(area_ids, "priceAreaId", "left")
            .select("priceAreaId", "audit_documents",
                    F.coalesce("has_price_area_document", F.lit(False))
                    .alias("has_price_area_document")))


# -- published collection -------------------------------------------------------

def _distinct_events(collected: Column) -> tuple[Column, Column]:
    """Two steps from a set of event lists to their distinct events in document order.

    Equal events are neighbours once sorted, so the second step drops those that repeat the
    one before. Use them in two projections, or the list is sorted again for every event.
    """
    fields = ["workflowTs"] + [name for name, _ in EVENT_FIELDS if name != "workflowTs"]
    in_order = F.sort_array(F.transform(F.flatten(collected), lambda e: F.struct(*[e[f].alias(f) for f in fields])))
    events = F.col("events")
    return in_order, F.filter(events, lambda e, i: (i == 0) | ~e.eqNullSafe(F.get(events, i - 1)))


def compacted_documents(documents: DataFrame) -> DataFrame:
    """One document per `_id` from a collection to which several runs published parts of it.

    The price and cost fields are those of the key's latest document. A run's documents of
    one key all carry the same list, so lists are collected as sets, which partial
    aggregation folds before the shuffle.
    """
    scalars = [name for name, _ in SCALAR_FIELDS]
    in_order, distinct = _distinct_events(F.col("lists"))
    return (documents.groupBy("_id")
            .agg(F.max(F.struct("batch_id", "createdTimestamp", *scalars)).alias("latest"),
                 F.collect_set("auditEvents").alias("lists"))
            .select("_id", "latest", in_order.alias("events"))
            .select("_id", "latest", distinct.alias("events"))
            .select("latest.batch_id", "_id", *[f"latest.{name}" for name in scalars],
                    _events_from_sorted(F.col("events")).alias("auditEvents"), "latest.createdTimestamp"))


def audit_event_history(documents: DataFrame) -> DataFrame:
    """Per audit key, the runs that published it and the events each of them added.

    Every distinct event of a run is one row after the first shuffle, so neither a key with
    many runs nor one with many events gathers in an array before they are counted.
    """
    in_order, distinct = _distinct_events(F.col("lists"))
    per_run = (documents.groupBy("_id", "batch_id")
               .agg(F.count(F.lit(1)).alias("documents"), F.collect_set("auditEvents").alias("lists"))
               .select("_id", "batch_id", "documents", in_order.alias("events"))
               .select("_id", "batch_id", "documents", F.explode_outer(distinct).alias("event")))
    first = F.min("batch_id").over(Window.partitionBy("_id", "event"))
    is_new = F.col("event").isNotNull() & (F.col("batch_id") == first)
    runs = (per_run.select("_id", "batch_id", "documents", "event", is_new.alias("is_new"))
            .groupBy("_id", "batch_id")
            .agg(F.first("documents").alias("documents"), F.count("event").alias("events"),
                 F.count(F.when(F.col("is_new"), 1)).alias("new_events")))
    return (runs.groupBy("_id")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("new_events").alias("total_events"),
                 F.sort_array(F.collect_list(F.struct("batch_id", "documents", "events", "new_events"))).alias("runs"))
            .select("_id.*", "batches", "total_events", "runs"))


def upsert_by_id(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Collection after writing ``documents`` into ``existing`` keyed by `_id`.

    A written document replaces any existing one with its `_id`; among written
    documents sharing an `_id` one is kept.
    """
    written = documents.dropDuplicates(["_id"])
    kept = existing.join(written.select("_id"), "_id", "left_anti")
    return kept.unionByName(written)

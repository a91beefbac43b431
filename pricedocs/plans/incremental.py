"""Cursor-driven batch load of the price-change feed into audit documents.

Order of steps, chosen so that a failure at any point can simply be retried:

1. read the feed's cursor (fail if it has none) and list the inbound folder;
2. start a new, empty staging version, then append the typed records of the
   files stamped above the cursor;
3. if staging is empty, copy the new files to the archive and stop;
4. publish the audit documents as one batch tagged with the old cursor (a
   retry rewrites the same tag and so replaces the failed attempt's batch);
5. copy the consumed files to the archive (idempotent and non-destructive, so
   it is done before the cursor moves: a run interrupted here re-selects the
   same files and finishes the copies);
6. publish the cursor table with the feed advanced to the largest new stamp,
   and compute the archive's retention plan.

The run returns the published documents plus the file plans: consumed files
that may now be removed from the inbound folder, and archived files beyond the
retention count. Removing files is left to the owner of the share.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.operators import audit, feeds
from pricedocs.schemas import AUDIT_DOCUMENT, CURSOR, STAGING
from pricedocs.sinks.collection import BatchedCollection
from pricedocs.sinks.files import EARLIER_COPY_PATTERN, copy_files
from pricedocs.sinks.tables import VersionedTable
from pricedocs.sources.feed_files import read_feed_files
from pricedocs.sources.share import list_folder


@dataclass
class LoadLayout:
    """Where one feed's load keeps its state and output."""
    inbound_dir: str
    state_root: str
    collection_root: str
    archive_dir: str | None = None
    collection_format: str = "parquet"

    @property
    def archive(self) -> str:
        return self.archive_dir or f"{self.inbound_dir.rstrip('/')}/{feeds.ARCHIVE}"


@dataclass
class LoadResult:
    documents: DataFrame
    cursor_before: int
    cursor_after: int
    staged_rows: int
    archive_plan: DataFrame
    retention_plan: DataFrame


def cursor_table(spark: SparkSession, layout: LoadLayout) -> VersionedTable:
    return VersionedTable(spark, f"{layout.state_root}/cursors", schema=CURSOR)


def staging_table(spark: SparkSession, layout: LoadLayout) -> VersionedTable:
    return VersionedTable(spark, f"{layout.state_root}/staging", schema=STAGING)


def collection(spark: SparkSession, layout: LoadLayout) -> BatchedCollection:
    return BatchedCollection(spark, layout.collection_root, AUDIT_DOCUMENT, layout.collection_format)


def share_listing(spark: SparkSession, layout: LoadLayout) -> DataFrame:
    return (list_folder(spark, layout.inbound_dir, feeds.INBOUND)
            .unionByName(list_folder(spark, layout.archive, feeds.ARCHIVE))
            .withColumn("file_header", F.lit(None).cast("string")))


def run_incremental_audit_load(spark: SparkSession, layout: LoadLayout,
                               as_of: dt.datetime | None = None, feed: str = feeds.FEED,
                               retention: int = feeds.RETAINED_ARCHIVE_FILES) -> LoadResult:
    """Run one load of ``feed`` (steps in the module docstring); safe to retry after a failure.

    A run that stages no record copies its new files to the archive and ends
    without publishing, moving the cursor or pruning.
    """
    cursors = cursor_table(spark, layout)
    row = feeds.cursor_lookup(cursors.read(), feed).first()
    cursor = row["uploaded_time"]

    listing = list_folder(spark, layout.inbound_dir, feeds.INBOUND) \
        .withColumn("file_header", F.lit(None).cast("string"))
    new_files = feeds.new_feed_files(listing, cursors.read(), feed)
    new_rows = new_files.select("path", "name", "stamp").collect()
    next_stamp = max((r["stamp"] for r in new_rows), default=None)

    staging = staging_table(spark, layout)
    staging.reset()
    if new_rows:
        staging.append(audit.cast_to_schema(read_feed_files(spark, [r["path"] for r in new_rows])))
    staged = staging.read()
    staged_rows = staged.count()

    plan = feeds.archive_plan(new_files, layout.archive)
    if staged_rows == 0:
        copy_files(plan)
        nothing = spark.createDataFrame([], AUDIT_DOCUMENT)
        no_pruning = feeds.archive_retention(listing.limit(0), retention)
        return LoadResult(nothing, cursor, cursor, 0, plan, no_pruning)

    docs = collection(spark, layout)
    docs.publish_batch(audit.price_audit_documents(staged, as_of), cursor)
    copy_files(plan)
    cursors.publish(feeds.advance_cursor(cursors.read(), next_stamp, staged_rows, feed))
    archived = (list_folder(spark, layout.archive, feeds.ARCHIVE)
                .where(~F.col("name").rlike(EARLIER_COPY_PATTERN)))
    retention_plan = feeds.archive_retention(archived, retention, moved=[r["name"] for r in new_rows])
    return LoadResult(docs.read_batch(cursor), cursor, next_stamp, staged_rows, plan, retention_plan)

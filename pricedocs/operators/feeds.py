"""Feed files on the share: stamps, cursor, new and late files, archive plans.

A listing has one row per folder entry (path, dir_name, name, is_directory,
modified, size_bytes and, where known, file_header). A feed file is a file in
the inbound folder whose name carries a 14-digit stamp at characters 15-28.
Listings are small, but every step stays a DataFrame; the cursor is a one-row
aggregate joined in by broadcast (a global aggregate has exactly one row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedocs.schemas import FEED_COLUMN_NAMES

FEED = "pchg_audit"
INBOUND = "inbound"
ARCHIVE = "archive"
RETAINED_ARCHIVE_FILES = 30
STAMP_START, STAMP_LENGTH = 15, 14


def name_stamp(name: Column) -> Column:
    """Characters 15-28 of a file name as a number when all 14 are ASCII digits."""
    digits = F.substring(name, STAMP_START, STAMP_LENGTH)
    return F.when(digits.rlike(r"^[0-9]{14}$"), digits.cast("long"))


def file_manifest(listing: DataFrame) -> DataFrame:
    """Files of the inbound folder (not recursive) with their name stamps."""
    return (listing.where((F.col("dir_name") == INBOUND) & ~F.col("is_directory"))
            .select("path", "name", "modified", name_stamp(F.col("name")).alias("stamp")))


def feed_files(listing: DataFrame) -> DataFrame:
    """Inbound files whose names carry a stamp, with all listing columns."""
    return (listing.where((F.col("dir_name") == INBOUND) & ~F.col("is_directory"))
            .withColumn("stamp", name_stamp(F.col("name")))
            .where(F.col("stamp").isNotNull()))


def cursor_lookup(cursors: DataFrame, feed: str = FEED) -> DataFrame:
    """One row (feed, last loaded stamp); evaluating it fails when the feed has no cursor."""
    latest = F.max("uploaded_time")
    checked = F.when(latest.isNull(), F.raise_error(F.lit(f"no cursor for feed {feed}"))) \
        .otherwise(latest)
    return (cursors.where(F.col("file_name") == feed)
            .agg(checked.cast("long").alias("uploaded_time"))
            .select(F.lit(feed).alias("file_name"), "uploaded_time"))


def _with_cursor(files: DataFrame, cursors: DataFrame, feed: str) -> DataFrame:
    cursor = cursor_lookup(cursors, feed).select(F.col("uploaded_time").alias("_cursor"))
    return files.join(F.broadcast(cursor), how="inner")


def new_feed_files(listing: DataFrame, cursors: DataFrame, feed: str = FEED) -> DataFrame:
    """Feed files stamped strictly above the cursor: what the next batch run loads."""
    return (_with_cursor(feed_files(listing), cursors, feed)
            .where(F.col("stamp") > F.col("_cursor")).drop("_cursor"))


def late_feed_files(listing: DataFrame, cursors: DataFrame, records: DataFrame,
                    feed: str = FEED) -> DataFrame:
    """Feed files stamped at or below the cursor, with their record counts."""
    late = (_with_cursor(feed_files(listing), cursors, feed)
            .where(F.col("stamp") <= F.col("_cursor")))
    return (late.join(records_per_file(records), F.col("name") == F.col("file_name"), "left")
            .select("path", "name", "stamp", "modified",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def records_per_file(records: DataFrame) -> DataFrame:
    """Record count per file name (map-side partial aggregation: one row per file)."""
    return records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def next_cursor(new_files: DataFrame) -> DataFrame:
    """The largest new stamp (not the last listed); NULL when there are none."""
    return new_files.agg(F.max("stamp").alias("next_stamp"))


def staged_row_count(new_files: DataFrame, records: DataFrame) -> DataFrame:
    counts = records_per_file(records)
    return (new_files.join(counts, F.col("name") == F.col("file_name"), "inner")
            .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("staged_rows")))


def advance_cursor(cursors: DataFrame, next_stamp: int | None, loaded_rows: int,
                   feed: str = FEED) -> DataFrame:
    """Cursor table after a run: the feed moves to ``next_stamp`` if rows were loaded."""
    if loaded_rows <= 0 or next_stamp is None:
        return cursors.select("file_name", "uploaded_time")
    others = cursors.where(F.col("file_name").isNull() | (F.col("file_name") != feed))
    advanced = (cursors.sparkSession.range(1)
                .select(F.lit(feed).alias("file_name"),
                        F.lit(next_stamp).cast("long").alias("uploaded_time")))
    return others.select("file_name", "uploaded_time").unionByName(advanced)


def archive_path(path: Column, name: Column, archive_dir: str | None = None) -> Column:
    """Destination of a consumed file: ``archive_dir``/name, by default the
    ``archive`` subfolder of the folder holding the file."""
    if archive_dir is None:
        folder = F.regexp_replace(path, r"/[^/]*$", "")
        return F.concat(folder, F.lit(f"/{ARCHIVE}/"), name)
    return F.concat(F.lit(archive_dir.rstrip("/") + "/"), name)


def archive_plan(new_files: DataFrame, archive_dir: str | None = None) -> DataFrame:
    """(src, dst) for every consumed file, header-only and zero-byte ones included."""
    return new_files.select(F.col("path").alias("src"),
                            archive_path(F.col("path"), F.col("name"), archive_dir).alias("dst"))


def archive_retention(listing: DataFrame, keep: int = RETAINED_ARCHIVE_FILES,
                      moved: Sequence[str] = ()) -> DataFrame:
    """Archived files flagged ``keep`` for the ``keep`` newest by (modified, name).

    The names in ``moved`` came in with the present run: they are newer than all others,
    and among them the greater name is.

    The cut-off is the ``keep``-th largest place in that order: a top-k over the
    archive (each partition contributes at most ``keep`` rows), then a
    one-row broadcast comparison. No window over a single partition.
    """
    archived = listing.where((F.col("dir_name") == ARCHIVE) & ~F.col("is_directory"))
    is_moved = F.col("name").isin(*moved)
    order = F.struct(is_moved.alias("moved"), F.when(~is_moved, F.col("modified")).alias("modified"), "name")
    cutoff = (archived.select(order.alias("o")).orderBy(F.col("o").desc()).limit(keep)
              .agg(F.min("o").alias("_cutoff")))
    return (archived.join(F.broadcast(cutoff), how="inner")
            .select("path", "name", "modified", (order >= F.col("_cutoff")).alias("keep")))


def feed_file_stamps(listing: DataFrame) -> DataFrame:
    """Feed files per stamp day: count, empty ones, first and last stamp."""
    files = feed_files(listing)
    digits = F.lpad(F.col("stamp").cast("string"), 14, "0")
    day = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2),
                      F.substring(digits, 7, 2)).try_cast("date")
    empty = (F.col("size_bytes") == 0) | F.col("file_header").isNull()
    return (files.groupBy(day.alias("stamp_day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(empty, 1)).alias("empty_files"),
                 F.min("stamp").alias("first_stamp"), F.max("stamp").alias("last_stamp")))


def feed_header_layouts(listing: DataFrame) -> DataFrame:
    """Distinct header layouts with missing, reordered and extra columns."""
    expected = F.array(*[F.lit(c) for c in FEED_COLUMN_NAMES])
    layouts = (feed_files(listing).where(F.col("file_header").isNotNull())
               .groupBy("file_header").agg(F.count(F.lit(1)).alias("files")))
    header = F.split(F.col("file_header"), r"\|")
    positions = F.transform(F.filter(expected, lambda c: F.array_contains(header, c)),
                            lambda c: F.array_position(header, c))
    return layouts.select(
        "file_header", "files",
        F.filter(expected, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        (positions != F.array_sort(positions)).alias("reordered"),
        F.filter(header, lambda c: ~F.array_contains(expected, c)).alias("extra_columns"))


def empty_feed_files(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Feed files with no records: header-only or zero-byte uploads."""
    names = records.select(F.col("file_name").alias("name")).distinct()
    return (feed_files(listing).join(names, "name", "left_anti")
            .select("path", "name", "size_bytes",
                    F.col("file_header").isNotNull().alias("header_only")))

"""Feed-file reports over a share listing table, each a function of (spark, tables folder).

``share_files`` is a listing of the share (inbound folder and its archive
subfolder) as the jobs see it; ``feed_cursors`` holds the last loaded stamp per
feed and ``price_change_records`` the records of the feed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedocs.operators import feeds
from pricedocs.schemas import CURSOR
from pricedocs.session import new_work_dir
from pricedocs.sinks.tables import VersionedTable
from pricedocs.sources.tables import read_table


def _listing(spark, base):
    return read_table(spark, base, "share_files")


def _cursors(spark, base):
    return read_table(spark, base, "feed_cursors")


def _records(spark, base):
    return read_table(spark, base, "price_change_records")


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return feeds.file_manifest(_listing(spark, base))


def cursor_lookup(spark: SparkSession, base: str) -> DataFrame:
    return feeds.cursor_lookup(_cursors(spark, base))


def new_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return (feeds.new_feed_files(_listing(spark, base), _cursors(spark, base))
            .select("path", "name", "stamp", "modified"))


def next_cursor(spark: SparkSession, base: str) -> DataFrame:
    return feeds.next_cursor(feeds.new_feed_files(_listing(spark, base), _cursors(spark, base)))


def late_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return feeds.late_feed_files(_listing(spark, base), _cursors(spark, base), _records(spark, base))


def staged_row_count(spark: SparkSession, base: str) -> DataFrame:
    new_files = feeds.new_feed_files(_listing(spark, base), _cursors(spark, base))
    return feeds.staged_row_count(new_files, _records(spark, base))


def cursor_advance(spark: SparkSession, base: str) -> DataFrame:
    """The cursor table that a successful run over the listed new files leaves, written and read back."""
    cursors = _cursors(spark, base)
    new_files = feeds.new_feed_files(_listing(spark, base), cursors)
    summary = (feeds.staged_row_count(new_files, _records(spark, base))
               .crossJoin(feeds.next_cursor(new_files)).first())
    table = VersionedTable(spark, f"{new_work_dir(spark, 'cursor-advance')}/cursors", schema=CURSOR)
    table.publish(cursors.select(*CURSOR.names))
    table.publish(feeds.advance_cursor(table.read(), summary["next_stamp"], summary["staged_rows"]))
    return table.read()


def archive_consumed(spark: SparkSession, base: str) -> DataFrame:
    """Move plan (src, dst) of the files the next run consumes."""
    return feeds.archive_plan(feeds.new_feed_files(_listing(spark, base), _cursors(spark, base)))


def archive_retention(spark: SparkSession, base: str) -> DataFrame:
    return feeds.archive_retention(_listing(spark, base))


def feed_file_stamps(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_file_stamps(_listing(spark, base))


def feed_header_layouts(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_header_layouts(_listing(spark, base))


def empty_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return feeds.empty_feed_files(_listing(spark, base), _records(spark, base))

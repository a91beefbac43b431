"""Removal of site boilerplate: lines that a notable share of one host's pages carry.

A line counts once per page. Its frequency is the number of the host's pages that hold it
over all of the host's pages; above ``most_share`` the line goes from every page of that
host, provided at least ``least_pages`` pages hold it. Blank lines always stay.

A page made of such lines alone keeps its text: it is a copy of other pages, which is for
near-duplicate removal to judge. Pages without a host form a host of their own. A null text
stays null, an empty one empty, and repeated rows count as pages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.session import work_root

# Below one page in a hundred, or three pages, a line is mostly text of a few copied pages.
MOST_SHARE = 0.01
LEAST_PAGES = 3
# Up to this many hosts, their boilerplate is sent to every executor instead of shuffled to.
SMALL_HOST_COUNT = 2_000


def _host(source: Column) -> Column:
    """Null and empty hosts as two different texts, so that they join."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("none"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(documents: DataFrame, most_share: float = MOST_SHARE,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host, the hashes of its boilerplate lines.

    No list exceeds the average number of lines of the host's pages over ``most_share``.
    """
    pages = documents.select(_host(F.col("source")).alias("host"), "text")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    held = (pages.select("host", F.explode(F.array_distinct(
                F.transform(_lines(F.col("text")), lambda line: F.xxhash64(F.trim(line))))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("holders"))
            .filter((F.col("holders") >= least_pages) & (F.col("line") != F.xxhash64(F.lit("")))))
    return (held.join(totals, "host").filter(F.col("holders") > most_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def without_boilerplate(spark: SparkSession, documents: DataFrame, most_share: float = MOST_SHARE,
                        least_pages: int = LEAST_PAGES) -> DataFrame:
    """The rows of ``documents``, other columns unchanged, with boilerplate cut from ``text``."""
    work_root(spark)
    found = boilerplate_lines(documents, most_share, least_pages).checkpoint()
    if found.count() <= SMALL_HOST_COUNT:
        found = F.broadcast(found)
    # The list travels as one struct column, so that no column of the rows can clash with it.
    found = found.select(F.struct("host", "lines").alias("site_boilerplate"))
    page = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("page"))
    text = F.col("page.text")
    lines = F.col("site_boilerplate.lines")
    rest = F.filter(_lines(text), lambda line: ~F.array_contains(lines, F.xxhash64(F.trim(line))))
    cut = F.when(lines.isNull(), text).otherwise(_kept_text(text, rest))
    return (page.join(found, _host(F.col("page.source")) == F.col("site_boilerplate.host"), "left")
            .select(*[cut.alias(c) if c == "text" else F.col(f"page.`{c}`").alias(c)
                      for c in documents.columns]))


def _kept_text(text: Column, rest: Column) -> Column:
    joined = F.array_join(rest, "\n")
    return F.when(F.trim(F.translate(joined, "\n", " ")) == "", text).otherwise(joined)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, its source as the host, without the source's boilerplate lines."""
    return without_boilerplate(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def with_lines_deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` without their sources' boilerplate lines."""
    return without_boilerplate(spark, docs)

"""Nested price-area documents built from the flat extract, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Document fields after `_id`, paired with the extract column each copies.
DOCUMENT_FIELDS = [
    ("aciBannerName", "BANNER_NM"),
    ("priceAreaName", "priceAreaName"),
    ("facilityName", "FACILITY_NM"),
    ("priceArea", "PRICE_AREA_CD"),
    ("division", "DIVISION_ID"),
    ("addressLine1", "ADDRESS_LINE1_TXT"),
    ("addressLine2", "ADDRESS_LINE2_TXT"),
    ("city", "CITY_NM"),
    ("state", "STATE_NM"),
    ("country", "COUNTRY_NM"),
    ("geoLongitude", "LONGITUDE_DGR"),
    ("geoLatitude", "LATITUDE_DGR"),
    ("postalCode", "POSTAL_ZONE_CD"),
    ("createdTimestamp", "CREATEDTIMESTAMP"),
    ("createdBy", "CREATEDBY"),
    ("updatedTimestamp", "UPDATEDTIMESTAMP"),
    ("updatedBy", "UPDATEDBY"),
]

DOCUMENT_KEY = ["_id"] + [name for name, _ in DOCUMENT_FIELDS]


def price_area_id(rog: str = "ROG_ID", facility: str = "aciFacilityId",
                  area: str = "priceAreaId"):
    return F.struct(F.col(rog).alias("rog"), F.col(facility).alias("aciFacilityId"),
                    F.col(area).alias("priceAreaId"))


def price_area_documents(extract: DataFrame) -> DataFrame:
    """One document per distinct `_id` and attribute combination of the flat extract."""
    return documents_from_section_lists(extract.withColumn("SECTION_CDS", F.array("SECTION_CD")))


def documents_from_section_lists(section_lists: DataFrame) -> DataFrame:
    """One document per distinct `_id` and attribute combination.

    ``retailSection`` lists the codes of all lists in the group, repeats kept, in ascending
    code-point order. Grouping already yields distinct documents, so no separate
    de-duplication pass is needed.
    """
    keyed = section_lists.select(
        price_area_id().alias("_id"),
        *[F.col(src).alias(name) for name, src in DOCUMENT_FIELDS],
        F.col("SECTION_CDS"),
    )
    return (keyed.groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.flatten(F.collect_list("SECTION_CDS"))).alias("retailSection")))


# The fields that say when a document was made, not what it holds.
TIMESTAMPS = ["createdTimestamp", "updatedTimestamp"]


def _matched(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each document of either side once, with its timestamps on both sides (NULL: not there).

    Equal documents meet in a grouping over all their fields, where NULLs are equal, so one
    shuffle compares the two sides.
    """
    sides = [docs.withColumn("side", F.lit(side)).withColumn("times", F.struct(*TIMESTAMPS)).drop(*TIMESTAMPS)
             for side, docs in (("before", before), ("after", after))]
    fields = [c for c in before.columns if c not in TIMESTAMPS]
    return (sides[0].unionByName(sides[1]).groupBy(*fields)
            .agg(*[F.max(F.when(F.col("side") == side, F.col("times"))).alias(side) for side in ("before", "after")]))


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents to remove from ``before`` and to add to it to get ``after``.

    Documents are equal if all fields but their timestamps are.
    """
    times = F.coalesce("before", "after")
    return (_matched(before, after).where(F.col("before").isNull() | F.col("after").isNull())
            .withColumns({name: times[name] for name in TIMESTAMPS})
            .select(F.when(F.col("after").isNull(), "remove").otherwise("add").alias("change"), *before.columns))


def brought_up_to_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after``, in which the documents that ``before`` holds too keep their old timestamps."""
    times = F.coalesce("before", "after")
    return (_matched(before, after).where(F.col("after").isNotNull())
            .withColumns({name: times[name] for name in TIMESTAMPS}).select(*before.columns))


def collect_sections(extract: DataFrame) -> DataFrame:
    """Section codes per (_id parts, first address line), repeats kept, sorted."""
    return (extract.groupBy("ROG_ID", "aciFacilityId", "priceAreaId", "ADDRESS_LINE1_TXT")
            .agg(F.sort_array(F.collect_list("SECTION_CD")).alias("sections"),
                 F.count(F.lit(1)).alias("rows")))


def price_area_id_conflicts(documents: DataFrame) -> DataFrame:
    """`_id` values carried by more than one document."""
    return (documents
            .select(F.col("_id.rog").alias("rog"), F.col("_id.aciFacilityId").alias("aciFacilityId"),
                    F.col("_id.priceAreaId").alias("priceAreaId"))
            .groupBy("rog", "aciFacilityId", "priceAreaId")
            .agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") > 1))


def repeated_section_documents(documents: DataFrame) -> DataFrame:
    """Section codes occurring at least twice inside one document.

    Counting runs inside each document's own section list, which is sorted, so
    equal codes are adjacent: the run starts are found in one pass and each run
    of two or more becomes a row. No shuffle and linear work per document.
    """
    starts = F.expr(
        "filter(sequence(1, size(retailSection)), "
        "i -> i = 1 OR element_at(retailSection, i) != element_at(retailSection, i - 1))")
    with_starts = documents.select(
        F.col("_id.rog").alias("rog"),
        F.col("_id.aciFacilityId").alias("aciFacilityId"),
        F.col("_id.priceAreaId").alias("priceAreaId"),
        "retailSection",
        F.when(F.size("retailSection") > 0, starts).alias("starts"),
    )
    runs = F.expr(
        "transform(starts, (start, j) -> named_struct('start', start, 'next', "
        "coalesce(try_element_at(starts, j + 2), size(retailSection) + 1)))")
    exploded = with_starts.select("rog", "aciFacilityId", "priceAreaId", "retailSection",
                                  F.explode(runs).alias("run"))
    return (exploded
            .where(F.col("run.next") - F.col("run.start") > 1)
            .select("rog", "aciFacilityId", "priceAreaId",
                    F.element_at("retailSection", F.col("run.start")).alias("section_cd"),
                    (F.col("run.next") - F.col("run.start")).cast("bigint").alias("occurrences")))

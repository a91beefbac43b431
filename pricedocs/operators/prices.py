"""Price history from the export feed: periods, margins, store workload and reports.

A price period starts on the day its price takes effect and ends when the next
price of the same price group in the same area does. Records are first reduced
to one price per group and day with partial aggregation, so a group that sends
a third of all records costs one row per day afterwards; only those rows are
shuffled again for the windows that close the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedocs.functions.columns import is_live
from pricedocs.functions.typing import parse_int, type_feed_records

GROUP = ["ROG", "PRICE_AREA", "PRICE_GROUP_ID"]
EXPORTED_STATE = r"(?i)^\s*exported\s*$"

_PRICE_COLUMNS = [
    ("ROG", "string"), ("PRICE_AREA", "int"), ("PRICE_GROUP_ID", "string"), ("NEW_PRICE", "double"),
    ("NEW_PRICE_EFFECTIVE_DATE", "date"), ("CURRENT_PRICE", "double"), ("EXPORT_TIME_STAMP", "date"),
    ("MSGSEQNBR", "int"),
]
_COST_COLUMNS = [
    ("ROG", "string"), ("PRICE_AREA", "int"), ("PRICE_GROUP_ID", "string"), ("EXPORT_TIME_STAMP", "date"),
    ("MSGSEQNBR", "int"), ("CURRENT_COST", "double"), ("CURRENT_COST_EFFECTIVE_DATE", "date"),
    ("FUTURE_COST", "double"), ("FUTURE_COST_EFFECTIVE_DATE", "date"),
]


def _latest_order(*more: str) -> Column:
    """Records from earlier to later exports; NULL dates and numbers come first."""
    return F.struct("EXPORT_TIME_STAMP", "MSGSEQNBR", "file_name", "record_no", *more)


def _complete(*columns: str) -> Column:
    condition = F.col(columns[0]).isNotNull()
    for name in columns[1:]:
        condition &= F.col(name).isNotNull()
    return condition


def exported_prices(records: DataFrame) -> DataFrame:
    """(group, valid_from, price, old_price): the last exported price of each group and day.

    ``old_price`` is what the record gives as the price so far.
    """
    typed = type_feed_records(records.where(F.col("workflow_state").rlike(EXPORTED_STATE)),
                              columns=_PRICE_COLUMNS)
    chosen = F.max_by(F.struct(F.col("NEW_PRICE").alias("price"), F.col("CURRENT_PRICE").alias("old_price")),
                      _latest_order())
    return (typed.where(_complete(*GROUP, "NEW_PRICE", "NEW_PRICE_EFFECTIVE_DATE"))
            .groupBy(*GROUP, F.col("NEW_PRICE_EFFECTIVE_DATE").alias("valid_from"))
            .agg(chosen.alias("chosen"))
            .select(*GROUP, "valid_from", "chosen.price", "chosen.old_price"))


def _until_next(rows: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next ``valid_from`` of the group; NULL for the last."""
    by_day = Window.partitionBy(*GROUP).orderBy("valid_from")
    return rows.withColumn("valid_to", F.lead("valid_from").over(by_day))


def price_schedule(records: DataFrame) -> DataFrame:
    """Every exported price with the days it applies, without gaps or overlaps in a group."""
    return _until_next(exported_prices(records)).select(*GROUP, "valid_from", "valid_to", "price")


def effective_costs(records: DataFrame) -> DataFrame:
    """(group, valid_from, cost): the cost that starts on a day, from the latest record naming one.

    A record's current cost goes before its future cost of the same day.
    """
    typed = type_feed_records(records, columns=_COST_COLUMNS).where(_complete(*GROUP))
    named = F.explode(F.array(*[
        F.struct(F.col(f"{kind}_EFFECTIVE_DATE").alias("valid_from"), F.col(kind).alias("cost"),
                 F.lit(kind == "CURRENT_COST").alias("is_current")) for kind in ("CURRENT_COST", "FUTURE_COST")]))
    return (typed.select(*GROUP, "EXPORT_TIME_STAMP", "MSGSEQNBR", "file_name", "record_no", named.alias("named"))
            .select("*", "named.*").where(_complete("valid_from", "cost"))
            .groupBy(*GROUP, "valid_from").agg(F.max_by("cost", _latest_order("is_current")).alias("cost")))


def price_margins(records: DataFrame) -> DataFrame:
    """Price less cost of each group for every stretch of days on which neither changes.

    A stretch starts where a price or a cost does, so both kinds of starts are put in one
    sequence that carries the last price and cost along; periods are never paired.
    """
    prices = exported_prices(records).select(*GROUP, "valid_from", "price", F.lit(None).cast("double").alias("cost"))
    costs = effective_costs(records).select(*GROUP, "valid_from", F.lit(None).cast("double").alias("price"), "cost")
    starts = (prices.unionByName(costs).groupBy(*GROUP, "valid_from")
              .agg(F.max("price").alias("price"), F.max("cost").alias("cost")))
    so_far = Window.partitionBy(*GROUP).orderBy("valid_from")
    return (_until_next(starts)
            .withColumn("price", F.last("price", ignorenulls=True).over(so_far))
            .withColumn("cost", F.last("cost", ignorenulls=True).over(so_far))
            .where(_complete("price", "cost"))
            .select(*GROUP, "valid_from", "valid_to", "price", "cost", (F.col("price") - F.col("cost")).alias("margin")))


def store_price_changes(records: DataFrame, stores: DataFrame, section_price_areas: DataFrame) -> DataFrame:
    """Price changes that take effect in each store on each day.

    Changes are counted per area and day before they meet the stores, and a store meets each
    of its areas once, so neither several sections nor several store versions multiply them.
    """
    changes = (exported_prices(records).groupBy("ROG", "PRICE_AREA", F.col("valid_from").alias("effective_date"))
               .agg(F.count(F.lit(1)).alias("changes")))
    groups = (stores.where(is_live() & F.col("rog_id").isNotNull())
              .select("facility_integration_id", F.col("rog_id").alias("ROG")).distinct())
    areas = (section_price_areas.where(is_live())
             .select("facility_integration_id", parse_int(F.col("price_area_cd")).alias("PRICE_AREA"))
             .where(F.col("PRICE_AREA").isNotNull()).distinct())
    return (groups.join(areas, "facility_integration_id").join(changes, ["ROG", "PRICE_AREA"])
            .groupBy("facility_integration_id", "effective_date").agg(F.sum("changes").alias("changes")))


def price_change_report(records: DataFrame) -> DataFrame:
    """Changes per month, regional group and price area, with subtotals per group and month.

    A subtotal has NULL in the columns it sums over.
    """
    price, old = F.col("price"), F.col("old_price")
    per_group = (exported_prices(records)
                 .groupBy(F.trunc("valid_from", "month").alias("month"), *GROUP)
                 .agg(F.count(F.lit(1)).alias("changes"), F.count(F.when(price > old, 1)).alias("increases"),
                      F.count(F.when(price < old, 1)).alias("decreases"), F.count(old).alias("compared"),
                      F.sum(old).alias("old_sum"), F.sum(F.when(old.isNotNull(), price)).alias("new_sum")))
    return (per_group.rollup("month", "ROG", "PRICE_AREA")
            .agg(F.sum("changes").alias("changes"), F.sum("increases").alias("increases"),
                 F.sum("decreases").alias("decreases"), F.countDistinct("PRICE_GROUP_ID").alias("price_groups"),
                 F.try_divide(F.sum("old_sum"), F.sum("compared")).alias("avg_old_price"),
                 F.try_divide(F.sum("new_sum"), F.sum("compared")).alias("avg_new_price"))
            .where(F.col("month").isNotNull()))

"""Schemas of the documents, staging rows and control tables the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_AREA_DOCUMENT = StructType([
    StructField("_id", StructType([
        StructField("rog", StringType()),
        StructField("aciFacilityId", StringType()),
        StructField("priceAreaId", StringType()),
    ])),
    *[StructField(name, StringType()) for name in (
        "aciBannerName", "priceAreaName", "facilityName", "priceArea", "division",
        "addressLine1", "addressLine2", "city", "state", "country")],
    StructField("geoLongitude", DecimalType(38, 9)),
    StructField("geoLatitude", DecimalType(38, 9)),
    StructField("postalCode", StringType()),
    StructField("createdTimestamp", TimestampType()),
    StructField("createdBy", StringType()),
    StructField("updatedTimestamp", TimestampType()),
    StructField("updatedBy", StringType()),
    StructField("retailSection", ArrayType(StringType())),
])

AUDIT_EVENT = StructType([
    StructField("newPrice", DoubleType()),
    StructField("newPriceEffectiveDate", StringType()),
    StructField("multiFactorPrice", DoubleType()),
    StructField("multiFactorQuantity", DoubleType()),
    StructField("workflowTs", DateType()),
    StructField("workflowState", StringType()),
    StructField("workflowTransitionComments", StringType()),
])

AUDIT_DOCUMENT = StructType([
    StructField("_id", StructType([
        StructField("priceAreaId", StringType()),
        StructField("priceGroupId", StringType()),
        StructField("exportTimeStamp", DateType()),
    ])),
    StructField("currentPrice", DoubleType()),
    StructField("calculatedPrice", IntegerType()),
    StructField("currentCost", DoubleType()),
    StructField("currentCostEffectiveDate", StringType()),
    StructField("futureCost", DoubleType()),
    StructField("futureCostEffectiveDate", StringType()),
    StructField("multiFactorPrice", DoubleType()),
    StructField("multiFactorQuantity", DoubleType()),
    StructField("auditEvents", ArrayType(AUDIT_EVENT)),
    StructField("createdTimestamp", TimestampType()),
])

# Feed columns in the order the export writes them, with the type each is
# staged as: text, double, integer (truncated toward zero) or date.
FEED_COLUMNS = [
    ("USER_EMAIL_ID", "string"),
    ("USER_ID", "string"),
    ("ROG", "string"),
    ("PRICE_AREA", "int"),
    ("PRICE_AREA_SL", "string"),
    ("PRICE_GROUP_ID", "string"),
    ("NEW_PRICE", "double"),
    ("NEW_PRICE_EFFECTIVE_DATE", "string"),
    ("CURRENT_PRICE", "double"),
    ("CALCULATED_PRICE", "int"),
    ("CURRENT_COST", "double"),
    ("CURRENT_COST_EFFECTIVE_DATE", "string"),
    ("FUTURE_COST", "double"),
    ("FUTURE_COST_EFFECTIVE_DATE", "string"),
    ("MULTI_FACTOR_PRICE", "double"),
    ("MULTI_FACTOR_QUANTITY", "double"),
    ("WORKFLOW_STATE", "string"),
    ("WORKFLOW_TIME_STAMP", "date"),
    ("EXPORT_TIME_STAMP", "date"),
    ("WORKFLOW_TRANSITION_COMMENTS", "string"),
    ("MSGSEQNBR", "int"),
    ("TOTALMSGCOUNT", "int"),
    ("NEXT_PRICE", "double"),
    ("NEXT_PRICE_EFFECTIVE_DATE", "string"),
]
FEED_COLUMN_NAMES = [name for name, _ in FEED_COLUMNS]

_SPARK_TYPES = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
                "date": DateType()}

# Feed records as text, as read from a file: position plus one string per
# column, named in lower case like the exported records table.
FEED_TEXT = StructType(
    [StructField("file_name", StringType()), StructField("record_no", IntegerType())]
    + [StructField(name.lower(), StringType()) for name in FEED_COLUMN_NAMES])

# A share listing: one row per entry of a folder.
LISTING = StructType([
    StructField("path", StringType()),
    StructField("dir_name", StringType()),
    StructField("name", StringType()),
    StructField("is_directory", BooleanType()),
    StructField("modified", TimestampType()),
    StructField("size_bytes", LongType()),
])

# Typed staging rows.
STAGING = StructType(
    [StructField("file_name", StringType()), StructField("record_no", IntegerType())]
    + [StructField(name, _SPARK_TYPES[kind]) for name, kind in FEED_COLUMNS])

CURSOR = StructType([
    StructField("file_name", StringType()),
    StructField("uploaded_time", LongType()),
])

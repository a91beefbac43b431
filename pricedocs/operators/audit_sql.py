"""Reference SQL (DuckDB dialect) stating what the audit operators return.

``TYPED`` types the raw records exactly as the staging table holds them; the
other statements build on it. Used by the tests to check the DataFrame plans.
"""

from pricedocs.schemas import FEED_COLUMNS


def _typed_expr(name: str, kind: str) -> str:
    src = name.lower()
    digits = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
    number = f"CASE WHEN regexp_full_match(trim({src}), '{digits}') THEN TRY_CAST(trim({src}) AS DOUBLE) END"
    if kind == "double":
        return number
    if kind == "int":
        return f"TRY_CAST(trunc({number}) AS INTEGER)"
    if kind == "date":
        day = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d.*)?"
        return f"CASE WHEN regexp_full_match({src}, '{day}') THEN TRY_CAST(left({src}, 10) AS DATE) END"
    return src


TYPED_SQL = "SELECT file_name, record_no, " + ", ".join(
    f"{_typed_expr(name, kind)} AS {name}" for name, kind in FEED_COLUMNS
) + " FROM price_change_records"

KEYED_SQL = f"""
SELECT *, concat_ws('-', ROG, CAST(PRICE_AREA AS VARCHAR)) AS priceAreaId
FROM ({TYPED_SQL})
WHERE PRICE_GROUP_ID IS NOT NULL AND EXPORT_TIME_STAMP IS NOT NULL
"""

EVENTS_AGG = """
list({'newPrice': NEW_PRICE, 'newPriceEffectiveDate': NEW_PRICE_EFFECTIVE_DATE,
      'multiFactorPrice': MULTI_FACTOR_PRICE, 'multiFactorQuantity': MULTI_FACTOR_QUANTITY,
      'workflowTs': WORKFLOW_TIME_STAMP, 'workflowState': WORKFLOW_STATE,
      'workflowTransitionComments': WORKFLOW_TRANSITION_COMMENTS}
     ORDER BY WORKFLOW_TIME_STAMP NULLS FIRST, NEW_PRICE NULLS FIRST,
              NEW_PRICE_EFFECTIVE_DATE NULLS FIRST, MULTI_FACTOR_PRICE NULLS FIRST,
              MULTI_FACTOR_QUANTITY NULLS FIRST, WORKFLOW_STATE NULLS FIRST,
              WORKFLOW_TRANSITION_COMMENTS NULLS FIRST)
"""

AS_OF = "TIMESTAMP '2024-02-01 00:00:00'"

CAST_TO_SCHEMA_SQL = TYPED_SQL

COLLECT_AUDIT_EVENTS_SQL = f"""
SELECT priceAreaId, PRICE_GROUP_ID AS priceGroupId, EXPORT_TIME_STAMP AS exportTimeStamp,
       {EVENTS_AGG} AS auditEvents
FROM ({KEYED_SQL})
GROUP BY 1, 2, 3
"""

PRICE_AUDIT_DOCUMENTS_SQL = f"""
WITH keyed AS ({KEYED_SQL}),
events AS (
  SELECT priceAreaId, PRICE_GROUP_ID, EXPORT_TIME_STAMP, {EVENTS_AGG} AS auditEvents
  FROM keyed GROUP BY 1, 2, 3)
SELECT {{'priceAreaId': k.priceAreaId, 'priceGroupId': k.PRICE_GROUP_ID,
        'exportTimeStamp': k.EXPORT_TIME_STAMP}} AS _id,
       CURRENT_PRICE AS currentPrice, CALCULATED_PRICE AS calculatedPrice,
       CURRENT_COST AS currentCost, CURRENT_COST_EFFECTIVE_DATE AS currentCostEffectiveDate,
       FUTURE_COST AS futureCost, FUTURE_COST_EFFECTIVE_DATE AS futureCostEffectiveDate,
       MULTI_FACTOR_PRICE AS multiFactorPrice, MULTI_FACTOR_QUANTITY AS multiFactorQuantity,
       e.auditEvents, {AS_OF} AS createdTimestamp
FROM keyed k JOIN events e USING (priceAreaId, PRICE_GROUP_ID, EXPORT_TIME_STAMP)
"""

AUDIT_DOCUMENTS_ONE_PER_KEY_SQL = f"""
WITH keyed AS ({KEYED_SQL})
SELECT {{'priceAreaId': priceAreaId, 'priceGroupId': PRICE_GROUP_ID,
        'exportTimeStamp': EXPORT_TIME_STAMP}} AS _id,
       arg_max_null(CURRENT_PRICE, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS currentPrice,
       arg_max_null(CALCULATED_PRICE, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS calculatedPrice,
       arg_max_null(CURRENT_COST, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS currentCost,
       arg_max_null(CURRENT_COST_EFFECTIVE_DATE, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no))
         AS currentCostEffectiveDate,
       arg_max_null(FUTURE_COST, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS futureCost,
       arg_max_null(FUTURE_COST_EFFECTIVE_DATE, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no))
         AS futureCostEffectiveDate,
       arg_max_null(MULTI_FACTOR_PRICE, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS multiFactorPrice,
       arg_max_null(MULTI_FACTOR_QUANTITY, (MSGSEQNBR IS NOT NULL, COALESCE(MSGSEQNBR, 0), file_name, record_no)) AS multiFactorQuantity,
       {EVENTS_AGG} AS auditEvents,
       {AS_OF} AS createdTimestamp
FROM keyed
GROUP BY priceAreaId, PRICE_GROUP_ID, EXPORT_TIME_STAMP
"""

AUDIT_KEY_FANOUT_SQL = f"""
SELECT priceAreaId, PRICE_GROUP_ID AS priceGroupId, EXPORT_TIME_STAMP AS exportTimeStamp,
       count(*) AS records, count(*) * count(*) AS nested_events
FROM ({KEYED_SQL})
GROUP BY 1, 2, 3
"""

AUDIT_PRICE_AREA_KEYS_SQL = f"""
SELECT ROG, PRICE_AREA, concat_ws('-', ROG, CAST(PRICE_AREA AS VARCHAR)) AS priceAreaId,
       count(*) AS records
FROM ({TYPED_SQL})
GROUP BY ROG, PRICE_AREA
"""

AUDIT_PROJECTION_SQL = f"""
SELECT file_name, record_no, ROG, PRICE_AREA, PRICE_GROUP_ID, NEW_PRICE,
       NEW_PRICE_EFFECTIVE_DATE, NEXT_PRICE, NEXT_PRICE_EFFECTIVE_DATE, CURRENT_PRICE,
       CALCULATED_PRICE, CURRENT_COST, CURRENT_COST_EFFECTIVE_DATE, FUTURE_COST,
       FUTURE_COST_EFFECTIVE_DATE, MULTI_FACTOR_PRICE, MULTI_FACTOR_QUANTITY, WORKFLOW_STATE,
       WORKFLOW_TIME_STAMP, EXPORT_TIME_STAMP, WORKFLOW_TRANSITION_COMMENTS,
       concat_ws('-', ROG, CAST(PRICE_AREA AS VARCHAR)) AS priceAreaId,
       {AS_OF} AS createdTimestamp
FROM ({TYPED_SQL})
"""

DROPPED_AUDIT_RECORDS_SQL = f"""
SELECT t.file_name, t.record_no,
       CASE WHEN t.PRICE_GROUP_ID IS NULL THEN 'price_group' ELSE 'export_date' END AS reason,
       r.export_time_stamp AS raw_export_time_stamp
FROM ({TYPED_SQL}) t
JOIN price_change_records r USING (file_name, record_no)
WHERE t.PRICE_GROUP_ID IS NULL OR t.EXPORT_TIME_STAMP IS NULL
"""

FEED_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT t.file_name, t.record_no, '{name}' AS column_name, r.{name.lower()} AS raw_text "
    f"FROM ({TYPED_SQL}) t JOIN price_change_records r USING (file_name, record_no) "
    f"WHERE r.{name.lower()} IS NOT NULL AND t.{name} IS NULL"
    for name, kind in FEED_COLUMNS if kind != "string"
)

_FIELDS = ", ".join(name.lower() for name, _ in FEED_COLUMNS)

DUPLICATE_FEED_RECORDS_SQL = f"""
SELECT min((file_name, record_no))[1] AS first_file_name,
       min((file_name, record_no))[2] AS first_record_no,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM price_change_records
GROUP BY {_FIELDS}
HAVING count(*) > 1
"""


AUDIT_KEYS_ACROSS_FILES_SQL = f"""
SELECT priceAreaId, PRICE_GROUP_ID AS priceGroupId, EXPORT_TIME_STAMP AS exportTimeStamp,
       count(DISTINCT file_name) AS files, count(*) AS records
FROM ({KEYED_SQL})
GROUP BY 1, 2, 3
HAVING count(DISTINCT file_name) > 1
"""

_COLLECTION_EVENTS = """
SELECT DISTINCT _id, batch_id, unnest(auditEvents) AS event FROM audit_collection
"""

AUDIT_COLLECTION_COMPACT_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (auditEvents) FROM audit_collection
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC, createdTimestamp DESC,
    {', '.join(f'{name} DESC NULLS LAST' for name in (
        'currentPrice', 'calculatedPrice', 'currentCost', 'currentCostEffectiveDate', 'futureCost',
        'futureCostEffectiveDate', 'multiFactorPrice', 'multiFactorQuantity'))}) = 1),
events AS (
  SELECT _id, list(event ORDER BY event.workflowTs NULLS FIRST, event.newPrice NULLS FIRST,
                   event.newPriceEffectiveDate NULLS FIRST, event.multiFactorPrice NULLS FIRST,
                   event.multiFactorQuantity NULLS FIRST, event.workflowState NULLS FIRST,
                   event.workflowTransitionComments NULLS FIRST) AS auditEvents
  FROM (SELECT DISTINCT _id, event FROM ({_COLLECTION_EVENTS})) GROUP BY _id)
SELECT batch_id, l._id, currentPrice, calculatedPrice, currentCost, currentCostEffectiveDate, futureCost,
       futureCostEffectiveDate, multiFactorPrice, multiFactorQuantity, coalesce(auditEvents, []), createdTimestamp
FROM latest l LEFT JOIN events e ON l._id IS NOT DISTINCT FROM e._id
"""

AUDIT_EVENT_HISTORY_SQL = f"""
WITH events AS (
  SELECT *, batch_id = min(batch_id) OVER (PARTITION BY _id, event) AS is_new FROM ({_COLLECTION_EVENTS})),
runs AS (
  SELECT d._id, d.batch_id, d.documents, count(e.event) AS events, count(*) FILTER (e.is_new) AS new_events
  FROM (SELECT _id, batch_id, count(*) AS documents FROM audit_collection GROUP BY 1, 2) d
  LEFT JOIN events e ON d._id IS NOT DISTINCT FROM e._id AND d.batch_id = e.batch_id
  GROUP BY 1, 2, 3)
SELECT _id.priceAreaId, _id.priceGroupId, _id.exportTimeStamp, count(*), sum(new_events),
       list({{'batch_id': batch_id, 'documents': documents, 'events': events, 'new_events': new_events}}
            ORDER BY batch_id)
FROM runs GROUP BY _id
"""

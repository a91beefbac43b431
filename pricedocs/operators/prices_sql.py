"""Reference SQL (DuckDB dialect) stating what the price-history operators return."""

from pricedocs.operators.audit_sql import KEYED_SQL, TYPED_SQL

_DAY = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d.*)?"


def _day(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_DAY}') THEN TRY_CAST(left({column}, 10) AS DATE) END"


_ORDER = "EXPORT_TIME_STAMP DESC NULLS LAST, MSGSEQNBR DESC NULLS LAST, file_name DESC, record_no DESC"

EXPORTED_SQL = f"""
SELECT ROG, PRICE_AREA, PRICE_GROUP_ID, valid_from, NEW_PRICE AS price, CURRENT_PRICE AS old_price
FROM (SELECT *, {_day('NEW_PRICE_EFFECTIVE_DATE')} AS valid_from FROM ({TYPED_SQL}))
WHERE regexp_full_match(lower(WORKFLOW_STATE), '\\s*exported\\s*') AND ROG IS NOT NULL AND PRICE_AREA IS NOT NULL
  AND PRICE_GROUP_ID IS NOT NULL AND NEW_PRICE IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ROG, PRICE_AREA, PRICE_GROUP_ID, valid_from ORDER BY {_ORDER}) = 1
"""

SCHEDULE_SQL = f"""
SELECT *, lead(valid_from) OVER (PARTITION BY ROG, PRICE_AREA, PRICE_GROUP_ID ORDER BY valid_from) AS valid_to
FROM ({EXPORTED_SQL})
"""

PRICE_SCHEDULE_SQL = f"""
SELECT ROG, PRICE_AREA, PRICE_GROUP_ID, valid_from, valid_to, price FROM ({SCHEDULE_SQL})
"""

PRICE_MARGINS_SQL = f"""
WITH prices AS ({SCHEDULE_SQL}),
named AS (
  SELECT *, {_day('CURRENT_COST_EFFECTIVE_DATE')} AS day, CURRENT_COST AS cost, 0 AS is_future FROM ({TYPED_SQL})
  UNION ALL
  SELECT *, {_day('FUTURE_COST_EFFECTIVE_DATE')}, FUTURE_COST, 1 FROM ({TYPED_SQL})),
chosen AS (
  SELECT ROG, PRICE_AREA, PRICE_GROUP_ID, day, cost FROM named WHERE day IS NOT NULL AND cost IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ROG, PRICE_AREA, PRICE_GROUP_ID, day ORDER BY {_ORDER}, is_future) = 1),
costs AS (
  SELECT *, lead(day) OVER (PARTITION BY ROG, PRICE_AREA, PRICE_GROUP_ID ORDER BY day) AS day_to FROM chosen)
SELECT ROG, PRICE_AREA, PRICE_GROUP_ID, greatest(valid_from, day), least(valid_to, day_to), price, cost, price - cost
FROM prices JOIN costs USING (ROG, PRICE_AREA, PRICE_GROUP_ID)
WHERE coalesce(valid_from < day_to, true) AND coalesce(day < valid_to, true)
"""

STORE_PRICE_CHANGES_SQL = f"""
WITH reached AS (
  SELECT DISTINCT s.facility_integration_id, c.*
  FROM ({SCHEDULE_SQL}) c
  JOIN retail_store s ON s.rog_id = c.ROG AND s.dw_current_version_ind AND NOT s.dw_logical_delete_ind
  JOIN retail_store_section_price_area a ON a.facility_integration_id = s.facility_integration_id
   AND a.dw_current_version_ind AND NOT a.dw_logical_delete_ind
   AND TRY_CAST(trim(a.price_area_cd) AS INTEGER) = c.PRICE_AREA)
SELECT facility_integration_id, valid_from, count(*) FROM reached GROUP BY ALL
"""

PRICE_CHANGE_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, ROG, PRICE_AREA, count(*),
       count(*) FILTER (price > old_price), count(*) FILTER (price < old_price), count(DISTINCT PRICE_GROUP_ID),
       avg(old_price), avg(price) FILTER (old_price IS NOT NULL)
FROM ({SCHEDULE_SQL})
GROUP BY GROUPING SETS ((month, ROG, PRICE_AREA), (month, ROG), (month))
"""

INCOMPLETE_MESSAGE_SETS_SQL = f"""
SELECT priceAreaId, PRICE_GROUP_ID, EXPORT_TIME_STAMP, TOTALMSGCOUNT,
       count(DISTINCT MSGSEQNBR) FILTER (MSGSEQNBR BETWEEN 1 AND TOTALMSGCOUNT) AS received,
       TOTALMSGCOUNT - received, count(*)
FROM ({KEYED_SQL}) WHERE TOTALMSGCOUNT >= 1
GROUP BY 1, 2, 3, 4 HAVING received < TOTALMSGCOUNT
"""

PRICE_WORKFLOW_TRANSITIONS_SQL = f"""
WITH states AS (
  SELECT DISTINCT priceAreaId, k.PRICE_GROUP_ID, k.EXPORT_TIME_STAMP, k.MSGSEQNBR,
         upper(regexp_replace(k.WORKFLOW_STATE, '^\\s+|\\s+$', '', 'g')) AS state,
         CASE WHEN regexp_full_match(r.workflow_time_stamp, '\\d{{4}}-\\d\\d-\\d\\d[ T]\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?')
              THEN TRY_CAST(replace(left(r.workflow_time_stamp, 19), 'T', ' ') AS TIMESTAMP) END AS moment
  FROM ({KEYED_SQL}) k JOIN price_change_records r USING (file_name, record_no)
  WHERE state IS NOT NULL AND moment IS NOT NULL),
steps AS (
  SELECT lag(state) OVER w AS from_state, state AS to_state, date_diff('second', lag(moment) OVER w, moment) AS seconds
  FROM states
  WINDOW w AS (PARTITION BY priceAreaId, PRICE_GROUP_ID, EXPORT_TIME_STAMP ORDER BY moment, MSGSEQNBR NULLS FIRST, state))
SELECT from_state, to_state, count(*), median(seconds), max(seconds)
FROM steps WHERE from_state IS NOT NULL GROUP BY 1, 2
"""

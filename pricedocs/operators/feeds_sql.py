"""Reference SQL (DuckDB dialect) stating what the feed-file operators return."""

FEED_FILES = """
SELECT *, CAST(substr(name, 15, 14) AS BIGINT) AS stamp
FROM share_files
WHERE dir_name = 'inbound' AND NOT is_directory AND regexp_matches(substr(name, 15, 14), '^[0-9]{14}$')
"""

CURSOR = "(SELECT max(uploaded_time) FROM feed_cursors WHERE file_name = 'pchg_audit')"

NEW_FILES = f"SELECT * FROM ({FEED_FILES}) WHERE stamp > {CURSOR}"

FILE_MANIFEST_SQL = """
SELECT path, name, modified,
       CASE WHEN regexp_matches(substr(name, 15, 14), '^[0-9]{14}$')
            THEN CAST(substr(name, 15, 14) AS BIGINT) END AS stamp
FROM share_files WHERE dir_name = 'inbound' AND NOT is_directory
"""

CURSOR_LOOKUP_SQL = f"SELECT 'pchg_audit' AS file_name, {CURSOR} AS uploaded_time"

NEW_FEED_FILES_SQL = f"SELECT path, name, stamp, modified FROM ({NEW_FILES})"

NEXT_CURSOR_SQL = f"SELECT max(stamp) AS next_stamp FROM ({NEW_FILES})"

LATE_FEED_FILES_SQL = f"""
SELECT f.path, f.name, f.stamp, f.modified,
       (SELECT count(*) FROM price_change_records r WHERE r.file_name = f.name) AS records
FROM ({FEED_FILES}) f WHERE f.stamp <= {CURSOR}
"""

STAGED_ROW_COUNT_SQL = f"""
SELECT count(*) AS staged_rows
FROM price_change_records r WHERE r.file_name IN (SELECT name FROM ({NEW_FILES}))
"""

ARCHIVE_CONSUMED_SQL = f"""
SELECT path AS src, regexp_replace(path, '/[^/]*$', '') || '/archive/' || name AS dst
FROM ({NEW_FILES})
"""

ARCHIVE_RETENTION_SQL = """
SELECT path, name, modified,
       row_number() OVER (ORDER BY modified DESC, name DESC) <= 30 AS keep
FROM share_files WHERE dir_name = 'archive' AND NOT is_directory
"""

FEED_FILE_STAMPS_SQL = f"""
SELECT TRY_CAST(substr(CAST(stamp AS VARCHAR), 1, 4) || '-' || substr(CAST(stamp AS VARCHAR), 5, 2)
                || '-' || substr(CAST(stamp AS VARCHAR), 7, 2) AS DATE) AS stamp_day,
       count(*) AS files,
       count(*) FILTER (WHERE size_bytes = 0 OR file_header IS NULL) AS empty_files,
       min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM ({FEED_FILES}) GROUP BY 1
"""

EMPTY_FEED_FILES_SQL = f"""
SELECT path, name, size_bytes, file_header IS NOT NULL AS header_only
FROM ({FEED_FILES}) f
WHERE NOT EXISTS (SELECT 1 FROM price_change_records r WHERE r.file_name = f.name)
"""

CURSOR_ADVANCE_SQL = f"""
WITH summary AS (
  SELECT (SELECT max(stamp) FROM ({NEW_FILES})) AS next_stamp,
         (SELECT count(*) FROM price_change_records
          WHERE file_name IN (SELECT name FROM ({NEW_FILES}))) AS n)
SELECT file_name, uploaded_time FROM feed_cursors
WHERE file_name IS DISTINCT FROM 'pchg_audit' OR (SELECT n FROM summary) = 0
UNION ALL
SELECT 'pchg_audit', next_stamp FROM summary WHERE n > 0
"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in [
    "USER_EMAIL_ID", "USER_ID", "ROG", "PRICE_AREA", "PRICE_AREA_SL", "PRICE_GROUP_ID",
    "NEW_PRICE", "NEW_PRICE_EFFECTIVE_DATE", "CURRENT_PRICE", "CALCULATED_PRICE", "CURRENT_COST",
    "CURRENT_COST_EFFECTIVE_DATE", "FUTURE_COST", "FUTURE_COST_EFFECTIVE_DATE",
    "MULTI_FACTOR_PRICE", "MULTI_FACTOR_QUANTITY", "WORKFLOW_STATE", "WORKFLOW_TIME_STAMP",
    "EXPORT_TIME_STAMP", "WORKFLOW_TRANSITION_COMMENTS", "MSGSEQNBR", "TOTALMSGCOUNT",
    "NEXT_PRICE", "NEXT_PRICE_EFFECTIVE_DATE"]) + "]"

FEED_HEADER_LAYOUTS_SQL = f"""
WITH layouts AS (
  SELECT file_header, count(*) AS files, string_split(file_header, '|') AS hdr,
         {_EXPECTED} AS expected
  FROM ({FEED_FILES}) WHERE file_header IS NOT NULL GROUP BY file_header),
positions AS (
  SELECT *, list_transform(list_filter(expected, lambda x: list_contains(hdr, x)),
                           lambda x: list_position(hdr, x)) AS pos
  FROM layouts)
SELECT file_header, files,
       list_filter(expected, lambda x: NOT list_contains(hdr, x)) AS missing_columns,
       pos <> list_sort(pos) AS reordered,
       list_filter(hdr, lambda x: NOT list_contains(expected, x)) AS extra_columns
FROM positions
"""

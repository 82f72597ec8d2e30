"""Check SQL (DuckDB) for merging the change feed, used by tests."""

APPLY_LINE_CHANGES_SQL = (
    "SELECT * EXCLUDE (Loaded_At) FROM retail_lines WHERE Row_ID NOT IN (SELECT Row_ID FROM line_changes) "
    "UNION ALL SELECT * EXCLUDE (change_id, change_op, changed_at, rk) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY Row_ID ORDER BY changed_at DESC, change_id DESC) AS rk FROM line_changes) "
    "WHERE rk = 1 AND change_op = 'upsert'"
)

LINE_HISTORY_SQL = """WITH changes AS (SELECT DISTINCT * FROM line_changes), numbered AS (
    SELECT *, row_number() OVER w AS Version, lead(changed_at) OVER w AS Valid_To FROM changes
    WINDOW w AS (PARTITION BY Row_ID ORDER BY changed_at, change_id))
SELECT r.* EXCLUDE (Loaded_At), 0 AS Version, NULL::TIMESTAMPTZ AS Valid_From, (SELECT min(changed_at) FROM changes c WHERE c.Row_ID = r.Row_ID) AS Valid_To
FROM retail_lines r
UNION ALL SELECT * EXCLUDE (change_id, change_op, changed_at, Version, Valid_To), Version, changed_at, Valid_To FROM numbered WHERE change_op = 'upsert'"""

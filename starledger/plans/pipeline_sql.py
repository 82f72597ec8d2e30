"""Check SQL (DuckDB) for the whole refresh job, used by tests."""

from starledger.operators.changes_sql import APPLY_LINE_CHANGES_SQL
from starledger.plans.star_sql import star_cte
from starledger.sources.export_sql import COMBINE_SOURCES_SQL, EXPORT_PARSE_ERRORS_SQL

# Changes applied to the combined line table and typed export.
_MERGED_SOURCE = "(" + APPLY_LINE_CHANGES_SQL.replace(
    "SELECT * EXCLUDE (Loaded_At) FROM retail_lines WHERE",
    "SELECT * FROM (" + COMBINE_SOURCES_SQL + ") WHERE",
) + ")"

FULL_REFRESH_SQL = star_cte(_MERGED_SOURCE) + (
    f"SELECT CAST((SELECT count(*) FROM {_MERGED_SOURCE}) AS BIGINT) AS source_rows, "
    f"CAST((SELECT count(*) FROM ({EXPORT_PARSE_ERRORS_SQL})) AS BIGINT) AS export_bad_cells, "
    "CAST((SELECT count(*) FROM clean) AS BIGINT) AS cleaned_rows, "
    "CAST((SELECT count(*) FROM fact_orders) AS BIGINT) AS fact_rows, "
    "(SELECT count(*) FROM clean) = (SELECT count(*) FROM fact_orders) AS rows_match"
)

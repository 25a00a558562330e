"""DuckDB reference query for the final output of streaming log ingestion."""

from shelfrank.plans.ingestion_sql import LINE_VALIDATION_CTES

VALID_LINES = f"""
WITH {LINE_VALIDATION_CTES}
SELECT line_id, file_name, make_timestamp(f[1]::BIGINT * 1000000) AS ts, f[2]::BIGINT AS user_id, f[3] AS product_id
FROM verdicts WHERE verdict = 'good'
"""

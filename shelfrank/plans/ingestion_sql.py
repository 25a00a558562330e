"""DuckDB reference queries for the ingestion jobs."""

from shelfrank.plans.preparation_sql import DICTIONARY_CTE, PREPARED_CTES

LINE_VALIDATION_CTES = r"""
fields AS (SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ';') AS f FROM purchase_lines),
verdicts AS (
    SELECT *,
           CASE WHEN f = [''] THEN 'blank'
                WHEN len(f) <> 3 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,10}') THEN 'bad_time'
                WHEN NOT regexp_full_match(f[2], '-?[0-9]{1,18}') THEN 'bad_user'
                WHEN f[3] = '' THEN 'no_product'
                ELSE 'good' END AS verdict
    FROM fields
)"""

LOG_FILE_AUDIT = f"""
WITH {LINE_VALIDATION_CTES}
SELECT file_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id FROM verdicts GROUP BY file_name, verdict
"""

PARSED_RATINGS = r"""
WITH lines AS (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM rating_lines),
checked AS (
    SELECT *, regexp_full_match(text, '-?[0-9]{1,18},-?[0-9]{1,18},[0-9]{1,9}(\.[0-9]+)?') AS is_good FROM lines
)
SELECT line_id, file_name, is_good,
       CASE WHEN is_good THEN split_part(text, ',', 1) END::BIGINT AS user_id,
       CASE WHEN is_good THEN split_part(text, ',', 2) END::BIGINT AS item,
       CASE WHEN is_good THEN split_part(text, ',', 3) END::FLOAT AS rating
FROM checked
"""

EXPORTED_RATINGS = f"""
WITH {PREPARED_CTES}, {DICTIONARY_CTE}
SELECT CASE WHEN ts < TIMESTAMP '2014-05-15' THEN 'train' ELSE 'test' END AS side,
       user_id, item, 1::FLOAT AS rating, product_id
FROM core JOIN dictionary USING (product_id)
"""

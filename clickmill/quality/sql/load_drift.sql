WITH loads AS (
    SELECT
        ingestion_date, column_name, count(*) AS row_count,
        count(*) FILTER (text IS NULL OR regexp_full_match(text, ' *')) AS missing_rows
    FROM bronze_events UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
    GROUP BY ALL
), compared AS (
    SELECT *, sum(missing_rows) OVER earlier AS base_missing, sum(row_count) OVER earlier AS base_rows
    FROM loads
    WINDOW earlier AS (PARTITION BY column_name ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    ingestion_date, column_name, row_count, missing_rows,
    missing_rows / row_count AS missing_share,
    base_missing / base_rows AS baseline_share,
    coalesce(10 * abs(missing_rows * base_rows - base_missing * row_count) > row_count * base_rows, false) AS drifted
FROM compared

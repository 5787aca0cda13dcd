WITH records AS (
    SELECT site, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM run_log_lines
), fields AS (
    SELECT
        *,
        list_transform(
            [record->>'start_time', record->>'end_time'],
            lambda text: CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ)))
            END
        ) AS times
    FROM records
    WHERE json_type(record->'job_name') = 'VARCHAR' AND json_type(record->'status') = 'VARCHAR'
)
SELECT
    site,
    record->>'job_name' AS job_name,
    times[1] AS start_time,
    times[2] AS end_time,
    CASE
        WHEN json_type(record->'duration_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (record->>'duration_seconds')::DOUBLE
    END AS duration_seconds,
    record->>'status' AS status,
    CASE
        WHEN json_type(record->'rows_processed') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record->>'rows_processed' AS BIGINT)
    END AS rows_processed,
    CASE WHEN json_type(record->'error_message') = 'VARCHAR' THEN record->>'error_message' END AS error_message
FROM fields
WHERE times[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, job_name, start_time ORDER BY line_no DESC) = 1

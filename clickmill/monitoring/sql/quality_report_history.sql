WITH reports AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body::JSON END AS report FROM quality_reports
), entries AS (
    SELECT *, unnest(report->'$.checks[*]') AS entry, generate_subscripts(report->'$.checks[*]', 1) AS entry_no
    FROM reports
    WHERE json_type(report->'checks') = 'ARRAY'
), checks AS (
    SELECT
        file_name,
        entry_no::INT AS entry_no,
        CASE WHEN json_type(report->'stage') = 'VARCHAR' THEN report->>'stage' END AS stage,
        CASE
            WHEN regexp_matches(report->>'generated_at', ':.*[Z+-]')
            THEN make_timestamp(epoch_us(try_cast(report->>'generated_at' AS TIMESTAMPTZ)))
            ELSE try_cast(report->>'generated_at' AS TIMESTAMP)
        END AS generated_at,
        entry->>'check' AS check_name,
        coalesce((entry->'passed')::VARCHAR = 'true', false) AS passed,
        coalesce(
            CASE WHEN json_type(entry->'actual_count') LIKE '%BIGINT' THEN try_cast(entry->>'actual_count' AS BIGINT) END,
            CASE WHEN json_type(entry->'total_rows') LIKE '%BIGINT' THEN try_cast(entry->>'total_rows' AS BIGINT) END
        ) AS checked_rows,
        CASE
            WHEN json_type(report->'overall_passed') = 'BOOLEAN' THEN (report->>'overall_passed')::BOOLEAN
        END AS stored_verdict
    FROM entries
    WHERE json_type(entry->'check') = 'VARCHAR'
)
SELECT *, bool_and(passed) OVER (PARTITION BY file_name) AS verdict FROM checks

WITH weeks AS (
    SELECT
        job_name,
        date_trunc('week', start_time)::DATE AS week_start,
        count(*) AS run_count,
        count(*) FILTER (status = 'failed') AS failures,
        list(duration_seconds ORDER BY duration_seconds) FILTER (timed) AS durations,
        sum(coalesce(rows_processed, 0)) FILTER (timed) AS row_total
    FROM (SELECT *, status = 'success' AND duration_seconds > 0 AS timed FROM ({{run_log_ingest}}))
    GROUP BY 1, 2
)
SELECT
    job_name, week_start, run_count, failures,
    failures / run_count AS failure_rate,
    durations[ceil(0.5 * len(durations))::INT] AS median_seconds,
    durations[ceil(0.95 * len(durations))::INT] AS p95_seconds,
    row_total / list_sum(durations) AS rows_per_second
FROM weeks

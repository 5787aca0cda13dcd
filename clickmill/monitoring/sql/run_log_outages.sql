WITH runs AS (
    SELECT *, count(*) FILTER (status = 'success') OVER in_time AS successes, lead(start_time) OVER in_time AS next_start
    FROM ({{run_log_ingest}})
    WHERE status IN ('success', 'failed')
    WINDOW in_time AS (PARTITION BY site, job_name ORDER BY start_time)
)
SELECT
    site,
    job_name,
    min(start_time) AS failed_at,
    count(*) AS failed_runs,
    first(error_message ORDER BY start_time) AS first_error,
    last(next_start ORDER BY start_time) AS recovered_at,
    epoch(recovered_at - failed_at) AS outage_seconds
FROM runs
WHERE status = 'failed'
GROUP BY site, job_name, successes

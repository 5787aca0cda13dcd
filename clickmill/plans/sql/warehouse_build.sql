WITH raw AS (FROM landed_events), first_step AS (SELECT count(*) AS written FROM raw)
FROM ({{step_outcomes}})

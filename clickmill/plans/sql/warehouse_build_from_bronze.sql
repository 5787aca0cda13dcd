WITH raw AS (FROM bronze_events), first_step AS (SELECT NULL::BIGINT AS written)
FROM ({{step_outcomes}})

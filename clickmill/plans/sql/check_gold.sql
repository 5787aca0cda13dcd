WITH fresh AS (
    WITH raw AS (FROM landed_events), events AS MATERIALIZED ({{clean_rows}}),
    versions AS MATERIALIZED ({{product_versions}}), facts AS MATERIALIZED ({{event_facts}}),
    silver_events AS (FROM events), users AS ({{dim_users}}), categories AS ({{dim_categories}})
    SELECT 'fresh' AS candidate, *, (SELECT count(*) FROM facts) AS own_facts FROM ({{release_violations}})
), stored AS (
    WITH users AS (FROM gold_users), categories AS (FROM gold_categories),
    versions AS (FROM gold_products), facts AS (FROM gold_facts)
    SELECT 'stored' AS candidate, *, (SELECT count(*) FROM facts) AS own_facts FROM ({{release_violations}})
), judged AS (
    SELECT *, violations = 0 AS passed,
        bool_and(violations = 0 OR check_name = 'event_key') OVER (PARTITION BY candidate) AS published
    FROM (FROM fresh UNION ALL FROM stored)
)
SELECT * EXCLUDE (own_facts),
    coalesce(arg_max(own_facts, candidate) FILTER (published) OVER (ORDER BY candidate), 0) AS live_facts
FROM judged

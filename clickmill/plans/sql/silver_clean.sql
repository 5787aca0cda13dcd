WITH raw AS (FROM bronze_events)
FROM ({{clean_rows}})

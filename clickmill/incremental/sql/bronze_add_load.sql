SELECT * FROM bronze_events WHERE ingestion_date <> DATE '2024-05-20'
UNION ALL
{{bronze_ingest}}

SELECT *, DATE '2024-05-20' AS ingestion_date FROM landed_events

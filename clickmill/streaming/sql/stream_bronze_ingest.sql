{{bronze_ingest}}

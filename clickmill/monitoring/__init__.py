"""Job monitoring: recording and analysis of run logs and data quality reports."""

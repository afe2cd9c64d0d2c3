"""Daily ETL pipeline from the feed to staging, ODS and mart, including validation and merges."""

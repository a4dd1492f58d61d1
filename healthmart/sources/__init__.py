"""Reading raw deliveries: Parquet landing tables, delimited files, staging
and the calendar date spine."""

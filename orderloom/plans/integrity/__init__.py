"""Jobs that check constraints Parquet cannot enforce, then load and publish the valid rows."""

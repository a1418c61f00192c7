"""Row-level rules for cleansing raw text and formatting reports, as native Spark expressions."""

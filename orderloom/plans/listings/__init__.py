"""Short listing queries and spot checks that answer common questions about a data directory.

Each takes `(spark, data_dir)` and demonstrates a single rule or operator.
"""

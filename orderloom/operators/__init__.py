"""Additional DataFrame operators composed from Spark's built-in ones.

All are independent of the purchase order domain and avoid sending every row of a key to one task.
"""

"""Normalize the flat staging table into suppliers, orders, lines and invoices."""

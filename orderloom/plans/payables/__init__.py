"""Accounts-payable reports on billing and on held, overdue and duplicate invoices."""

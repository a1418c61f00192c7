"""Maintenance of a stored ledger and its reports: merges, upserts, deletes and exports."""

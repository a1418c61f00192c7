"""Supplier entity resolution: record linkage, fuzzy matching, golden records and change history."""

"""Predictive models for the ledger. Each trains only on earlier rows and scores later ones."""

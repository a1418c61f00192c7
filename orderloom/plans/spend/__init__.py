"""Procurement spend analysis: monthly trends, supplier rankings, top orders and outliers."""

"""Scoring, segmentation and forecasting models fitted to the ledger with MLlib or aggregations."""

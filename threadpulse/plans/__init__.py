"""Composed jobs: the daily report, the growth snapshot store, loads and ingestion,
maintenance deletes and data set generation."""

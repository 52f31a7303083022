"""Data lake ingestion: change feeds, change data capture (CDC) and CSV exports."""

"""Data quality audits for the feeds, loads and models."""

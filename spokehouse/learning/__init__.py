"""Machine learning models trained on warehouse data and scored on held-out data."""

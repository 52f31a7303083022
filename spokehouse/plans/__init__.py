"""The warehouse models and the batch jobs that build them."""

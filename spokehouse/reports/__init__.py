"""Marts and reports over the order lines and the star schema."""

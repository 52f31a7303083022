"""Text corpus and embedding preparation for language model training.

This package builds on the library's generic operators; no other package depends on it.
"""

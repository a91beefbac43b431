"""Operators for training text: filters, near-duplicate removal, extraction and tokens."""

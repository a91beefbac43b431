"""Readers: warehouse tables, share listings, feed files and cursor tables."""

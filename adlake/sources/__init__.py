"""Landed tables, API reply decoding, the paged API reader and database helpers."""

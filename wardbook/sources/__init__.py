"""Readers and writers for extracts, CSV, fixed-width text, stored tables and shared scratch space."""

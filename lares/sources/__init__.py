"""Readers and cleaners for the delivered tables, and text writers."""

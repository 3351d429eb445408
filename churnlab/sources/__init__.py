"""Readers, cleaning of repeated rows, and writers."""

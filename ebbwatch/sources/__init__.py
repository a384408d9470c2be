"""Readers for logs and feeds, and writers for tables, predictions and intermediate results."""

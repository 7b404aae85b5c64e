"""Readers of delivery tables, staged tables and CSV files."""

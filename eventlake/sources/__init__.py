"""Readers: stored tables, landed CSV files and raw CSV text."""

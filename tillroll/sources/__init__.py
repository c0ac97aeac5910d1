"""Readers and writers for archives, workbooks, CSV files, databases and stored tables."""

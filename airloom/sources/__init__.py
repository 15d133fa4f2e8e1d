"""Readers and writers: source schemas, delimited text, spreadsheet exports and incremental tables."""

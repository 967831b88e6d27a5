"""Readers and writers: recorded tables, tab-separated files, HTTP fetching."""

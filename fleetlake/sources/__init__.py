"""Readers and writers: bronze tables, landed NDJSON objects and managed tables."""

"""Readers and writers: raw tables, files, seeds, API payloads, tables."""

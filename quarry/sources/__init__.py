"""Readers and writers: raw CSV-field tables, landed article files, sales tables, JSON Lines and CSV sinks."""

"""Readers for the project tables, delimited files and word lists, and file sinks."""

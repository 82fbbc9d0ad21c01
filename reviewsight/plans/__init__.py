"""Whole jobs and per-query runners over a folder of project tables."""

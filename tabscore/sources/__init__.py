"""Readers and writers: typed tables, raw CSV lines, model files and job settings."""

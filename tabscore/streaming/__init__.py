"""Structured Streaming jobs over the search-request log and the document change feed."""

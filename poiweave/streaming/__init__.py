"""Incremental landing of API pages with Structured Streaming."""

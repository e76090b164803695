"""Structured Streaming jobs: log ingest, interactions, trending counts, error alerts, watch lists."""

"""Structured Streaming jobs: landing, cursors, replicas and monitors."""

"""Structured Streaming jobs: message events to Bronze and arriving report files to all layers."""

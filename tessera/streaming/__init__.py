"""Structured Streaming jobs that keep tables current as inputs arrive."""

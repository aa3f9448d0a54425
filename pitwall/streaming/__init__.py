"""Structured Streaming jobs that keep the bar table and the mart current."""

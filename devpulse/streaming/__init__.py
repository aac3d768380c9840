"""Structured Streaming jobs that keep the daily metrics and health gauges current."""

"""Readers and writers: the event archive, side tables, curated tables, CSV and models."""

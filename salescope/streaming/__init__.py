"""Structured Streaming jobs that keep the clean table and the monthly revenue table current."""

"""Structured Streaming versions of the loads and reach counters."""

"""Structured Streaming consumers for the sale log and charge requests."""

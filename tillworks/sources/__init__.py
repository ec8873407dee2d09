"""Readers for the shop's tables, database, event log and delivered files."""

"""Readers for landed tables, payloads, CSV files and pages."""

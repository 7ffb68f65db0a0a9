"""Readers for the event tables and for raw CSV exports."""

"""Sinks: target tables, incremental and keyed loads, and CSV exports."""

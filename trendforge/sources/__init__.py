"""Scans and sinks: event logs, data-folder tables, stored results, landed archive files."""

"""Typed table scans, table writes and report exports."""

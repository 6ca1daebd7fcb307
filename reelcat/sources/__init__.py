"""Typed scans, file exports and HTML page parsing."""

"""Typed table loaders, file and database scans, sinks and stored tables."""

"""Schemas, readers and writers for ride events, raw ride files, text feeds and zones."""

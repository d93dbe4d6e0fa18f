"""Readers with fixed schemas, parsers with quarantines, and writers."""

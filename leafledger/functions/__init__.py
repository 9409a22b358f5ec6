"""Shared column expressions, using only built-in Spark functions (no Python UDFs)."""

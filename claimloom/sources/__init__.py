"""Readers and writers for tables and message topics."""

"""Readers and writers for tables and topics."""

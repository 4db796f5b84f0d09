"""Sinks for exported points: remote databases, tables, files and topics."""

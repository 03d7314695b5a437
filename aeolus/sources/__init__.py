"""Readers and writers for the tables, files and topics the jobs use."""

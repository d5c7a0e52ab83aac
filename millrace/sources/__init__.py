"""Readers and writers for logs, topics and stored tables."""

"""Readers of the relational tables and of raw access log files."""

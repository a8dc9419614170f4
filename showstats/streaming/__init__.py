"""Incremental upkeep of daily results from sources read as streams."""

"""Column-level building blocks: days, log fields, identities and JSON."""

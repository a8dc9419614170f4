"""Query plans: log parsing, per-day metrics, histories, reports and sinks."""

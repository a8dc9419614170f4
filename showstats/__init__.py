"""Daily statistics of a live-streaming product, computed with Spark.

Reads show, game, gift, payment, user and device tables plus web access logs,
and produces per-day metrics about hosts, shows, games, gifts, top-ups and
users, one row per day in ``daily_statistics``.
"""

__all__ = ["spec", "schemas"]

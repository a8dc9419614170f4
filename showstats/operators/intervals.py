"""Interval containment between shows and game rounds of the same room.

A round g lies inside a show s when ``g.room_id = s.rid``,
``g.game_start >= s.start_time`` and ``g.game_end <= s.close_time`` (both
bounds inclusive; a null never matches).

A plain equi-join on the room would compare every show of a busy room with
every round of that room in one task. Both operators here split each room
into fixed time buckets so the work per task follows the rooms' activity per
bucket, not their whole history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, bucket_hours: int) -> Column:
    """Index of the ``bucket_hours``-wide bucket holding a wall-clock timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    hours = F.unix_date(F.to_date(col)).cast("long") * 24 + F.hour(col)
    return F.floor(hours / F.lit(bucket_hours)).cast("long")


def in_buckets(rows: DataFrame, room: str, start: str, end: str, occupied: DataFrame, bucket_hours: int) -> DataFrame:
    """Each row once for every bucket ``_b`` from start to end that may hold a row of the other side.

    Intervals of up to a week take all their buckets. Longer ones, such as a
    show that was closed years later by mistake, take only buckets of their room
    that are occupied, so their length does not matter.
    """
    held = rows.withColumns({"_first": time_bucket(start, bucket_hours), "_last": time_bucket(end, bucket_hours)})
    long = (F.col("_last") - F.col("_first")) * bucket_hours > 7 * 24
    short = held.where(~long).withColumn("_b", F.explode(F.sequence("_first", "_last")))
    met = held.where(long).join(occupied.toDF(room, "_b").distinct(), room).where("_b between _first and _last")
    return short.unionByName(met).drop("_first", "_last")


def containment_pairs(shows: DataFrame, games: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Every (show, round) pair with the round wholly inside the show.

    Repeated rows on either side multiply the pairs. Pairs split in two
    disjoint kinds, each an equi-join on (room, bucket) plus the bounds:

    * ``game_start <= close_time``: the round starts inside the show, so the
      show is spread over the buckets it spans and the round sits in the
      bucket of its start;
    * ``game_start > close_time``: only possible for a round that ends before
      it starts; such a round is spread over the buckets between its end and
      its start and the show sits in the bucket of its close.
    """
    s = shows.where(F.col("rid").isNotNull() & F.col("start_time").isNotNull() & F.col("close_time").isNotNull())
    g = games.where(F.col("room_id").isNotNull() & F.col("game_start").isNotNull() & F.col("game_end").isNotNull())

    rounds = g.select("room_id", time_bucket("game_start", bucket_hours))
    spread_shows = in_buckets(s.where(F.col("close_time") >= F.col("start_time")), "rid", "start_time", "close_time", rounds, bucket_hours)
    start_games = g.withColumn("_b", time_bucket("game_start", bucket_hours))
    inside = spread_shows.join(
        start_games,
        (spread_shows["rid"] == start_games["room_id"])
        & (spread_shows["_b"] == start_games["_b"])
        & (start_games["game_start"] >= spread_shows["start_time"])
        & (start_games["game_start"] <= spread_shows["close_time"])
        & (start_games["game_end"] <= spread_shows["close_time"]),
    )

    closes = s.select("rid", time_bucket("close_time", bucket_hours))
    backwards = in_buckets(g.where(F.col("game_end") < F.col("game_start")), "room_id", "game_end", "game_start", closes, bucket_hours)
    close_shows = s.withColumn("_b", time_bucket("close_time", bucket_hours))
    after = close_shows.join(
        backwards,
        (close_shows["rid"] == backwards["room_id"])
        & (close_shows["_b"] == backwards["_b"])
        & (backwards["game_start"] > close_shows["close_time"])
        & (backwards["game_start"] >= close_shows["start_time"])
        & (backwards["game_end"] <= close_shows["close_time"]),
    )

    cols = ["rid", "start_time", "close_time", "type", "game_start", "game_end", "game_id"]
    return inside.select(*cols).unionByName(after.select(*cols))


def events_inside(shows: DataFrame, events: DataFrame, room: str, at: str, bucket_hours: int = 1) -> DataFrame:
    """Every (show, event) pair of one room with the event's time from the show's start to its close."""
    held = events.where(F.col(room).isNotNull() & F.col(at).isNotNull()).withColumnRenamed(room, "rid")
    held = held.withColumn("_b", time_bucket(at, bucket_hours))
    spread = in_buckets(shows.where("close_time >= start_time"), "rid", "start_time", "close_time", held.select("rid", "_b"), bucket_hours)
    return spread.join(held, ["rid", "_b"]).where(F.col(at).between(F.col("start_time"), F.col("close_time"))).drop("_b")


def count_below(values: np.ndarray, first: np.ndarray, stop: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of values[first:stop] are below the limit, for each first, stop and limit.

    The values' ranks are dealt by one bit after another, highest first, while
    each range is followed to where its part with the limit's bits went.
    """
    ordered = np.sort(values)
    rank, limit = np.searchsorted(ordered, values), np.searchsorted(ordered, limits)
    found = np.zeros(len(first), dtype=np.int64)
    for bit in reversed(range(len(values).bit_length())):
        low = (rank >> bit) & 1 == 0
        lows = np.concatenate(([0], np.cumsum(low)))
        a, b, high = lows[first], lows[stop], (limit >> bit) & 1 == 1
        found += np.where(high, b - a, 0)
        first, stop = np.where(high, lows[-1] + first - a, a), np.where(high, lows[-1] + stop - b, b)
        rank = np.concatenate((rank[low], rank[~low]))
    return found


def _starts(table: pa.Table) -> np.ndarray:
    """Whether each row opens a new room or bucket."""
    room, bucket = table["rid"].to_numpy(), table["_b"].to_numpy()
    return np.concatenate(([True], (room[1:] != room[:-1]) | (bucket[1:] != bucket[:-1])))


def _whole_buckets(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Tables of about so many rows from sorted batches; no room's bucket is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(_starts(table))[-1])
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def totals_inside(
    shows: DataFrame, events: DataFrame, room: str, at: str, who: str, values: dict[str, Column], bucket_hours: int = 24
) -> DataFrame:
    """Per show the events of its room from its start to its close: ``events``, distinct ``who`` and sums of values.

    Shows are distinct (rid, start_time, close_time) rows; those without events
    may be missing. Values are whole numbers; what one show adds up in a bucket
    has to fit 64 bits. No pairs are formed, so busy rooms with many shows at a
    time cost no more than others: rooms are cut into time buckets, a show visits
    the buckets that it spans, and sums are differences of running totals. A
    sender counts at their first event inside the show, the one whose event
    before it, if any, lies before the show's start.
    """
    before = Window.partitionBy("rid", "_who").orderBy("_at")
    held = events.where(F.col(room).isNotNull() & F.col(at).isNotNull()).select(
        F.col(room).alias("rid"), F.col(at).alias("_at"), F.col(who).alias("_who"), *(v.cast("long").alias(k) for k, v in values.items())
    )
    held = held.withColumn("_b", time_bucket("_at", bucket_hours))
    spread = in_buckets(shows.where("close_time >= start_time"), "rid", "start_time", "close_time", held.select("rid", "_b"), bucket_hours)
    told = held.select(
        "rid", "_b", "_at", F.lag("_at").over(before).alias("_before"), F.col("_who").isNotNull().alias("_known"), *values
    )
    both = told.unionByName(spread.select("rid", "_b", "start_time", "close_time"), allowMissingColumns=True)
    names, width = ["events", who, *values], bucket_hours * 3_600_000_000
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            key = np.cumsum(_starts(table)) * (width + 1)
            show = table["start_time"].is_valid().to_numpy()
            origin = table["_b"].to_numpy() * width

            def column(name: str, rows: np.ndarray, empty: int = 0) -> np.ndarray:
                return table[name].cast(pa.int64()).fill_null(empty).to_numpy()[rows]

            since, until = column("start_time", show), column("close_time", show)
            place = key[~show] + column("_at", ~show) - origin[~show]
            first = np.searchsorted(place, key[show] + np.maximum(since - origin[show], 0))
            stop = np.searchsorted(place, key[show] + np.minimum(until - origin[show], width - 1), side="right")
            earlier = np.where(table["_known"].fill_null(False).to_numpy()[~show], column("_before", ~show, least), most)
            totals = [stop - first, count_below(earlier, first, stop, since)]
            for name in names[2:]:
                running = np.concatenate(([0], np.cumsum(column(name, ~show))))
                totals.append(running[stop] - running[first])
            spans = table.select(["rid", "start_time", "close_time"]).filter(pa.array(show))
            for name, total in zip(names, totals):
                spans = spans.append_column(name, pa.array(total, pa.int64()))
            yield from spans.to_batches()

    schema = "rid long, start_time timestamp_ntz, close_time timestamp_ntz, " + ", ".join(f"{n} long" for n in names)
    parts = both.repartition("rid", "_b").sortWithinPartitions("rid", "_b", "_at").mapInArrow(summed, schema)
    return parts.groupBy("rid", "start_time", "close_time").agg(*(F.sum(F.col(n).cast("decimal(28,0)")).alias(n) for n in names))


def flag_shows_with_game(shows: DataFrame, games: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Each show row with ``has_game``: true when some round of its room lies inside it.

    No pairs are built. With ``M(r, t)`` the smallest ``game_end`` of room r's
    rounds starting at or after t, a show contains a round exactly when
    ``M(rid, start_time) <= close_time``. ``M`` is the smaller of a running
    minimum inside the show's (room, bucket) and the minimum over the room's
    later buckets, which is a window over one row per (room, bucket).
    """
    ev_games = games.where(
        F.col("room_id").isNotNull() & F.col("game_start").isNotNull() & F.col("game_end").isNotNull()
    ).select(
        F.col("room_id").alias("_room"), F.col("game_start").alias("_t"), F.lit(0).alias("_kind"),
        F.col("game_end").alias("_end"),
        F.lit(None).cast("long").alias("rid"), F.lit(None).cast("timestamp_ntz").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("close_time"), F.lit(None).cast("string").alias("type"),
    )
    ev_shows = shows.select(
        F.col("rid").alias("_room"), F.col("start_time").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_end"),
        "rid", "start_time", "close_time", "type",
    )
    events = ev_games.unionByName(ev_shows).withColumn("_b", time_bucket("_t", bucket_hours))

    # Rounds at the same instant as a show start come first, so they count.
    within = Window.partitionBy("_room", "_b").orderBy(F.col("_t").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = events.where(F.col("_room").isNotNull() & F.col("_t").isNotNull()).withColumn(
        "_min_here", F.min("_end").over(within)
    )

    per_bucket = events.where(F.col("_room").isNotNull() & F.col("_t").isNotNull()).groupBy("_room", "_b").agg(
        F.min("_end").alias("_bucket_min")
    )
    later = Window.partitionBy("_room").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_room", "_b", F.min("_bucket_min").over(later).alias("_min_later"))

    flagged = (
        ranked.where(F.col("_kind") == 1)
        .join(per_bucket, ["_room", "_b"], "left")
        .select(
            "rid", "start_time", "close_time", "type",
            F.coalesce(F.least("_min_here", "_min_later") <= F.col("close_time"), F.lit(False)).alias("has_game"),
        )
    )
    # Shows with a null room or start never match; keep them, unflagged.
    unmatched = shows.where(F.col("rid").isNull() | F.col("start_time").isNull()).select(
        "rid", "start_time", "close_time", "type", F.lit(False).alias("has_game")
    )
    return flagged.unionByName(unmatched)


def shows_sharing_a_game(shows: DataFrame, games: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Show rows whose (start_time, rid) equals that of some show that contains a round.

    Each kept row appears as often as in ``shows``: the matching pairs are made
    distinct and then used as a left semi join, so a repeated pair neither
    multiplies nor drops rows.
    """
    pairs = (
        flag_shows_with_game(shows, games, bucket_hours)
        .where("has_game")
        .select("start_time", "rid")
        .distinct()
    )
    return shows.join(pairs, ["start_time", "rid"], "left_semi").select("rid", "start_time", "close_time", "type")

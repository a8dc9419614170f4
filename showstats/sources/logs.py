"""Raw access log files.

Each web server keeps its logs in its own folder: the live file ``access.log``
and rotated archives ``access.log-YYYYMMDD.gz`` (the newest archive may still be
uncompressed). The folder layout is ``<root>/<host>/<file>``.

Two stores expose the same interface, a DataFrame of raw lines
``(host, file, line_no, line)`` plus the list of files:

* :class:`DirectoryLogStore` reads the files themselves. Spark picks the codec
  per file from its name, so gzip and plain files are one input.
* :class:`TableLogStore` wraps lines already landed in a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.spec import LOG_BASE_NAME

FILES_SCHEMA = T.StructType([T.StructField("host", T.StringType()), T.StructField("file", T.StringType())])


def read_log_lines(spark: SparkSession, paths: list[str], live_name: str = LOG_BASE_NAME) -> DataFrame:
    """Read log files into ``(host, file, line_no, line)``; host is the parent folder.

    ``line_no`` is the 1-based position of the line in its file, blank lines
    included. Plain files may be split across tasks, so the number is the
    position within the split plus the line count of the file's earlier
    splits; the per-split counts form a small table (one row per split) that
    is broadcast back. No shuffle of the lines themselves is needed.

    The last line of a live file is left out while it has no line feed: it is
    still being written, and a later read finds it whole.
    """
    if not paths:
        return spark.createDataFrame([], "host string, file string, line_no bigint, line string")
    # Only a line feed ends a line: a carriage return belongs to the text.
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("seq"),
    )
    splits = raw.groupBy("path", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("held"),
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # With a line feed after each line, a live file would be longer than it is if its last line lacks one.
    file = Window.partitionBy("path")
    unfinished = F.col("path").endswith(f"/{live_name}") & (F.sum("bytes").over(file) > F.col("held"))
    splits = splits.select("path", "block", "first_seq", "before", F.when(unfinished, F.sum("n").over(file)).alias("cut"))
    # One row per file split (files plus total bytes over the split size), so
    # it is broadcast, which keeps the lines from shuffling.
    lines = raw.join(F.broadcast(splits), ["path", "block"])
    parts = F.split(F.col("path"), "/")
    numbered = lines.select(
        F.element_at(parts, -2).alias("host"),
        F.element_at(parts, -1).alias("file"),
        (F.col("seq") - F.col("first_seq") + F.col("before") + F.lit(1)).alias("line_no"),
        "line", "cut",
    )
    return numbered.where(F.col("cut").isNull() | (F.col("line_no") < F.col("cut"))).drop("cut")


class LogStore:
    """Raw access log lines and the files that hold them."""

    def lines(self) -> DataFrame:
        raise NotImplementedError

    def files(self, names: list[str] | None = None) -> DataFrame:
        """``(host, file)`` of all files, or of those with the given names."""
        raise NotImplementedError

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Lines of the given ``(host, file)`` pairs only."""
        raise NotImplementedError


class TableLogStore(LogStore):
    """Lines already landed as a table ``(host, file, line_no, line)``."""

    def __init__(self, lines: DataFrame, base_name: str = LOG_BASE_NAME):
        self._lines = lines.select("host", "file", "line_no", "line")
        self.base_name = base_name

    def lines(self) -> DataFrame:
        return self._lines

    def files(self, names: list[str] | None = None) -> DataFrame:
        named = F.col("file").isin(names) if names else F.col("file").startswith(self.base_name)
        return self._lines.where(named).select("host", "file").distinct()

    def lines_of(self, files: DataFrame) -> DataFrame:
        return self._lines.join(files.select("host", "file"), ["host", "file"], "left_semi")


class DirectoryLogStore(LogStore):
    """Log files under ``<root>/<host>/``, plain or gzip, named ``<base>*``."""

    def __init__(self, spark: SparkSession, root: str, base_name: str = LOG_BASE_NAME):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_name = base_name

    def paths(self) -> list[str]:
        """Every file of every host whose name starts with the base name (listing only)."""
        try:
            listed = self.spark.read.text(f"{self.root}/*/{self.base_name}*").inputFiles()
        except Exception as err:  # an empty store has nothing to list
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return []
            raise
        return sorted(listed)

    def files(self, names: list[str] | None = None) -> DataFrame:
        rows = [tuple(p.rstrip("/").split("/")[-2:]) for p in self.paths()]
        return self.spark.createDataFrame([r for r in rows if not names or r[1] in names], FILES_SCHEMA)

    def lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.paths(), self.base_name)

    def lines_of(self, files: DataFrame) -> DataFrame:
        # The chosen file names are metadata (one row per file); only those
        # paths are handed to the reader, so other files are never opened.
        wanted = {(r["host"], r["file"]) for r in files.select("host", "file").collect()}
        paths = [p for p in self.paths() if tuple(p.rstrip("/").split("/")[-2:]) in wanted]
        return read_log_lines(self.spark, paths, self.base_name)


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per (host, file): the number of non-blank lines, repeats counted."""
    from showstats.functions.logfields import is_blank

    return lines.where(~is_blank("line")).groupBy("host", "file").agg(F.count(F.lit(1)).alias("lines"))


def archive_day(file: str | F.Column, base_name: str = LOG_BASE_NAME) -> F.Column:
    """The rotation day of an archive named ``<base>-YYYYMMDD.gz``; null for any other name."""
    col = F.col(file) if isinstance(file, str) else file
    pattern = "^" + base_name.replace(".", "\\.") + "-([0-9]{8})\\.gz$"
    digits = F.regexp_extract(col, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def archive_days(files: DataFrame, base_name: str = LOG_BASE_NAME) -> DataFrame:
    """Per host, its file names and the set of its archive days: one row per host.

    Each row holds one entry per file the host keeps, so its size follows the
    number of files, never the number of lines.
    """
    return files.groupBy("host").agg(
        F.collect_set("file").alias("names"),
        F.collect_set(archive_day("file", base_name)).alias("adays"),
    )


def names_for_day(day: dt.date, base_name: str = LOG_BASE_NAME) -> list[str]:
    """The only file names that can hold a day's lines: its archive, the next day's, and the live file."""
    return [base_name, *(f"{base_name}-{day + dt.timedelta(days=k):%Y%m%d}.gz" for k in (0, 1))]


def day_files(files: DataFrame, day=None, base_name: str = LOG_BASE_NAME) -> DataFrame:
    """The files that can hold a report day's lines, per host.

    Archive A(D) ends a few minutes into day D+1's rotation, so day D's lines
    are in A(D) plus the start of the next file: A(D+1) when it exists, else the
    live file. Without A(D), read the live file and A(D+1) when it exists.
    Only ``.gz`` names count as archives.

    The report days are ``day`` when given, else every day from each host's
    earliest to latest archive day. The file list is read once and grouped by
    host; the choice is then made within each host's row. Returns
    ``(host, report_day, file)``.
    """
    per_host = archive_days(files, base_name)
    if day is not None:
        days = per_host.withColumn("report_day", F.lit(day).cast("date"))
    else:
        span = F.sequence(F.array_min("adays"), F.array_max("adays"))
        days = per_host.where(F.size("adays") > 0).withColumn("report_day", F.explode(span))
    has_cur = F.array_contains("adays", F.col("report_day"))
    has_next = F.array_contains("adays", F.date_add("report_day", 1))
    name = F.concat(F.lit(base_name + "-"), F.date_format(F.col("report_day"), "yyyyMMdd"), F.lit(".gz"))
    next_name = F.concat(F.lit(base_name + "-"), F.date_format(F.date_add("report_day", 1), "yyyyMMdd"), F.lit(".gz"))
    candidates = F.array(
        F.when(has_cur, name),
        F.when(has_next, next_name),
        F.when(~has_cur | ~has_next, F.lit(base_name)),
    )
    # The live file is chosen by rule; keep only files that exist.
    chosen = F.filter(candidates, lambda f: f.isNotNull() & F.array_contains(F.col("names"), f))
    return days.select("host", "report_day", F.explode(chosen).alias("file"))


def chosen_for_own_day(log: DataFrame, files: DataFrame, base_name: str = LOG_BASE_NAME) -> DataFrame:
    """Flag each log line with ``chosen``: its file is one :func:`day_files` picks for the line's own day.

    The same rule as :func:`day_files`, applied per line: a line of day D in
    file F counts when F is A(D), or A(D+1) when it exists, or the live file
    when A(D) or A(D+1) is missing. Only the archive list is joined, so no
    calendar of days is needed. Callers pass lines already reduced to
    distinct (host, file, day, ...) rows.
    """
    archives = files.select("host", archive_day("file", base_name).alias("aday")).where(F.col("aday").isNotNull())
    # Archive A(X) tells day X that A(D) exists and day X-1 that A(D+1) does:
    # one pass over the file list gives both flags per (host, day).
    marks = archives.select("host", F.explode(F.array(
        F.struct(F.col("aday").alias("log_date"), F.lit(True).alias("cur"), F.lit(False).alias("nxt")),
        F.struct(F.date_sub("aday", 1).alias("log_date"), F.lit(False).alias("cur"), F.lit(True).alias("nxt")),
    )).alias("m")).select("host", "m.*")
    flags = marks.groupBy("host", "log_date").agg(F.bool_or("cur").alias("_has_cur"), F.bool_or("nxt").alias("_has_next"))
    # One row per archive day and host; the join strategy is left to adaptive execution.
    joined = log.join(flags, ["host", "log_date"], "left")
    has_cur = F.coalesce(F.col("_has_cur"), F.lit(False))
    has_next = F.coalesce(F.col("_has_next"), F.lit(False))
    name = F.concat(F.lit(base_name + "-"), F.date_format("log_date", "yyyyMMdd"), F.lit(".gz"))
    next_name = F.concat(F.lit(base_name + "-"), F.date_format(F.date_add("log_date", 1), "yyyyMMdd"), F.lit(".gz"))
    chosen = (
        (has_cur & (F.col("file") == name))
        | (has_next & (F.col("file") == next_name))
        | (~(has_cur & has_next) & (F.col("file") == F.lit(base_name)))
    )
    return joined.withColumn("chosen", chosen).drop("_has_cur", "_has_next")

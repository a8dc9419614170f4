"""From raw log lines to a typed access log, with bad lines kept apart.

A non-blank line is valid when its fourth field is a real time in the form
``[dd/MMM/yyyy:HH:mm:ss``; other non-blank lines are quarantined instead of
failing the run. Blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.functions import logfields as lf
from showstats.schemas import LOG_FIELDS
from showstats.spec import DEFAULT_SPEC, ReportSpec

KEY = ["host", "file", "line_no"]
SOURCE_KEY = ["host", "origin", "line_no"]
LOG_COLUMNS = [
    "host", "file", "line_no", "ip_addr", "bar", "remote_user", "log_time", "timezone", "request",
    "status", "body_size", "http_referrer", "user_agent", "forwarded", "log_date",
]


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their eleven text fields; ``time`` is the raw fourth field."""
    nonblank = lines.where(~lf.is_blank("line"))
    with_fields = nonblank.select(
        "host", "file", "line_no", "line", lf.split_fields("line").alias("_f"), lf.has_nul("line").alias("_nul")
    )
    # A one-element generator keeps the split in its own operator: filters on
    # the fields stay above it instead of being pushed below with the regex
    # copied into them, so each line is split exactly once.
    fenced = with_fields.select("host", "file", "line_no", "line", "_nul", F.explode(F.array("_f")).alias("_g"))
    return fenced.select("host", "file", "line_no", "line", *lf.field_columns(F.col("_g"), F.col("_nul")))


SCAN_COLUMNS = [
    "host", "file", "line_no", "ip_addr", "bar", "remote_user", "time_text", "timezone", "request", "status",
    "body_size", "http_referrer", "user_agent", "forwarded",
]


def scan_fields(lines: DataFrame) -> DataFrame:
    """Every non-blank line, valid or not, as eleven text fields; ``time_text`` is not parsed."""
    return split_lines(lines).withColumnRenamed("time", "time_text").select(*SCAN_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with fields, ``log_time`` (null when invalid) and ``log_date``."""
    fields = split_lines(lines)
    timed = fields.withColumn("log_time", lf.parse_log_time("time"))
    return timed.withColumn("log_date", F.to_date("log_time"))


def valid_log(lines: DataFrame) -> DataFrame:
    """The typed access log: one row per valid line, repeats kept."""
    return parse_lines(lines).where(F.col("log_time").isNotNull()).select(*LOG_COLUMNS)


def quarantined(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be parsed, with their raw text."""
    return parse_lines(lines).where(F.col("log_time").isNull()).select("host", "file", "line_no", "line")


def successful(log: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines whose status text is exactly the success status."""
    return log.where(F.col("status") == F.lit(spec.success_status))


def request_prefix(log: DataFrame, prefix: str) -> DataFrame:
    """Lines whose request starts with a literal prefix; null requests never match."""
    return log.where(lf.starts_with("request", prefix))


def request_pattern(log: DataFrame, pattern: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Successful lines whose request matches a regex anchored at its start."""
    return successful(log, spec).where(lf.matches_anchored("request", pattern))


def auth_events(log: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Successful registration and login requests, labelled ``reg`` or ``login``."""
    kind = (
        F.when(lf.starts_with("request", spec.reg_user_prefix), F.lit("reg"))
        .when(lf.starts_with("request", spec.login_prefix), F.lit("login"))
    )
    return (
        successful(log, spec)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("host", "file", "line_no", "log_time", "remote_user", "log_date", "kind")
    )


REPORT_COLUMNS = ["host", "file", "line_no", "log_time", "remote_user", "request", "status", "log_date"]


def _set_apart() -> list[F.Column]:
    """What a parsed line keeps for the quarantine and for telling log files apart."""
    return [F.when(F.col("log_time").isNull(), F.col("line")).alias("line"), F.xxhash64("line_no", "line").alias("mark")]


def parse_apart(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """The valid log with the columns that reports read; bad lines go to the quarantine table.

    Every line is parsed once, into a table in the shared working folder that
    feeds both. Bad lines that the quarantine holds already are not added again.
    """
    from showstats.plans.sinks import pinned

    kept = pinned(parse_lines(lines).select(*REPORT_COLUMNS, *_set_apart()))
    _quarantine(spark, with_origin(kept), quarantine_path)
    return kept.where("log_time is not null").select(*REPORT_COLUMNS)


def with_origin(parsed: DataFrame) -> DataFrame:
    """Add ``origin``, which identifies a log file by its content instead of its name.

    The live file's name is used again after each rotation, and its lines return
    under an archive's name. What stays is the file's first valid line, with its
    time and number; a file that grows keeps it, and files that open with the same
    banner differ in it. A live file without a valid line is left for a later run,
    when it has one; an archive without any is known by its name.
    """
    place = F.struct("line_no", "mark")
    first = parsed.groupBy("host", "file").agg(F.min(F.when(F.col("log_time").isNotNull(), place)).alias("valid"), F.min(place).alias("any"))
    first = first.where(F.col("valid").isNotNull() | (F.col("file") != DEFAULT_SPEC.log_base_name))
    origin = F.coalesce("valid.mark", F.xxhash64("file", "any.mark"))
    return parsed.join(F.broadcast(first.select("host", "file", origin.alias("origin"))), ["host", "file"])  # one row per file


def _quarantine(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    from showstats.plans.sinks import read_or_empty

    bad = parsed.where("log_time is null").select(*KEY, "line", "origin")
    stored = read_or_empty(spark, path, bad.schema)
    if stored is not None:
        bad = bad.join(stored.select(*SOURCE_KEY), SOURCE_KEY, "left_anti")
    bad.write.mode("append").parquet(path)


def ingest(spark: SparkSession, lines: DataFrame, log_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Append parsed lines to a log table partitioned by ``log_date`` and bad lines to a quarantine table.

    A line is known by its host, its file's origin (see :func:`with_origin`) and
    its number. Ingesting a file again adds nothing, a live file that grew adds
    its new lines, a rotated file that returns as an archive adds what was not
    read before, and the new live file's lines are all new. As files are read from
    their start, one number per file tells how far: the last line stored. Each line
    is parsed once and not shuffled, and stored lines are read only for the days
    being written. Returns the two tables as stored.
    """
    from showstats.plans.sinks import pinned, read_or_empty

    parsed = with_origin(pinned(parse_lines(lines).select(*LOG_COLUMNS, *_set_apart())))
    good = parsed.where(F.col("log_time").isNotNull()).select(*LOG_COLUMNS, "origin")
    stored = read_or_empty(spark, log_path, good.schema)
    if stored is not None:
        days = good.select("log_date").distinct()
        known = stored.join(F.broadcast(days), "log_date", "left_semi").groupBy("host", "origin").agg(F.max("line_no").alias("_read"))
        good = good.join(F.broadcast(known), ["host", "origin"], "left").where("_read is null or line_no > _read").select(*good.columns)
    good.write.mode("append").partitionBy("log_date").parquet(log_path)
    _quarantine(spark, parsed, quarantine_path)
    return (
        spark.read.schema(good.schema).parquet(log_path).select(*LOG_COLUMNS),
        read_quarantine(spark, quarantine_path),
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines that could not be parsed."""
    return spark.read.parquet(path).select(*KEY, "line")

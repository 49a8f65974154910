"""Streaming versions of the duration histogram, hourly starts, running pick
totals, first-seen deduplication and the landing-feed ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenastat import functions as AF
from arenastat.operators.dedupe import earliest_stored
from arenastat.plans.activity import daily_pick_counts_from, duration_histogram, running_totals
from arenastat.plans.common import in_continents, with_start
from arenastat.plans.feed import base_rows, feed_rows, merge_rows
from arenastat.sources.feed import accepted_rows, parsed_lines, rejected_lines
from arenastat.sources.tables import MATCH_SCHEMA
from arenastat.sources.versioned import read_latest_version, version_path

# Records ingested more than this long after their end instant are set aside.
LATE_AFTER_HOURS = 48

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source)
    )


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _version_writer(output: str, transform=None):
    """foreachBatch sink writing each batch's complete result as version ``batch_id`` of ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform is not None else batch
        result.write.mode("overwrite").parquet(version_path(output, batch_id))

    return write


# ---- duration histogram ------------------------------------------------------


def start_duration_histogram(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the per-cohort duration histogram current; counts live in the checkpoint's state store."""
    counts = duration_histogram(file_stream(spark, source, MATCH_SCHEMA, files_per_batch))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_version_writer(output))
    return _start(writer, checkpoint, available_now, interval)


def read_duration_histogram(spark: SparkSession, output: str) -> DataFrame:
    """The histogram as of the last completed batch."""
    return read_latest_version(spark, output)


# ---- hourly starts with late records set aside --------------------------------


def _hourly_rows(stream: DataFrame) -> DataFrame:
    started = with_start(in_continents(stream))
    lateness = (F.unix_micros("ingested_at") - F.unix_micros(AF.end_utc("end_time"))) / F.lit(3_600_000_000.0)
    return started.select(
        "match_id",
        "source_file",
        "ingested_at",
        "continent",
        "start_local",
        # From date and hour: truncating would pass through the session's time zone.
        F.timestamp_add("HOUR", F.hour("start_local"), F.to_date("start_local").cast("timestamp_ntz")).alias("window_start"),
        lateness.alias("lateness_hours"),
    )


def start_hourly_starts(
    spark: SparkSession, source: str, checkpoint: str, output: str, late_output: str,
    available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 1,
    late_after_hours: float = LATE_AFTER_HOURS,
) -> list[StreamingQuery]:
    """Count starts per continent and local clock hour; rows stored too late go to ``late_output``.

    Two queries share the source: an aggregate whose counts live in the state
    store, and an append of late rows through the exactly-once file sink.
    """
    rows = _hourly_rows(file_stream(spark, source, MATCH_SCHEMA, files_per_batch))
    late = F.col("lateness_hours") > late_after_hours
    counts = rows.filter(~late).groupBy("continent", "window_start").agg(F.count(F.lit(1)).alias("n"))
    q1 = _start(
        counts.writeStream.outputMode("complete").foreachBatch(_version_writer(output)),
        f"{checkpoint.rstrip('/')}/counts", available_now, interval,
    )
    q2 = _start(
        rows.filter(late).writeStream.outputMode("append").format("parquet").option("path", late_output),
        f"{checkpoint.rstrip('/')}/late", available_now, interval,
    )
    return [q1, q2]


def read_hourly_starts(spark: SparkSession, output: str) -> DataFrame:
    """Starts per continent and local clock hour as of the last completed batch."""
    return read_latest_version(spark, output)


def read_late_starts(spark: SparkSession, late_output: str) -> DataFrame:
    """The rows set aside as stored too late, with their lateness in hours."""
    return spark.read.parquet(late_output)


# ---- running pick totals ---------------------------------------------------------


def start_running_pick_totals(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Maintain running pick totals; late records update the daily counts of their own (past) dates.

    The state store holds daily counts per cohort, date and champion (bounded
    by calendar and roster); each batch recomputes the carried totals from
    them, so a late pick raises the totals of its date and every later one.
    """
    daily = daily_pick_counts_from(file_stream(spark, source, MATCH_SCHEMA, files_per_batch))
    writer = daily.writeStream.outputMode("complete").foreachBatch(_version_writer(output, running_totals))
    return _start(writer, checkpoint, available_now, interval)


def read_running_pick_totals(spark: SparkSession, output: str) -> DataFrame:
    """Running pick totals as of the last completed batch."""
    return read_latest_version(spark, output)


# ---- first copy of every match ----------------------------------------------------

def start_first_seen_matches(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Add the first copy of each match_id to ``output``.

    Within a batch the copy with the earliest storage time (then smallest file) wins. Matches that an earlier batch
    has stored are left out by a join with the stored ids. Batch ``N`` always replaces folder ``batch_id=N`` and looks
    only at the batches before it, so a batch that is repeated after a stop gives the same rows.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        firsts = earliest_stored(batch)
        if batch_id:
            before = read_first_seen_matches(spark, output, with_batch=True).filter(F.col("batch_id") < batch_id)
            firsts = firsts.join(before.select("match_id"), "match_id", "left_anti").select(*MATCH_SCHEMA.names)
        firsts.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = file_stream(spark, source, MATCH_SCHEMA, files_per_batch).writeStream.foreachBatch(add)
    return _start(writer, checkpoint, available_now, interval)


def read_first_seen_matches(spark: SparkSession, output: str, with_batch: bool = False) -> DataFrame:
    """The first copies stored so far, with the ``batch_id`` that added each if asked for."""
    schema = T.StructType([*MATCH_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(output)
    return rows if with_batch else rows.drop("batch_id")


# ---- landing feed ingest ------------------------------------------------------------


def start_feed_ingest(
    spark: SparkSession, source: str, checkpoint: str, changes: str, quarantine: str,
    available_now: bool = True, interval: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Validate arriving landing lines; accepted rows and rejects land in per-batch folders.

    Writing batch ``N`` always replaces folder ``batch_id=N``, so a batch that
    is replayed after a stop is applied exactly once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch)
        accepted_rows(parsed).write.mode("overwrite").parquet(f"{changes.rstrip('/')}/batch_id={batch_id}")
        rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")

    writer = file_stream(spark, source, FEED_SCHEMA, files_per_batch).writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now, interval)


def read_ingested_matches(spark: SparkSession, match_log: DataFrame, changes: str) -> DataFrame:
    """The match table as of the last applied batch: stored matches merged with every accepted feed row."""
    applied = spark.read.parquet(changes).drop("batch_id")
    return merge_rows(base_rows(match_log), feed_rows(applied))


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every rejected landing line applied so far, with its reason."""
    return spark.read.parquet(quarantine).drop("batch_id")

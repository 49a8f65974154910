"""Table readers.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Raw crawls are JSON lines, one nested match object per line, read with a fixed
schema so that no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WARD_FRAME = T.StructType(
    [
        T.StructField("startTime", T.DoubleType()),
        T.StructField("endTime", T.DoubleType()),
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
    ]
)

# The match fields as the crawler writes them. Ids, codes, coordinates and the
# length are text: the JSON reader accepts 7 and "7" alike for a string field and
# keeps "1800.50" verbatim, while a numeric field would reject quoted numbers.
MATCH_JSON_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("queue_type", T.StringType()),
        T.StructField("map_id", T.StringType()),
        T.StructField("length", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("champion_ids", T.ArrayType(T.StringType())),
        T.StructField(
            "banned_champions",
            T.ArrayType(T.StructType([T.StructField("championID", T.StringType())])),
        ),
        T.StructField("data", T.StructType([T.StructField("wardFrames", T.ArrayType(WARD_FRAME))])),
    ]
)

# The stored match log: the crawl fields plus where and when each line was stored.
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [f for f in MATCH_JSON_SCHEMA.fields if f.name != "match_id"]
)

MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``tables`` (``<tables>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_match_log(spark: SparkSession, tables: str) -> DataFrame:
    """The stored match log, one row per stored line (repeats included)."""
    return read_table(spark, tables, "match_log").select(*MATCH_COLUMNS)


def parse_matches(df: DataFrame, column: str = "value") -> DataFrame:
    """Parse a column of match JSON text into the match fields, keeping the other columns.

    Note that parsing from a column rewrites numeric text of JSON numbers
    (``12.50`` becomes ``"12.5"``); compare coordinates as numbers.
    """
    others = [c for c in df.columns if c != column]
    parsed = df.select(*others, F.from_json(F.col(column), MATCH_JSON_SCHEMA).alias("_m"))
    return parsed.select(*others, *[F.col(f"_m.{f.name}").alias(f.name) for f in MATCH_JSON_SCHEMA.fields])


def read_matches_json(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read match JSON lines below ``path``, nested folders included.

    With ``strict`` a malformed line fails the job (``FAILFAST``); otherwise it
    becomes a row of NULLs (``PERMISSIVE``) that every analysis then drops.
    """
    return (
        spark.read.schema(MATCH_JSON_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .json(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as a Parquet table (refusing to overwrite by default); the committer marks it complete."""
    df.write.mode(mode).parquet(path)

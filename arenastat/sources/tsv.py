"""Tab-separated exports: headerless lines, no quoting, one folder per group.

Each output is a Spark write, so a finished folder carries the committer's
``_SUCCESS`` marker and a failed write leaves none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def order_for_export(df: DataFrame, groups: Sequence[str], keys: Sequence[str | Column]) -> DataFrame:
    """Rows range-partitioned and sorted by group then key, so files read in name order are in key order.

    Text keys sort bytewise ("100" before "11"), numbers numerically. The sort
    is distributed: no group has to fit in one task.
    """
    order = [*groups, *keys]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    order_by: Sequence[str | Column] = (),
) -> None:
    """Write one text line per row, in ``column=value`` folders per ``partition_by``.

    With ``order_by``, lines follow that key within each folder. The default
    mode refuses to overwrite an existing output.
    """
    if order_by:
        df = order_for_export(df, partition_by, order_by)
    out = df.select(*partition_by, line.alias("value"))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def tsv_line(*cols: str | Column) -> Column:
    """Join columns with tabs, as text."""
    return F.concat_ws("\t", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    order_by: Sequence[str | Column] = (),
) -> None:
    """Write ``columns`` as headerless ``a TAB b`` lines, one folder per ``partition_by`` value."""
    write_lines(df, path, tsv_line(*columns), partition_by, mode, order_by)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless, unquoted tab-separated folders with the caller's names and types.

    Folder names of the form ``column=value`` become columns; give them in
    ``schema`` to fix their types (otherwise they are inferred).
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("quote", "")
        .option("header", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )

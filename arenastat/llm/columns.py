"""Adding columns that Python computes inside tasks, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bytes of rows handled at once, unless a single row is longer.
SLICE_BYTES = 500_000


def send(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send a value to every executor; the function that is returned gives it to tasks.

    The value is pickled here, together with the code of its classes, and read once by each Python worker.
    Spark's own broadcast names the classes only, which fails where workers cannot import this package.
    """
    sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def received() -> Any:
        held = sent.value
        if "pickled" in held:
            held["value"] = cloudpickle.loads(held.pop("pickled"))
        return held["value"]

    return received


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into parts of about `SLICE_BYTES`; a longer row gets a part of its own."""
    for batch in batches:
        step = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
        for row in range(0, batch.num_rows, step):
            yield batch.slice(row, step)


def add_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], kinds: dict[str, T.DataType]
) -> DataFrame:
    """Add the columns that `compute` returns for each slice of rows; columns of those names are replaced."""
    kept = [f for f in df.schema.fields if f.name not in kinds]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = compute(part)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names), *(made[n] for n in kinds)], names=[*names, *kinds]
            )

    return df.mapInArrow(run, T.StructType([*kept, *(T.StructField(n, k) for n, k in kinds.items())]))

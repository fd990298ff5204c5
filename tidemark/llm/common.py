"""Helpers the corpus operators share: staged tables, Arrow batches of texts, per-worker state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_checkpoint_dir

_STATE: dict = {}
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 16_000_000,
}


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then depend on stored files, not on the tasks that made them, so a lost executor
    costs one task and not the whole lineage; and a result used twice is computed once.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_worker(key: object, make: Callable[[], object]) -> object:
    """Build an object once per Python worker. Only the last is kept, as workers outlive a stage."""
    if key not in _STATE:
        _STATE.clear()
        _STATE[key] = make()
    return _STATE[key]


def short_batches(df: DataFrame) -> DataFrame:
    """The table itself, after limiting the session's Arrow batches in rows and bytes: texts can be long."""
    conf = df.sparkSession.conf
    for key, most in BATCH_LIMITS.items():
        value = conf.get(key).rstrip("b")
        if not (value.isdigit() and 0 < int(value) <= most):
            conf.set(key, str(most))
    return df


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns the output columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = fn(batch) if batch.num_rows else None
            if columns is not None:
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

    return short_batches(df).mapInArrow(run, schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until no column of the table has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_batch_column(df: DataFrame, name: str, fn: Callable[[pa.RecordBatch], list[dict]], schema: str) -> DataFrame:
    """The table with one more struct column, which ``fn`` makes for the rows of each Arrow batch."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructField, StructType

    made = StructType.fromDDL(schema)
    kind, out = to_arrow_type(made), StructType([*df.schema.fields, StructField(name, made)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fields = [*batch.schema, pa.field(name, kind)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fn(batch), kind)], schema=pa.schema(fields))

    return short_batches(df).mapInArrow(run, out)


def rows_one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as dictionaries, of which only one exists at a time."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]

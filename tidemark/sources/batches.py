"""Scraper batch files: reading their lines and writing raw records back as lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import collapse_ws

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


def scan_batches(spark: SparkSession, folder: str, glob: str = "listings_*.csv") -> DataFrame:
    """Lines of the batch files in ``folder`` as (source_file, line_no, value).

    A batch file is one scraper run, so each file is read whole and split into numbered
    lines; the file, not the line, is the unit of parallelism.
    """
    files = (
        spark.read.option("wholetext", "true").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("_metadata.file_path").alias("source_file"), "value")
    )
    parts = F.split(F.col("value"), r"\r?\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    parts = F.when(F.get(parts, F.size(parts) - 1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select("source_file", F.posexplode(parts).alias("pos", "value"))
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def record_lines(records: DataFrame) -> DataFrame:
    """One tab-joined line per raw record: time, title, URL, description, fields, final tab.

    Whitespace inside each value is collapsed, so a description with line breaks cannot
    split a record in two.
    """
    ts = F.date_format("datetime", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    fields = F.transform(F.coalesce(F.col("fields"), F.array().cast("array<string>")), lambda f: collapse_ws(f))
    parts = F.concat(
        F.array(ts, collapse_ws(F.col("title")), collapse_ws(F.col("url")), collapse_ws(F.col("description"))),
        fields,
    )
    return records.select(F.concat(F.array_join(parts, "\t"), F.lit("\t")).alias("value"))


def write_raw_batch(records: DataFrame, folder: str, run: str) -> list[str]:
    """Write the records as the raw batch files of one scraper run and return their paths.

    The lines are dealt by size, so a small run gives one file and a large one as many as it needs.
    Each task writes its own file into a staging folder made for this call; then they are moved
    into place, the first as ``folder/listings_<run>.csv``, the others with a number of five digits
    after the run, and the staging folder is removed.
    ``run`` is the run's digits (date and run number, e.g. '2020090701').
    """
    if not run.isdigit():
        raise ValueError("run must be digits, e.g. 2020090701")
    spark = records.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging = f"{folder.rstrip('/')}/_staging-{run}-{uuid.uuid4().hex[:8]}"
    record_lines(records).hint("rebalance").write.mode("error").text(staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(staging_path) if st.getPath().getName().startswith("part-")]
    parts.sort(key=lambda part: part.getName())
    names = [f"listings_{run}{k:05d}.csv" if k else f"listings_{run}.csv" for k in range(len(parts))]
    targets = [jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}") for name in names]
    for target in targets:
        if fs.exists(target):
            raise FileExistsError(str(target))
    for part, target in zip(parts, targets, strict=True):
        if not fs.rename(part, target):
            raise OSError(f"{part} could not be moved to {target}")
    fs.delete(staging_path, True)
    return [str(target) for target in targets]

"""Declared schemas of the warehouse tables and raw inputs, and their scans.

Schemas are declared, never inferred, so a drifting file fails loudly instead of changing
column types under the jobs. Scans are lazy: filters and projections applied later reach
the Parquet reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import csv
import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
    T.TimestampType(), T.DateType(), T.BooleanType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Descriptive columns shared by the property table and the legacy flat file.
PROPERTY_ATTRIBUTES = [
    ("address", S), ("loc_bin", S), ("postal", S), ("street", S), ("city", S), ("unit", S),
    ("postal_first", S), ("postal_last", S), ("postal_city", S), ("peninsula", S), ("url", S),
    ("description", S), ("mls_no", L), ("pid", L), ("list_date", DT), ("assessment", L),
    ("assessment_year", I), ("condo_fee", L), ("type", S), ("style", S), ("building_style", S),
    ("bedrooms", I), ("bathrooms", I), ("sqft_mla", I), ("sqft_tla", I), ("building_age", I),
    ("parcel_size", D), ("lot_size", S), ("garage", B), ("garage_type", S), ("heating", S),
    ("land_features", S), ("water", S), ("sewer", S), ("foundation", S), ("basement", S),
    ("driveway", S), ("fuel_type", S), ("utilities", S), ("features", S), ("roof", S),
    ("flooring", S), ("waterfront", S), ("rental_equipment", S), ("exterior", S),
    ("school_elem", S), ("school_jrhigh", S), ("school_high", S), ("agent", S),
    ("compliments_of", S), ("listing_size", S),
]

GEOCODE_RESULT = [
    ("lat", D), ("lon", D), ("osm_id", L), ("place_id", L), ("osm_type", S),
    ("osm_importance", D), ("osm_displayname", S),
]
GEOCODE_RESULT_COLUMNS = [n for n, _ in GEOCODE_RESULT]

SCHEMAS: dict[str, T.StructType] = {
    "property_records": _schema(("prop_id", L), ("last_update", TS), *PROPERTY_ATTRIBUTES, ("source_file", S)),
    "listing_updates": _schema(
        ("update_id", L), ("prop_id", L), ("datetime", TS), ("status", S), ("price", L),
        ("days_on_market", I), ("source_file", S),
    ),
    "geocodes": _schema(("address", S), *GEOCODE_RESULT),
    "gazetteer": _schema(("query", S), ("rank", I), *GEOCODE_RESULT),
    "postal_codes": _schema(
        ("postal_code", S), ("place_name", S), ("fsa_province", I), ("latitude", D), ("longitude", D),
    ),
    "word_sentiments": _schema(("word", S), ("sentiment", S)),
    "scrape_lines": _schema(("source_file", S), ("line_no", I), ("value", S)),
    "listing_pages": _schema(("url", S), ("fetched_at", TS), ("html", S)),
    "index_pages": _schema(("url", S), ("fetched_at", TS), ("html", S)),
    "fetch_failures": _schema(("url", S), ("failed_on", DT), ("reason", S)),
    "legacy_history": _schema(
        *PROPERTY_ATTRIBUTES, ("datetime", TS), ("status", S), ("price", L), ("days_on_market", I),
        *GEOCODE_RESULT,
    ),
}

UPDATE_COLUMNS = [f.name for f in SCHEMAS["listing_updates"].fields]
PROPERTY_COLUMNS = [f.name for f in SCHEMAS["property_records"].fields]
GEOCODE_COLUMNS = [f.name for f in SCHEMAS["geocodes"].fields]

# The keys of the three stored tables.
TABLE_KEYS = {"property_records": "prop_id", "listing_updates": "update_id", "geocodes": "address"}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: a Parquet file or folder named after it."""
    return os.path.join(data_dir, f"{name}.parquet")


VERSIONS = "versions"
COMMITTED = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    """The file system a path lies on, and the path as that system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, data_dir: str, pattern: str = "") -> list[int]:
    fs, p = file_system(spark, os.path.join(data_dir, VERSIONS, "*", pattern) if pattern else os.path.join(data_dir, VERSIONS, "*"))
    found = [f.getPath() for f in fs.globStatus(p) or []]
    return sorted((int((f.getParent() if pattern else f).getName()) for f in found), reverse=True)


def version_path(data_dir: str, version: int, name: str) -> str:
    return os.path.join(data_dir, VERSIONS, f"{version:06d}", name)


def current_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the rows of a stored table are now: its newest committed version, else its first location."""
    for version in _versions(spark, data_dir, COMMITTED):
        path = version_path(data_dir, version, f"{name}.parquet")
        if path_exists(spark, path):
            return path
    return table_path(data_dir, name)


def replace_tables(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> None:
    """Replace whole stored tables, all at one moment.

    The new rows are written beside the old ones. Creating one marker file then makes them
    current, so a reader sees all of the old tables or all of the new, and a job that stops before
    that has changed nothing. One job may write to a folder at a time. Old versions are kept.
    """
    version = max(_versions(spark, data_dir), default=0) + 1
    for name, rows in tables.items():
        rows.write.mode("error").parquet(version_path(data_dir, version, f"{name}.parquet"))
    fs, marker = file_system(spark, version_path(data_dir, version, COMMITTED))
    if not fs.createNewFile(marker):
        raise RuntimeError(f"another job committed version {version} of {data_dir}")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(current_path(spark, data_dir, name))


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The columns that a table's files really hold; ``scan_table`` fills absent ones with NULL."""
    return spark.read.parquet(current_path(spark, data_dir, name)).columns


class Tables:
    """Lazy handles on the tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Text-heavy inputs (raw lines, HTML pages) cost far more per row than they weigh on
    disk; a table stored as one large row group would otherwise be parsed by one task.
    Inputs that already span enough partitions are returned as they are, so a large scan
    is never reshuffled.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n)


def snake_case(name: str) -> str:
    """'FSA-Province' -> 'fsa_province', 'Place Name' -> 'place_name'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


CSV_OPTIONS = {
    "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _header_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The first line of each CSV file under ``path``, with the files that begin with it."""
    jvm = spark.sparkContext._jvm
    fs, p = file_system(spark, path)
    found: dict[str, list[str]] = {}
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or not status.getLen():
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
        try:
            line = (reader.readLine() or "").removeprefix("\ufeff")
        finally:
            reader.close()
        found.setdefault(line, []).append(status.getPath().toString())
    return found


def _typed(name: str, kind: T.DataType) -> Column:
    """The text as its declared type; empty text is NULL, and a value that doesn't fit stops the job."""
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if kind == S:
        return text.alias(name)
    message = F.concat(F.lit(f"{name} can't hold the value "), text)
    return F.coalesce(text.try_cast(kind), F.when(text.isNotNull(), F.raise_error(message).cast(kind))).alias(name)


def scan_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header line as the rows of a declared table, altering nothing.

    Columns are matched by name after the header is put in snake case, so files may order them
    differently. Quoted text keeps its commas, quotes (written twice), backslashes, line breaks and
    outer spaces. Raises ``ValueError`` if a file lacks a column, has one that the table
    doesn't know, or names one twice; a value of another type stops the job that reads it. Quoted
    line breaks keep a file from being split, so each is read by one task.
    """
    wanted = [f.name for f in SCHEMAS[name].fields]
    parts = []
    for line, files in sorted(_header_lines(spark, path).items()):
        columns = [snake_case(c) for c in next(csv.reader([line]), [])]
        if sorted(columns) != sorted(wanted):
            missing, unknown = sorted(set(wanted) - set(columns)), sorted(set(columns) - set(wanted))
            raise ValueError(f"{files[0]}: missing columns {missing}, unknown {unknown}, {len(columns)} in all for {len(wanted)}")
        text = T.StructType([T.StructField(c, S) for c in columns])
        raw = spark.read.schema(text).options(header="true", enforceSchema="true", mode="FAILFAST", **CSV_OPTIONS).csv(files)
        parts.append(raw.select(*[_typed(f.name, f.dataType) for f in SCHEMAS[name].fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SCHEMAS[name])

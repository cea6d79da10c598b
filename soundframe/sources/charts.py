"""The chart feed: one row per chart appearance as delivered, in arrival order."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CHART_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("track", StringType()),
        StructField("date", DateType()),
        StructField("country", StringType()),
        StructField("uri", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

REQUIRED = ("position", "track")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, header)``: the first line of every text file under ``path`` that has one.

    It is found by its place alone, so no task has to sort or keep the text of its lines.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min("place").alias("place"))
    return lines.join(F.broadcast(first), ["file_path", "place"]).select("file_path", F.col("value").alias("header"))


def read_csv_by_name(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of all CSV files under ``path`` as text, each taken by the name in its file's header.

    Files may order their columns differently; a column that a file lacks is NULL, others are ignored.
    Names are compared without case and outer spaces. Quoted text may hold commas, backslashes and doubled
    quotes; spaces stay and empty text is NULL. Fields can't hold line breaks, so large files are split.

    A first pass takes the header of every file, then files with equal headers are read together.
    """
    groups = file_headers(spark, path).groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()
    absent = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))

    def load(header: str, files: list[str]) -> DataFrame:
        names = [name.strip().lower() for name in next(csv.reader([header.lstrip("\ufeff")]))]
        # Files are read by position, since headers may hold empty or repeated names.
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).csv([unquote(f) for f in files], header=True, quote='"', escape='"', enforceSchema=True)
        value = lambda c: F.nullif(F.col(f"c{names.index(c)}"), F.lit("")) if c in names else F.lit(None).cast("string")
        return rows.select(*(value(c).alias(c) for c in columns))

    return reduce(DataFrame.unionByName, (load(row["header"], row["files"]) for row in groups), absent)


def read_chart_entries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the chart feed by column name with declared types.

    Columns other than ``position`` and ``track`` may be missing. CSV files may each have a layout of
    their own (see :func:`read_csv_by_name`); a value that does not parse becomes NULL.
    """
    if fmt == "csv":
        raw = read_csv_by_name(spark, path, CHART_SCHEMA.fieldNames())
        return raw.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CHART_SCHEMA))
    raw = spark.read.format(fmt).load(path)

    def column(field: StructField) -> Column:
        if field.name not in raw.columns and field.name not in REQUIRED:
            return F.lit(None).cast(field.dataType).alias(field.name)
        return F.col(field.name).cast(field.dataType).alias(field.name)

    return raw.select(*map(column, CHART_SCHEMA))


def clean_chart_entries(charts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned entries: ``position`` and ``track`` (plus any ``keep`` columns) of rows where
    both are present. Other columns are dropped first, so their nulls cost no row; repeated
    rows stay as often as they occur."""
    return charts.select("position", "track", *keep).where(
        F.col("position").isNotNull() & F.col("track").isNotNull()
    )

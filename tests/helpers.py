"""Small hand-built inputs shaped like the typed catalogue and the chart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from soundframe.sources.catalogue import FLAG_COLUMNS, NUMERIC_FEATURES, TEXT_COLUMNS

TYPED_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [StructField(c, StringType()) for c in TEXT_COLUMNS]
    + [StructField("release_date", DateType()), StructField("popularity", DoubleType())]
    + [StructField(c, IntegerType()) for c in FLAG_COLUMNS]
    + [StructField(c, DoubleType()) for c in NUMERIC_FEATURES]
)


def typed_catalogue(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Typed catalogue rows; unspecified features default to 1.0, flags to 0, text to NULL."""
    out = []
    for r in rows:
        full = {c: 1.0 for c in NUMERIC_FEATURES}
        full.update({c: 0 for c in FLAG_COLUMNS})
        full.update(r)
        out.append(tuple(full.get(f.name) for f in TYPED_SCHEMA.fields))
    return spark.createDataFrame(out, TYPED_SCHEMA)

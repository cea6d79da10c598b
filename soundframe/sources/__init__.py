"""Typed loaders for the three input tables."""

from soundframe.sources.catalogue import (
    FLAG_COLUMNS,
    NUMERIC_FEATURES,
    SENTIMENT_COLUMNS,
    SOUND_FEATURES,
    TEXT_COLUMNS,
    TYPED_CATALOGUE_SQL,
    normalise_names,
    read_catalogue,
    type_catalogue,
    typed_catalogue,
    write_table,
)
from soundframe.sources.charts import (
    CHART_SCHEMA,
    clean_chart_entries,
    read_chart_entries,
)
from soundframe.sources.lookups import read_lookups
from soundframe.sources.paths import table_path

__all__ = [
    "CHART_SCHEMA",
    "FLAG_COLUMNS",
    "NUMERIC_FEATURES",
    "SENTIMENT_COLUMNS",
    "SOUND_FEATURES",
    "TEXT_COLUMNS",
    "TYPED_CATALOGUE_SQL",
    "clean_chart_entries",
    "normalise_names",
    "read_catalogue",
    "read_chart_entries",
    "read_lookups",
    "table_path",
    "type_catalogue",
    "typed_catalogue",
    "write_table",
]

"""Column expressions shared by the loaders and operators."""

from soundframe.functions.parsing import (
    decade_of,
    fold_case,
    nan_to_null,
    parse_day,
    parse_decimal,
    parse_flag,
)
from soundframe.functions.sampling import keyed_fraction, keyed_sample
from soundframe.functions.vectors import cosine, dot, norm

__all__ = [
    "cosine",
    "decade_of",
    "dot",
    "fold_case",
    "keyed_fraction",
    "keyed_sample",
    "nan_to_null",
    "norm",
    "parse_day",
    "parse_decimal",
    "parse_flag",
]

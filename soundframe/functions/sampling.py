"""Reproducible keyed sampling.

A row is drawn when a hash of ``"<seed>:<key>"`` falls below the fraction. Unlike
``DataFrame.sample`` the draw depends only on the key, never on partitioning or order,
so reruns, retries and other engines select the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_fraction(seed: str | int, *keys: str | Column) -> Column:
    """The first 8 hex digits of md5(``"<seed>:" + key``) over 2^32, a number in [0, 1).

    Several keys are joined with ``:``.
    """
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def keyed_sample(df: DataFrame, fraction: float, seed: str | int, key: str = "row_id") -> DataFrame:
    """Rows whose keyed fraction is below ``fraction`` (a Bernoulli draw without replacement)."""
    return df.where(keyed_fraction(seed, key) < fraction)

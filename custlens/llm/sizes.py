"""Leaving out listed rows, by a join that fits the length of the list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.joins import broadcast_if_small


def without(df: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are not in the list; null keys match null keys."""
    renamed = listed.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    match = F.lit(True)
    for key in keys:
        match &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    return df.join(broadcast_if_small(renamed), match, "left_anti")

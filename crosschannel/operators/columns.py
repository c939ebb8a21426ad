"""Projections and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.functions.metrics import any_positive


def rename_columns(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Select and name columns in one projection: ``{output name: input column or expression}``.

    Renaming in a single ``select`` matters when an output name is also an input name with another
    meaning, such as a group's name becoming ``campaign_name``.
    """
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def pad_columns(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add constant text columns for levels a channel lacks (``'n/a'``, ``'N/A'``, ``''``)."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def filter_active(df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Rows where any of ``metrics`` is above zero; zero, negative and NULL metrics are inactive."""
    return df.where(any_positive(list(metrics)))

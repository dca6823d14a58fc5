"""Helpers for result columns that are costly to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(frame: DataFrame, keep: Sequence[Column | str], values: Sequence[Column | str]) -> DataFrame:
    """``keep`` and ``values``, such that filters on ``values`` use the computed columns.

    The optimizer moves a filter below a plain projection by repeating the
    whole expression in it. It does not do so for generated columns.
    """
    return frame.select(*keep, F.inline(F.array(F.struct(*values))))

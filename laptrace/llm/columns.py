"""Keep a caller's columns apart from those an operator works with, whatever their names are."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = "in_"


def set_aside(docs: DataFrame) -> list[Column]:
    """All columns of ``docs`` under names of their own; the optimizer still drops unused ones."""
    return [F.col(f"`{c}`").alias(_PREFIX + c) for c in docs.columns]


def restored(docs: DataFrame, replaced: Iterable[str] = ()) -> list[Column]:
    """The columns that ``set_aside`` kept, under their old names, without those that are ``replaced``."""
    return [F.col(f"`{_PREFIX}{c}`").alias(c) for c in docs.columns if c not in set(replaced)]

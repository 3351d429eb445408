"""Cleaning of exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def stripped(text: Column) -> Column:
    """The text without white space of any kind (tabs, no-break spaces, ...) around it."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def number(text: Column) -> Column:
    """The number that the text spells in digits; anything else gives null."""
    plain = stripped(text)
    return F.when(plain.rlike(NUMBER), plain.try_cast("double"))

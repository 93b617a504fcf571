"""File names of statements and their converted outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemint.functions.text import _col

CONVERTED_SUFFIX = "_converted.csv"


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def stem(name) -> Column:
    """Drop the last extension, ignoring leading dots (``.xlsx`` stays)."""
    return F.regexp_replace(_col(name), r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")


def output_name(path) -> Column:
    """Converted CSV name: base name without extension plus '_converted.csv'."""
    return F.concat(stem(base_name(path)), F.lit(CONVERTED_SUFFIX))

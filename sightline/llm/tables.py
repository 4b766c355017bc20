"""Helpers shared by the text operators: stored intermediate tables, row keys and word columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import fresh_table_path
from sightline.sources.tables import write_table

LETTER_DIGIT_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared output folder and read it back.

    Later stages then restart from the written files if an executor is lost, and the planner knows the
    table's true size, so it broadcasts it only when it is small.
    """
    return write_table(df, fresh_table_path(df.sparkSession, name))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own content: rows that agree in ``columns`` share it, nulls included."""
    return F.xxhash64(*[F.col(c) for c in columns])


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, gap: str = LETTER_DIGIT_GAP) -> Column:
    """The lower-cased words of ``text`` between matches of ``gap``; null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), gap), "")

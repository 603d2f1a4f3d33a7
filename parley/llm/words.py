"""Words as Spark expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACES)) != ""

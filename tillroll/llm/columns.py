"""Column expressions for splitting texts into words, shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_PLAIN = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def spaced_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; NULL has none."""
    return F.array_remove(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_PLAIN), ""
    )


def beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` next to ``row``, a struct of all columns of ``docs``.

    Keeping the caller's columns in one struct leaves every other name free.
    """
    return docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))

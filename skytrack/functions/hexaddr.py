"""Aircraft addresses: normalization and parsing as 24-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(c: Column) -> Column:
    """Upper-cased address; other characters are kept as landed."""
    return F.upper(c)


def parse(c: Column) -> Column:
    """Numeric value of one to six hex digits and nothing else, else null."""
    return F.when(c.rlike(r"\A[0-9A-Fa-f]{1,6}\z"), F.conv(c, 16, 10).cast("long"))

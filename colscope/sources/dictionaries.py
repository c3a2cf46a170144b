"""Term dictionaries for semantic labels.

Dictionaries come as lines ``(label, line_no, term)``.  Terms are trimmed
of white space and empty ones dropped; case is kept, so the similarity
scorer decides case-insensitivity on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def trim_term(c):
    return F.regexp_replace(c, _WS, "")


def read_dictionaries(terms: DataFrame) -> DataFrame:
    """One row per distinct (label, trimmed term) with its number of lines."""
    t = terms.select("label", trim_term(F.col("term")).alias("term")).where(F.col("term") != "")
    return t.groupBy("label", "term").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))

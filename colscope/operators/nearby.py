"""Counting points around places on the globe.

Latitudes and longitudes become points in space, which has no poles and no date
line.  Space is cut in cubes as wide as the search radius, so what lies near a
place is in its own cube or one of the 26 around it: an ordinary join on the cube,
checked by distance.  Points at one position count as one row with a
number, so an address with very many complaints is never one task's.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.types import is_real_text, trimmed

EARTH_RADIUS = 6_371_000.0
_AXES = ("x", "y", "z")


def degrees(text: Column, limit: int) -> Column:
    """A text or number as degrees from ``-limit`` to ``limit``, else NULL."""
    number = F.transform(F.array(trimmed(text.cast("string"))), lambda t: F.when(
        is_real_text(t), F.regexp_replace(t, "_", "").try_cast("double")))
    return F.get(F.filter(number, lambda x: x.between(-limit, limit)), F.lit(0))


def located(rows: DataFrame) -> DataFrame:
    """Rows whose ``latitude`` and ``longitude`` are numbers in range, as doubles."""
    return (rows.withColumn("latitude", degrees(F.col("latitude"), 90))
            .withColumn("longitude", degrees(F.col("longitude"), 180))
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def _in_space(rows: DataFrame, prefix: str) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return rows.select("*", *[(EARTH_RADIUS * c).alias(prefix + a) for a, c in zip(_AXES, (x, y, z))])


def count_nearby(places: DataFrame, keys: list[str], points: DataFrame, metres: float) -> DataFrame:
    """``keys`` of every place with ``n``, the number of points at most ``metres`` away.

    Rows of either frame that aren't on the globe don't count; ``keys`` tell the
    places apart.  Distance runs along the great circle.
    """
    straight = 2 * EARTH_RADIUS * math.sin(metres / 2 / EARTH_RADIUS)

    def cube(prefix: str, shift: tuple[str, str, str] | None = None) -> list[Column]:
        return [(F.floor(F.col(prefix + a) / metres) + (F.col(shift[i]) if shift else 0)).alias(f"cube_{a}")
                for i, a in enumerate(_AXES)]

    # texts are counted before they are read as numbers, once each; asking for n keeps the order
    heaps = points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    heaps = _in_space(located(heaps.withColumn("latitude", F.when(F.col("n") > 0, F.col("latitude")))
                              .withColumn("longitude", F.when(F.col("n") > 0, F.col("longitude")))), "p")
    heaps = heaps.select("n", "px", "py", "pz", *cube("p"))
    places = located(places)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = (_in_space(places, "b").select(*keys, "bx", "by", "bz", F.explode(steps).alias("i"))
              .select("*", F.explode(steps).alias("j")).select("*", F.explode(steps).alias("k"))
              .select(*keys, "bx", "by", "bz", *cube("b", ("i", "j", "k"))))
    apart = sum(((F.col("b" + a) - F.col("p" + a)) * (F.col("b" + a) - F.col("p" + a)) for a in _AXES), F.lit(0.0))
    counts = (around.join(heaps, [f"cube_{a}" for a in _AXES]).where(apart <= straight * straight)
              .groupBy(*keys).agg(F.sum("n").alias("n")))
    return (places.select(*keys).join(counts, keys, "left")
            .select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n")))

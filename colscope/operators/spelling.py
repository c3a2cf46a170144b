"""Spellings of one value, gathered under its most frequent form.

Two forms are one edit apart if removing one character from each at the same place
leaves the same text, or removing one from the longer leaves the shorter.  So every form
lists its texts with one character removed, and equal texts meet in an ordinary
group: no two forms are ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.session import stored

#: Forms with fewer characters, or with digits, have no misspellings: an edit gives another value.
LEAST_CHARACTERS = 5


def plain_form(value: Column) -> Column:
    """Lower case, without outer white space and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(value), r"(?U)[\s\x1c-\x1f]+", " "))


def _hash(*texts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", *texts).cast("binary")))


def one_edit_links(forms: DataFrame) -> DataFrame:
    """``(a, b)`` links that connect all ``node`` whose ``form`` is one edit apart within one ``column``.

    Forms that differ in the character at one place are all linked to one of them.
    Only hashes of the texts are shuffled, and once: place 0 stands for the whole form.
    """
    long = forms.where(F.col("column").isNotNull() & (F.length("form") >= LEAST_CHARACTERS) & ~F.col("form").rlike("[0-9]"))
    texts = F.transform(F.sequence(F.lit(0), F.length("form")), lambda i: F.struct(
        i.alias("place"), _hash(F.col("column"), F.concat(F.substring("form", F.lit(1), i - 1),
                                                          F.substring("form", i + 1, F.length("form")))).alias("rest")))
    whole = F.max(F.when(F.col("place") == 0, F.col("node"))).over(Window.partitionBy("rest"))
    return (long.select("node", F.explode(texts).alias("t")).select("node", "t.*").repartition("rest")
            .withColumn("replaced", F.min("node").over(Window.partitionBy("rest", "place")))
            .withColumn("inserted", whole)
            .select(F.col("node").alias("a"), F.explode(F.array("replaced", "inserted")).alias("b")).where("a != b"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)``: the smallest node that each linked node reaches.

    Every round takes the smallest group among the neighbours and then that
    group's own group, so distances shrink by half; rounds are written, and only
    the number of changes comes back.
    """
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
                     .select("node", F.least("node", "group").alias("group")), "groups")
    while True:
        near = (links.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("group").alias("near")))
        nearer = groups.join(near, "node").select("node", F.col("group").alias("before"), F.least("group", "near").alias("via"))
        after = stored(nearer.join(groups.select(F.col("node").alias("via"), "group"), "via")
                        .select("node", F.least("via", "group").alias("group"), "before"), "groups")
        groups = after.select("node", "group")
        if after.where("group != before").isEmpty():
            return groups


def merged_spellings(vc: DataFrame, key: str) -> DataFrame:
    """Value counts with the ``canonical_value`` and ``group_cells`` of each value's spellings.

    Forms joined by single edits, directly or through others, are one group.
    The most frequent value stands for it, of equally frequent ones the first by code points.
    """
    form = plain_form(F.col("value"))
    node = _hash(F.col(key), form)
    vc = vc.select(key, "value", "freq", node.alias("node"), form.alias("form"))
    groups = linked_groups(one_edit_links(vc.select(F.col(key).alias("column"), "form", "node").distinct()))
    vc = vc.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = F.min(F.struct((-F.col("freq")).alias("freq"), F.col("value").alias("canonical_value")))
    merged = vc.groupBy("group").agg(first["canonical_value"].alias("canonical_value"), F.sum("freq").alias("group_cells"))
    return vc.join(merged, "group").select(key, "value", "freq", "canonical_value", "group_cells")

"""Exact duplicates between an immutable snapshot and a new batch of documents.

The snapshot keeps one row per text digest and, per bucket of digests, a
binary fuse filter.  Digests of the new batch are screened by the filters; only
the positives are looked up in the snapshot.  Duplicates inside the new batch
are grouped apart.  Documents with equal digests are duplicates once their
texts prove equal byte for byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.fuse_filter import FuseFilter
from colscope.llm.tables import written
from colscope.session import ship_package

#: Digests per filter on average, and of the batch that meet one filter.
FILTER_KEYS = 50_000


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: smallest ``doc_id`` and number of documents."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def build_filters(known: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket over the ``digest`` column of a snapshot."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": rows.bucket[:1], "seed": made.seed, "segment": made.segment,
                             "cells": [made.cells.tobytes()]})

    return (known.select(_bucket(buckets), F.xxhash64("digest", F.lit(1)).alias("key"))
            .groupBy("bucket").applyInPandas(build, "bucket int, seed int, segment int, cells binary"))


def screened(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of ``incoming`` whose digest may be in the snapshot: all that are, few others."""
    def screen(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows[["digest", "keep_id", "n"]][:0]
        row = found.iloc[0]
        known = FuseFilter(int(row.seed), int(row.segment), np.frombuffer(row.cells, np.uint8))
        return rows[["digest", "keep_id", "n"]][known.may_contain(rows["key"].to_numpy().view(np.uint64))]

    keyed = incoming.select("*", _bucket(buckets), F.xxhash64("digest", F.lit(1)).alias("key"))
    return (keyed.groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(screen, "digest string, keep_id long, n long"))


def exact_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id`` and ``group_size`` of every document of both tables.

    Both have ``doc_id`` and ``text``.  ``digest`` is the SHA-256 of the
    normalised text.  Of equal texts the document with the smallest ``doc_id``
    stays, whichever table it is in.  Empty and null texts are equal.  Should
    texts with one digest differ, all their documents stay.  A null ``doc_id``
    is never chosen to stay unless its group has no other.
    """
    ship_package(snapshot.sparkSession)

    def digests(docs: DataFrame, name: str) -> DataFrame:
        return written(docs.select("doc_id", F.sha2(normalised(), 256).alias("digest")), name)

    old, new = digests(snapshot, "snapshot-digests"), digests(batch, "batch-digests")
    known, fresh = written(_grouped(old), "snapshot"), _grouped(new)
    buckets = max(4, math.ceil(max(known.count(), new.count()) / FILTER_KEYS))
    filters = written(build_filters(known, buckets), "snapshot-filters")
    seen = screened(fresh, filters, buckets).join(known.select("digest"), "digest")
    groups = written(known.unionByName(seen).groupBy("digest")
                     .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
                     .unionByName(fresh.join(seen, "digest", "left_anti").withColumnRenamed("n", "group_size")),
                     "groups")

    several = groups.filter("group_size > 1")
    members = (old.unionByName(new).join(several, "digest")
               .select(F.col("doc_id").alias("_id"), "keep_id").dropna())
    texts = (snapshot.select("doc_id", "text").unionByName(batch.select("doc_id", "text"))
             .join(members, F.col("doc_id") == F.col("_id")).select("keep_id", normalised().alias("bytes")))
    # copies collapse before the shuffle, so a group costs its distinct texts
    differing = (texts.groupBy("keep_id", "bytes").agg(F.count("*").alias("n"))
                 .groupBy("keep_id").agg(F.count("*").alias("kinds")).filter("kinds > 1")
                 .select(F.col("keep_id").alias("_differs")))
    groups = groups.join(differing, F.col("keep_id") == F.col("_differs"), "left")
    same = F.col("_differs").isNull()
    return (old.unionByName(new).join(groups, "digest")
            .select("doc_id", "digest",
                    F.when(same, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.when(same, F.col("group_size")).otherwise(1).alias("group_size")))

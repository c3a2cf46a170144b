"""Helpers shared by the models: fold of a document and bounded labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``: the same fold in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every ``label``, those with the smallest hashed ``doc_id``.

    ``labelled`` has ``doc_id`` and ``label``; rows with a null in either are
    passed over.  The choice depends on the ids alone, so reruns agree.  A
    threshold on the hash first leaves about twice the rows wanted, so ranking
    them is a small task for any number of rows.
    """
    labelled = labelled.select("doc_id", "label").dropna()
    wanted = (labelled.groupBy("label").agg(F.count("*").alias("_n"))
              .withColumn("_share", (2 * per_label + 100) / F.col("_n")).drop("_n"))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (labelled.join(F.broadcast(wanted), "label")  # one row per label
            .filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("_share")).drop("_share")
            .withColumn("_place", F.row_number().over(by_hash))
            .filter(F.col("_place") <= per_label).drop("_place"))


def sample_features(docs: DataFrame, sample: DataFrame,
                    features: Callable[[str], object]) -> tuple[list, list]:
    """Features (bytes made by ``features``) and labels of the sampled documents.

    The sample is bounded by its caller; features are computed on the
    executors, so texts never reach the driver.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows.doc_id, "label": rows.label,
                                "features": [features(t) for t in rows.text]})

    kind = dict(sample.dtypes)["label"]
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .mapInPandas(extract, f"doc_id long, label {kind}, features binary")
             .toPandas().drop_duplicates("doc_id").sort_values("doc_id"))
    return list(found.features), list(found.label)

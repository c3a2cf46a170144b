"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes every stage to the shared folder and reads it back for the next one.
All stages but the last return the columns of ``docs``.  Documents are told
apart by id and text, so ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm import decontamination, language, mixing, queries, sharding, simhash
from colscope.llm.tables import written
from colscope.session import read_table


def row_key() -> Column:
    """A document's id and text as one number."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, root: str, excluded: tuple[str, ...] = ()) -> DataFrame:
    """Documents whose text has a language, and none of the ``excluded`` ones.

    Languages are learned from the labelled documents; without any, only texts
    without a letter go.
    """
    model = language.fit_language_model(docs)
    if not model.within:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~language.identified(model)["lang"].isin(language.UNDETERMINED, *excluded))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = simhash.near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), width=3, budget=3)
    groups = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("_group"))
    ids = docs.select(row_key().alias("_key"), "doc_id").groupBy("_key").agg(F.min("doc_id").alias("_id"))
    staying = (groups.join(ids, "_key").groupBy("_group")
               .agg(F.min(F.struct(F.col("_id").isNull().alias("_none"), "_id", "_key")).alias("_first"))
               .select("_first._key"))
    # equal rows collapse before the shuffle
    return (docs.withColumn("_key", row_key()).dropDuplicates(["_key"])
            .join(staying, "_key", "left_semi").drop("_key"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_matches(docs.select(row_key().alias("doc_id"), "text"),
                                              read_table(spark, root, "benchmark"))
    leaks = written(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return docs.withColumn("_key", row_key()).join(leaks, "_key", "left_anti").drop("_key")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    rows = docs.select("doc_id", "source", mixing.word_count().alias("size"), F.struct("*").alias("_row"))
    rates = written(mixing.document_rates(mixing.source_targets(
        rows.select("source", "size"), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)), "rates")
    return (mixing.mixed_copies(rows, rates).filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .select("_row.*"))


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixture with the shard of every row and its place in it."""
    return sharding.interleaved_shards(docs, queries.SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

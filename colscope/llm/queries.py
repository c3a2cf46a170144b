"""Jobs of the subpackage over whole tables: each takes ``(spark, root)``.

``root`` is a folder of ``documents``, ``labels``, ``pages`` and ``benchmark``
tables as parquet.  Documents whose fold is held out never train a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm import (decontamination, exact_dedup, language, mixing, ngram_model, page_text, quality,
                          sharding, simhash, warc)
from colscope.llm.samples import fold
from colscope.llm.tables import written
from colscope.session import new_work_path, read_table

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2
SHARDS = 16


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to a WARC archive and reports every record read back from it."""
    folder = new_work_path(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identified(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of every document."""
    return docs.select("doc_id", "source", mixing.word_count().alias("size"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs the sources 5, 2, 1 in turn."""
    sizes = written(sized_documents(read_table(spark, root, "documents")), "sizes")
    rates = written(mixing.document_rates(
        mixing.source_targets(sizes, MIX_WEIGHTS, MIX_SHARE, MOST_COPIES)), "rates")
    taken = mixing.mixed_copies(sizes, rates)
    return (taken.join(rates.withColumnRenamed("source", "_source"),
                       taken.source.eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), width=3, budget=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays.

    The older half of the ids is the snapshot, the newer half the batch that is
    checked against it.
    """
    docs = read_table(spark, root, "documents")
    middle = docs.select(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0] or 0
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    found = exact_dedup.exact_duplicates(docs.filter(older), docs.filter(~older))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_model(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.CUT_SCORE).cast("int")))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a trigram model of four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 1
    model = ngram_model.fit_ngram_model(docs.filter(~held_out), new_work_path(spark, "ngrams"), order=3)
    return ngram_model.text_scores(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents to 16 shards of equal row counts and equal mixture of sources."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"))
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, up to one edit in twenty characters."""
    return decontamination.benchmark_matches(read_table(spark, root, "documents"),
                                             read_table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_texts(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Fuzzy matching of values against term lists, as distributed semi-joins.

Values are de-duplicated first, so each distinct value is scored once no
matter how many columns or cells hold it.  The term lists travel to every
executor as a broadcast variable, and an Arrow-batched pandas UDF scores each
batch of distinct values with the pruned scorer of ``functions.similarity``.

The terms are measured before anything is shipped.  A dictionary above
``MAX_BROADCAST_BYTES`` is searched in several passes, each with a part of the
terms below that size: every value is scored once per pass, whatever its length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from colscope.functions import similarity as S
from colscope.functions.rules import OTHER_PRIORITY, TOKEN, VALUE, Rule
from colscope.session import stored
from colscope.sources.dictionaries import trim_term

#: Largest term table, in bytes, shipped to executors as a broadcast variable.
MAX_BROADCAST_BYTES = 16 << 20
#: Bytes that a term costs besides its text.
_TERM_OVERHEAD = 80

_INDEX_CACHE: dict = {}


def _once(udf):
    """Keep Catalyst from copying a scoring UDF into other operators.

    The scorers are deterministic, but a filter on their result (or on a
    label derived from it) would otherwise be pushed below the distinct
    values and inferred across the join back to the value counts, scoring
    every cell instead of every distinct value.  Declaring the UDF
    non-deterministic pins it to the projection where it is written.
    """
    return udf.asNondeterministic()


def term_lists(terms: DataFrame, labels: Sequence[str] | None = None,
               limit: int = MAX_BROADCAST_BYTES) -> dict[str, list[str]] | None:
    """Trimmed, non-empty, distinct terms per label, or None when too large.

    The terms are measured before they are fetched, so an unexpectedly large
    dictionary never reaches the driver whole and the caller searches it in passes.
    """
    t = terms.select("label", trim_term(F.col("term")).alias("term")).where(F.col("term") != "")
    if labels is not None:
        t = t.where(F.col("label").isin(list(labels)))
    t = t.distinct()
    size = t.agg(F.sum(F.octet_length("term") + _TERM_OVERHEAD)).first()[0] or 0
    if size > limit:
        return None
    return _by_label(t)


def _by_label(terms: DataFrame) -> dict[str, list[str]]:
    """A measured, small table of terms on the driver."""
    out: dict[str, list[str]] = {}
    for row in terms.collect():
        out.setdefault(row["label"], []).append(row["term"])
    return out


def _broadcast_terms(spark: SparkSession, lists: dict[str, list[str]]):
    """Broadcast term lists tagged with a token that names this broadcast."""
    return spark.sparkContext.broadcast({"token": uuid.uuid4().hex, "lists": lists})


def _indexes(bc) -> dict[str, S.TermIndex]:
    """Per-worker cache of the term indexes built from a broadcast."""
    value = bc.value
    idx = _INDEX_CACHE.get(value["token"])
    if idx is None:
        idx = {label: S.TermIndex(ts) for label, ts in value["lists"].items()}
        if len(_INDEX_CACHE) > 8:
            _INDEX_CACHE.clear()
        _INDEX_CACHE[value["token"]] = idx
    return idx


def rule_terms(rule: Rule, dictionary: dict[str, list[str]]) -> list[str]:
    return list(rule.terms) if rule.terms is not None else dictionary.get(rule.label, [])


def _rule_hit(rule: Rule, index: S.TermIndex, value: str, cache: dict,
              lowered: S.LoweredValue | None = None) -> bool:
    if rule.kind == VALUE:
        return S.value_matches(index, lowered if lowered is not None else value)
    return S.token_matches(index, value, rule.upper_first, cache)


def first_fuzzy_rule(spark: SparkSession, rules: Sequence[Rule],
                     dictionary: dict[str, list[str]]):
    """UDF ``(value, cap) -> priority``: the first fuzzy rule before ``cap``
    that the value satisfies, else ``cap``.  Rules are tried in priority
    order and the first hit returns, so a value matched early costs little."""
    fuzzy = sorted((r for r in rules if r.kind in (VALUE, TOKEN)), key=lambda r: r.priority)
    bc = _broadcast_terms(spark, {r.name: rule_terms(r, dictionary) for r in fuzzy})

    @pandas_udf(IntegerType())
    def first_rule(values: pd.Series, caps: pd.Series) -> pd.Series:
        idx = _indexes(bc)
        caches = {r.name: {} for r in fuzzy}
        out = []
        for v, cap in zip(values, caps):
            best = int(cap) if cap is not None and not pd.isna(cap) else OTHER_PRIORITY
            if v is not None:
                lowered = S.LoweredValue(v)
                for r in fuzzy:
                    if r.priority >= best:
                        break
                    if _rule_hit(r, idx[r.name], v, caches[r.name], lowered):
                        best = r.priority
                        break
            out.append(best)
        return pd.Series(out, dtype="int32")

    return _once(first_rule)


def rule_matcher(spark: SparkSession, rule: Rule, terms: Iterable[str]):
    """UDF ``value -> boolean`` for one fuzzy rule."""
    bc = _broadcast_terms(spark, {rule.name: list(terms)})

    @pandas_udf(BooleanType())
    def matches(values: pd.Series) -> pd.Series:
        index = _indexes(bc)[rule.name]
        cache: dict = {}
        return pd.Series([bool(v is not None and _rule_hit(rule, index, v, cache))
                          for v in values], dtype="bool")

    return _once(matches)


def labels_matcher(bc):
    """UDF ``value -> array<label>``: every label of the broadcast with a term scoring > 0.75."""
    labels = sorted(bc.value["lists"])

    @pandas_udf(ArrayType(StringType()))
    def matching_labels(values: pd.Series) -> pd.Series:
        idx = _indexes(bc)
        out = []
        for v in values:
            if v is None:
                out.append([])
                continue
            lowered = S.LoweredValue(v)
            out.append([lb for lb in labels if S.value_matches(idx[lb], lowered)])
        return pd.Series(out)

    return _once(matching_labels)


def value_label_pairs(values: DataFrame, dictionary: dict[str, list[str]]) -> DataFrame:
    """``(value, label)`` where the value scores > 0.75 against a label's term."""
    matcher = labels_matcher(_broadcast_terms(values.sparkSession, dictionary))
    return values.select("value", F.explode(matcher(F.col("value"))).alias("label"))


def value_label_pairs_in_passes(values: DataFrame, terms: DataFrame,
                                limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The same pairs for a dictionary of any size, of which only a part is fetched at a time.

    Terms are dealt by hash to parts of half the limit on average.  The result of each
    pass is written before the next part is fetched.
    """
    spark = values.sparkSession
    values = stored(values, "values")
    terms = stored(terms.select("label", trim_term(F.col("term")).alias("term")).where(F.col("term") != "")
                   .distinct(), "terms")
    size = terms.agg(F.sum(F.octet_length("term") + _TERM_OVERHEAD)).first()[0] or 0
    passes = 1 + 2 * size // limit
    found = []
    for k in range(passes):
        part = _by_label(terms.where(F.pmod(F.xxhash64("label", "term"), F.lit(passes)) == k))
        bc = _broadcast_terms(spark, part)
        # the scorer is busy for long on few bytes, so every core gets a share
        spread = values.repartition(scoring_partitions(spark))
        found.append(stored(spread.select("value", F.explode(labels_matcher(bc)(F.col("value"))).alias("label")), "pairs"))
        bc.destroy()
    return reduce(DataFrame.unionByName, found).distinct()


def token_labels_matcher(spark: SparkSession, rules: Sequence[Rule]):
    """UDF ``value -> array<label>``: every token rule that some whitespace
    token of the value satisfies (score at least 0.75 against a term)."""
    token_rules = [r for r in rules if r.kind == TOKEN and r.terms is not None]
    bc = _broadcast_terms(spark, {r.name: list(r.terms) for r in token_rules})

    @pandas_udf(ArrayType(StringType()))
    def matching_labels(values: pd.Series) -> pd.Series:
        idx = _indexes(bc)
        caches = {r.name: {} for r in token_rules}
        out = []
        for v in values:
            out.append([] if v is None else
                       [r.label for r in token_rules
                        if S.token_matches(idx[r.name], v, r.upper_first, caches[r.name])])
        return pd.Series(out)

    return _once(matching_labels)


def scoring_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-bound scoring: at least the shuffle partitions and
    four tasks per core of the cluster."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def non_null_values(vc: DataFrame) -> DataFrame:
    """Distinct non-NULL values, spread evenly for scoring.

    The distinct runs first (partial aggregation on the map side, so a value
    held by many cells crosses the shuffle once per map task); the distinct
    values are then hash-partitioned to an explicit partition count.  Few
    bytes but much CPU per value: without the explicit count, adaptive
    execution would coalesce them into one or two tasks by size.
    """
    values = vc.select("value").where(F.col("value").isNotNull()).distinct()
    return values.repartition(scoring_partitions(vc.sparkSession), "value")


def matched_summary(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``matched_values`` and ``matched_cells`` per key of matching rows."""
    return rows.groupBy(*keys).agg(
        F.count("value").cast("long").alias("matched_values"),
        F.sum("freq").cast("long").alias("matched_cells"))


def regex_hit(value: Column, pattern: str) -> Column:
    from colscope.functions.rules import anchored
    return value.rlike(anchored(pattern))

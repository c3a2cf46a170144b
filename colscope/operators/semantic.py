"""Semantic typing of columns: labels for values, then for whole columns.

``classify_values`` gives every distinct non-NULL value the label of the
first rule of ``functions.rules`` it satisfies.  The regex rules run as
native ``rlike`` tests that yield the first matching regex priority; only
fuzzy rules ranked *before* that priority are then tried, in a pandas UDF
over the distinct values, stopping at the first hit.  The labels are
joined back to the value counts, summed per column and label, and the
dominant labels of each column are picked from the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions import rules as R
from colscope.operators import matching as M
from colscope.operators.profile import top_k
from colscope.session import ship_package


def regex_first(value: Column, rules: Sequence[R.Rule] = R.RULES) -> Column:
    """Priority of the first regex rule the value matches, else OTHER."""
    expr = None
    for r in sorted((r for r in rules if r.kind == R.REGEX), key=lambda r: r.priority):
        hit = value.rlike(R.anchored(r.pattern))
        expr = F.when(hit, F.lit(r.priority)) if expr is None else expr.when(hit, F.lit(r.priority))
    return expr.otherwise(F.lit(R.OTHER_PRIORITY))


def _label_of(priority: Column, rules: Sequence[R.Rule]) -> Column:
    m = F.create_map(*[x for r in rules for x in (F.lit(r.priority), F.lit(r.label))])
    return F.coalesce(m[priority], F.lit(R.OTHER))


def label_values(spark: SparkSession, values: DataFrame, terms: DataFrame,
                 rules: Sequence[R.Rule] = R.RULES) -> DataFrame:
    """``(value, priority, label)`` for distinct non-NULL values."""
    ship_package(spark)
    labels = [r.label for r in rules if r.kind == R.VALUE and r.terms is None]
    dictionary = M.term_lists(terms, labels)
    if dictionary is None:
        return _label_values_in_passes(spark, values, terms, rules)
    first = M.first_fuzzy_rule(spark, rules, dictionary)
    capped = values.withColumn("_cap", regex_first(F.col("value"), rules))
    return (capped.withColumn("priority", first(F.col("value"), F.col("_cap")))
            .select("value", "priority", _label_of(F.col("priority"), rules).alias("label")))


def _label_values_in_passes(spark: SparkSession, values: DataFrame, terms: DataFrame,
                          rules: Sequence[R.Rule]) -> DataFrame:
    """The same labels with a dictionary too large to broadcast at once.

    The dictionary rules are searched in passes that give the values they
    accept; inline fuzzy rules are small and keep their UDFs; the regex
    rules give their first priority natively.  The first rule per value is
    the minimum over the union.
    """
    hits = [values.select("value", regex_first(F.col("value"), rules).alias("priority"))]
    dict_rules = [r for r in rules if r.kind == R.VALUE and r.terms is None]
    if dict_rules:
        pairs = M.value_label_pairs_in_passes(values, terms.where(
            F.col("label").isin([r.label for r in dict_rules])))
        prio = F.create_map(*[x for r in dict_rules for x in (F.lit(r.label), F.lit(r.priority))])
        hits.append(pairs.select("value", prio[F.col("label")].alias("priority")))
    for r in rules:
        if r.kind in (R.VALUE, R.TOKEN) and r.terms is not None:
            matcher = M.rule_matcher(spark, r, r.terms)
            hits.append(values.where(matcher(F.col("value")))
                        .select("value", F.lit(r.priority).alias("priority")))
    union = hits[0]
    for h in hits[1:]:
        union = union.unionByName(h)
    first = union.groupBy("value").agg(F.min("priority").cast("int").alias("priority"))
    return first.select("value", "priority", _label_of(F.col("priority"), rules).alias("label"))


def classify_values(spark: SparkSession, vc: DataFrame, terms: DataFrame,
                    keys: Sequence[str] = ("extract_name",),
                    rules: Sequence[R.Rule] = R.RULES) -> DataFrame:
    """Every non-NULL value of ``vc`` with the label of its first rule."""
    labelled = label_values(spark, M.non_null_values(vc), terms, rules)
    return (vc.where(F.col("value").isNotNull()).join(labelled, "value")
            .select(*keys, "value", "freq", "label"))


def semantic_label_counts(classified: DataFrame,
                          keys: Sequence[str] = ("extract_name",)) -> DataFrame:
    """Cells per column and label (``other`` for values no rule accepts)."""
    return classified.groupBy(*keys, "label").agg(F.sum("freq").cast("long").alias("n"))


def dominant_labels(counts: DataFrame, columns: DataFrame,
                    keys: Sequence[str] = ("extract_name",),
                    max_labels: int = 3, share: float = 0.5) -> DataFrame:
    """The top label per column, plus the next ones above ``share`` of it.

    Labels are ranked by count and then by ``rules.LABEL_TIE_ORDER``;
    ``other`` is never ranked.  The kept labels are joined with ``", "`` and
    their counts added.  Columns without any labelled cell (``columns``
    lists them all) get ``other`` with count 0.
    """
    order = F.array(*[F.lit(x) for x in R.LABEL_TIE_ORDER])
    ranked = top_k(
        counts.where((F.col("label") != R.OTHER) & (F.col("n") > 0))
        .withColumn("_tie", F.array_position(order, F.col("label"))),
        keys, [F.col("n").desc(), F.col("_tie").asc(), F.col("label").asc()], max_labels)
    grouped = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "label", "n"))).alias("_r"))
    top = F.col("_r")[0]["n"]
    kept = F.filter("_r", lambda x: (x["rank"] == 1) | (x["n"] > top * F.lit(share)))
    picked = grouped.select(
        *keys,
        F.array_join(F.transform(kept, lambda x: x["label"]), ", ").alias("semantic_type"),
        F.aggregate(kept, F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias("count"))
    return (columns.select(*keys).distinct().join(picked, list(keys), "left")
            .select(*keys, F.coalesce("semantic_type", F.lit(R.OTHER)).alias("semantic_type"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def detect(spark: SparkSession, vc: DataFrame, rule: R.Rule, terms: DataFrame | None = None,
           keys: Sequence[str] = ("extract_name",)) -> DataFrame:
    """One rule applied alone: matching distinct values and cells per column."""
    rows = vc.where(F.col("value").isNotNull())
    if rule.kind == R.REGEX:
        hits = rows.where(M.regex_hit(F.col("value"), rule.pattern))
        return M.matched_summary(hits, keys)
    ship_package(spark)
    if rule.terms is not None:
        term_list = list(rule.terms)
    else:
        lists = M.term_lists(terms, [rule.label])
        if lists is None:
            pairs = M.value_label_pairs_in_passes(M.non_null_values(vc),
                                                terms.where(F.col("label") == rule.label))
            return M.matched_summary(rows.join(pairs.select("value"), "value"), keys)
        term_list = lists.get(rule.label, [])
    matcher = M.rule_matcher(spark, rule, term_list)
    matched = M.non_null_values(vc).where(matcher(F.col("value")))
    return M.matched_summary(rows.join(matched, "value"), keys)


def fuzzy_value_match(spark: SparkSession, vc: DataFrame, terms: DataFrame,
                      keys: Sequence[str] = ("extract_name",)) -> DataFrame:
    """``(key, value, label, freq)`` for values resembling a label's term."""
    ship_package(spark)
    values = M.non_null_values(vc)
    lists = M.term_lists(terms)
    pairs = M.value_label_pairs_in_passes(values, terms) if lists is None else M.value_label_pairs(values, lists)
    return (vc.where(F.col("value").isNotNull()).join(pairs, "value")
            .select(*keys, "value", "label", "freq"))


def fuzzy_token_match(spark: SparkSession, vc: DataFrame,
                      keys: Sequence[str] = ("extract_name",),
                      rules: Sequence[R.Rule] = R.RULES) -> DataFrame:
    """``(key, value, label, freq)`` for values with a whitespace token that
    resembles a term of a token rule (street, school, vehicle type, ...).

    Each distinct value is scored once, and within a batch each distinct
    token once per rule."""
    ship_package(spark)
    matcher = M.token_labels_matcher(spark, rules)
    pairs = M.non_null_values(vc).select(
        "value", F.explode(matcher(F.col("value"))).alias("label"))
    return (vc.where(F.col("value").isNotNull()).join(pairs, "value")
            .select(*keys, "value", "label", "freq"))


def label_shares(classified: DataFrame, group: Column) -> DataFrame:
    """``(group, label, n, share)``: cells per group and label and their share
    of the group's non-NULL cells.  Both sums are one aggregation over the
    labelled value counts; the per-group totals meet the per-label sums in a
    join of two small, already aggregated tables."""
    g = classified.select(group.alias("_g"), "label", "freq")
    per_label = g.groupBy("_g", "label").agg(F.sum("freq").cast("long").alias("n"))
    totals = per_label.groupBy("_g").agg(F.sum("n").alias("_total"))
    return (per_label.join(totals, "_g")
            .select(F.col("_g").alias("dataset_id"), "label", "n",
                    (F.col("n") / F.col("_total")).cast("double").alias("share")))

"""The stages on a small invented corpus with odd rows, and the whole run."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, size int, copies string, id long, fp string"
WORDS = {"en": ["the", "of", "and", "with", "thing", "that"], "de": ["der", "und", "nicht", "sch", "keit", "ein"]}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = np.random.default_rng(6)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(f"question{k}" for k in draw.integers(0, 99, 12))
    rows = []
    for k in range(120):
        lang = ("en", "de")[k % 2]
        text = " ".join(f"{draw.choice(WORDS[lang])}{draw.choice(WORDS[lang])}" for _ in range(60))
        rows.append((k, text, lang, f"s{k % 3}"))
    rows += [(200 + k, rows[k][1], "en", "s0") for k in range(10)]  # copies
    rows += [(300, f"{rows[0][1]} {item.upper()} and more", "en", "s1")]  # a leak
    rows += [(400, None, None, None), (401, "", "en", None), (402, "12 !", None, "s1")]  # no language
    rows += [(500, rows[4][1][::-1], None, None), (None, "the thing of that and the other", "en", "s1")]
    rows += [(600, "the thing with " * 4000, "en", "s2")] * 2  # a repeated row with a long text
    docs = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_on_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = P.known_language(spark, docs, tables)
    ids = Counter(r.doc_id for r in known.select("doc_id").collect())
    assert not ids.keys() & {400, 401, 402} and set(range(120)) | {None, 600} <= ids.keys()
    single = P.without_near_duplicates(spark, docs, tables)
    ids = Counter(r.doc_id for r in single.select("doc_id").collect())
    assert max(ids.values()) == 1 and not ids.keys() & set(range(200, 210)) and set(range(120)) | {None} <= ids.keys()
    clean = P.without_benchmark(spark, docs, tables)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {300}
    mixed = P.mixed_sources(spark, docs, tables)
    taken = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert max(n for i, n in taken.items() if i != 600) <= 2 and taken[600] <= 4
    for stage in (known, single, clean, mixed):
        assert stage.columns == docs.columns


def test_known_languages_stay_whatever_they_are_about(spark, tables):
    """Sentences unlike the training documents, made up for this test."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    other = [(900, "How do I boil an egg? Put it in hot water for seven minutes.", None), (901, "See you on Monday", None),
             (902, "Permission is granted to any person obtaining a copy of this software to deal in it freely.", None)]
    more = docs.union(spark.createDataFrame(other, docs.schema))
    assert {900, 901, 902, *range(120)} <= {r.doc_id for r in P.known_language(spark, more, tables).collect()}
    left = {r.doc_id for r in P.known_language(spark, docs, tables, excluded=("de",)).collect()}
    assert set(range(0, 120, 2)) <= left and not left & set(range(1, 120, 2))
    unlabelled = P.known_language(spark, more.withColumn("lang", F.lit(None).cast("string")), tables)
    ids = {r.doc_id for r in unlabelled.collect()}
    assert {900, 901, 902, *range(120)} <= ids and not ids & {400, 401, 402}


def test_repeated_and_missing_ids(spark, tables):
    item = spark.read.parquet(f"{tables}/benchmark.parquet").filter("item_id = 1").first().text
    one, two, three = (" ".join(f"{name}{k}" for k in range(50)) for name in ("one", "two", "three"))
    docs = spark.createDataFrame([(1, one), (1, two), (None, two), (None, three), (None, three), (2, f"a {item}"),
                                  (2, "clean"), (None, f"b {item}")], "doc_id long, text string")
    single = P.without_near_duplicates(spark, docs.filter(~F.col("text").contains(item)), tables)
    assert Counter(map(tuple, single.collect())) == Counter([(1, one), (1, two), (None, three), (2, "clean")])
    clean = P.without_benchmark(spark, docs, tables)
    assert Counter(map(tuple, clean.collect())) == Counter(
        [(1, one), (1, two), (None, two), (None, three), (None, three), (2, "clean")])


def test_stages_on_an_empty_table(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert [stage(spark, nothing, tables).count() for _, stage in P.STAGES] == [0] * 5


def test_whole_run(spark, tables):
    found = P.run(spark, tables).collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert not {r.doc_id for r in found} & {300, 400, 401, 402, *range(200, 210)}

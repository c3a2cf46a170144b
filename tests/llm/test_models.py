"""Held-out accuracy of the models and their behaviour on odd texts."""

import math
import os
import re
import resource
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from colscope.llm import language, ngram_model, quality, queries, toxicity
from colscope.llm.optimise import minimise
from colscope.session import new_work_path, read_table

ODD = [(1, None), (2, ""), (3, "123 ?!"), (4, "the " * 20000)]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_minimiser_finds_the_minimum():
    target = np.array([3.0, -2.0, 0.5])
    scale = np.array([1.0, 50.0, 0.1])
    found = minimise(lambda x: (float(scale @ (x - target) ** 2), 2 * scale * (x - target)), np.zeros(3))
    assert np.allclose(found, target, atol=1e-3)


def test_languages_of_held_out_documents(spark, root):
    found = queries.document_languages(spark, root).join(read_table(spark, root, "documents"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 1000 and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(10, "der die das und", "de"), (11, "the of and to", "en"),
                                  (12, "le la les et", "fr"), (13, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    odd = spark.createDataFrame([(*r, "xx") for r in ODD], "doc_id long, text string, lang string")
    found = {r.doc_id: r.found for r in odd.select("doc_id", language.identified(model).alias("found")).collect()}
    assert [found[i].lang for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert language.fit_language_model(docs.limit(0)).identify("the") == ("und", 0.0)


def test_quality_ranks_held_out_documents(spark, root):
    labels = read_table(spark, root, "labels")
    found = queries.document_quality(spark, root).join(labels, "doc_id").filter("held_out").collect()
    good = [r.score for r in found if r.quality == 1]
    bad = [r.score for r in found if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([(r.predicted == r.quality) for r in found]) > 0.93
    assert all(r.predicted == (r.score >= 0.7) for r in found)


def test_quality_threshold_counts_all_labelled_documents(spark, root):
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_model(docs, labels, per_label=20)
    rows = docs.join(labels.dropna(), "doc_id").collect()
    bad = sum(r.label == 0 for r in rows)
    assert len(rows) > 300 and model.threshold == pytest.approx(sorted(model.worth(r.text) for r in rows)[bad - 1])


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (9, 0), (None, 1)], "doc_id long, label int")
    model = quality.fit_quality_model(docs, labels)  # no bad document among docs
    scores = [r[0] for r in docs.select(quality.quality_score(model)).collect()]
    assert scores == [pytest.approx(0.7)] * 4


def test_toxicity_grades(spark):
    """Sentences and the harmful words "vile" and "vileness" are made up for this test."""
    draw = np.random.default_rng(0)
    words = [f"word{k}" for k in range(80)]
    rows, grades = [], []
    for k in range(240):
        grade = k % 3
        text = [*draw.choice(words, 30), *(["", "vile", "vilest cruelly"][grade].split())]
        rows.append((k, " ".join(text)))
        grades.append((k, grade))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame(grades[:180], "doc_id long, label int"))
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(model).alias("t")).collect()}
    late = [np.mean([found[k].severity for k in range(180, 240) if k % 3 == g]) for g in range(3)]
    assert late[0] < 0.4 < 0.7 < late[1] < 1.4 < late[2]
    assert found[1000] == found[1001] and found[1001].toxic < 0.5
    nothing = toxicity.fit_toxicity_model(docs, spark.createDataFrame([(1, 0)], "doc_id long, label int"))
    assert nothing.exceeds("vile")[0] < 1e-6


def plain_model(texts, order):
    """Interpolated modified Kneser-Ney over dictionaries."""
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        line = ["<s>"] * (order - 1) + text + ["</s>"]
        counts[order].update(tuple(line[i:i + order]) for i in range(len(line) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    discounts = []
    for k in range(order + 1):
        n = Counter(counts[k].values())
        y = n[1] / max(1, n[1] + 2 * n[2])
        discounts.append([0.0] + [min(max(c - (c + 1) * y * n[c + 1] / n[c], 0.0), c) if n[c] else 0.5
                                  for c in (1, 2, 3)])
    followers = [defaultdict(list) for _ in range(order + 1)]
    for k in range(1, order + 1):
        for gram, c in counts[k].items():
            followers[k][gram[:-1]].append(c)

    def chance(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        k, after = len(gram), followers[len(gram)][gram[:-1]]
        if not after:
            return chance(gram[1:])
        c = counts[k][gram]
        left = sum(discounts[k][min(3, x)] for x in after) / sum(after)
        return max(0.0, c - discounts[k][min(3, c)]) / sum(after) + left * chance(gram[1:])

    return chance


@pytest.mark.parametrize("order", [1, 2, 3])
def test_ngram_scores_equal_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "STRETCH", 60)
    monkeypatch.setattr(ngram_model, "WAITING", 20)
    draw = np.random.default_rng(3)
    texts = [" ".join(f"W{draw.integers(12)}" for _ in range(draw.integers(0, 25))) for _ in range(40)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(90, None), (91, "unseen w1 w1"), (92, "w1 w2\tw3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = ngram_model.fit_ngram_model(docs.filter("doc_id < 30"), new_work_path(spark, "model"), order)
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in rows}
    train = [split[i] for i in range(30)]
    chance = plain_model(train, order)
    seen = Counter(w for t in train for w in [*t, "</s>"])
    n, v = sum(seen.values()), len(seen)
    found = {r.doc_id: r for r in ngram_model.text_scores(model, docs).collect()}
    assert len(found) == len(rows)
    for i, words in split.items():
        line = ["<s>"] * (order - 1) + words + ["</s>"]
        score = sum(math.log10(chance(tuple(line[k:k + order]))) for k in range(len(words) + 1))
        base = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*words, "</s>"])
        assert found[i].score == pytest.approx(score) and found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words) + 1, n)
        assert found[i].n_known == sum(w in seen for w in [*words, "</s>"])
    monkeypatch.setattr(ngram_model, "MOST_MAPS", 2)
    chances, _ = model.chances([ngram_model.token_hashes(texts[0])])
    assert np.log10(chances).sum() == pytest.approx(found[0].score) and len(model._maps) <= 2


def test_likelihood_looks_two_words_back(spark, tmp_path):
    """Both last words follow "saw" equally often; only the word before it tells them apart."""
    texts = ["cats saw mice", "dogs saw cars"] * 40
    docs = spark.createDataFrame([*enumerate(texts), (100, "cats saw cars")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.score for r in queries.document_likelihood(spark, str(tmp_path)).collect()}
    assert found[0] > found[100] + 0.5


def test_model_may_have_more_tables_than_a_process_may_open(spark):
    texts = spark.range(400).selectExpr("concat_ws(' ', id, id % 7, 'and', id % 50, id * 3) text")
    model = ngram_model.fit_ngram_model(texts, new_work_path(spark, "model"), 3)
    tokens = [ngram_model.token_hashes(f"{i} {i % 7} and {i % 50} {i * 3}") for i in range(400)]
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (2 * len(os.listdir("/proc/self/fd")) + 8, limits[1]))
    try:
        chances, count = model.chances(tokens)
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert (count > 0).all() and (chances > 0).all()


def test_context_after_an_unknown_word_is_its_own():
    words = np.array([[ngram_model._UNKNOWN], [9], [12]], np.uint64)
    assert ngram_model._context(words) != ngram_model._context(words[1:])


def test_ngram_counts_take_few_bytes():
    """Numbers of frequent words are small, so a trigram takes less than one hash of 64 bits."""
    words = np.random.default_rng(1).zipf(1.3, (3, 50_000)).astype(np.uint64) % np.uint64(1 << 20)
    ones = np.ones(words.shape[1])
    counted = ngram_model._summed(words, ones, ones, np.empty(0, np.uint64))
    packed = ngram_model._packed(*counted, 3)
    assert sum(map(len, packed.cells)) < 8 * len(counted[0])
    found = [ngram_model._unpacked(c, 3) for c in packed.cells]
    assert Counter(map(tuple, np.concatenate([w for w, _, _ in found], axis=1).T.tolist())) == Counter(
        map(tuple, counted[1].T.tolist()))


def test_ngram_model_without_text(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_model.fit_ngram_model(nothing, new_work_path(spark, "model"))
    assert ngram_model.text_scores(model, spark.createDataFrame(ODD, nothing.schema)).count() == 4
    with pytest.raises(ValueError):
        ngram_model.fit_ngram_model(nothing, "hdfs://somewhere/model")


def test_repeated_keys_are_looked_up_once(tmp_path, monkeypatch):
    ngram_model._save_table(f"{tmp_path}/1-0", np.array([5, 9], np.uint64), np.array([[3, 4]], np.uint64))
    asked, find = [], ngram_model._Table.find
    monkeypatch.setattr(ngram_model._Table, "find", lambda table, keys: asked.append(len(keys)) or find(table, keys))
    tables = ngram_model.StoredTables(str(tmp_path), 1)
    assert tables._find_once(np.array([9, 5, 9, 7, 9], np.uint64), "1", 1).tolist() == [[4, 3, 4, 0, 4]]
    assert asked == [3]

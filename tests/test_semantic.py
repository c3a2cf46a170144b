"""Semantic typing checked against a plain-Python statement of the rules.

The brute-force labeller below tries every rule in priority order with
Python's ``re`` and ``difflib`` on every value, with no pruning, no
broadcast and no Spark; the distributed operators must give the same
labels on small frames that hold awkward values.
"""

from __future__ import annotations

import os
import re
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colscope.functions import rules as R
from colscope.functions import similarity as S
from colscope.operators import matching as M
from colscope.operators import semantic as SEM

# Invented dictionary terms; one is empty, some end in a space, one is in two lists.
TERMS = [
    ("neighborhood", 1, "Park Slope"), ("neighborhood", 2, "Harlem"),
    ("neighborhood", 3, "Astoria"), ("city", 1, "New York"), ("city", 2, "Harlem"),
    ("city", 3, "Yonkers"), ("cityAgency", 1, "DOT "), ("cityAgency", 2, "NYPD"),
    ("cityAgency", 3, "DEPT OF SANITATION "), ("carMake", 1, "TOYOTA "),
    ("carMake", 2, "HONDA"), ("carMake", 3, ""), ("color", 1, "RED"), ("color", 2, "BLUE"),
    ("color", 3, "GREY"),
]

# Invented cell values covering every rule, near misses and odd text.
VALUES = [
    "BROOKLYN", "brooklin", "Staten Is", "park slope", "Harlem", "yonkrs", "NYPD", "dot",
    "Dept of Sanitation", "toyta", "Honda ", "red", "GRAY", "11201", "11201-1234", "1120",
    "(212) 555-1234", "212.555.1234", "a@b.com", "x@.com", "(40.7128, -74.0060)",
    "(40.7,-73.9)", "123 Main Street", "123  Main St", "W 4 ST", "Main Avenue", "MATH A",
    "us history", "www.example.com", "http://a-b.example.org/x?y=1", "PS 123 SCHOOL",
    "Brooklyn College", "SEDAN", "taxi cab", "K-5", "middle", "JOE'S PIZZA", "cafe luna",
    "D4-ELEVATOR", "r2-walk-up", "Central Park", "prospect  garden", "John Smith",
    "John Smith\n", "Jo", "null", "", "   ", "12345678901234567890", "3.5e10", "Zürich",
    "São Paulo", "ｃａｆｅ", "x" * 3000, "word " * 400, "AB\nCD", "\tSEDAN\t",
]


def _dictionary() -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for label, _, term in TERMS:
        t = term.strip()
        if t:
            out.setdefault(label, []).append(t)
    return out


def _ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def brute_label(value: str, dictionary: dict[str, list[str]], rules=R.RULES) -> str:
    for rule in sorted(rules, key=lambda r: r.priority):
        if rule.kind == R.REGEX:
            if re.match(f"(?:{rule.pattern})$", value):
                return rule.label
            continue
        terms = [t.lower() for t in (rule.terms if rule.terms is not None
                                     else dictionary.get(rule.label, [])) if t]
        if rule.kind == R.VALUE:
            low = value.lower()
            if any(_ratio(low, t) > 0.75 for t in terms):
                return rule.label
        else:
            text = value.upper() if rule.upper_first else value
            if any(_ratio(tok.lower(), t) >= 0.75 for tok in text.split() for t in terms):
                return rule.label
    return R.OTHER


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    for i, v in enumerate(VALUES):
        rows.append((f"ds{i % 4}.col.txt.gz", v, i + 1))
        rows.append((f"ds{(i + 1) % 4}.col.txt.gz", v, 2))
    rows.append(("ds0.col.txt.gz", None, 7))
    rows.append(("ds9.empty.txt.gz", None, 3))
    vc = spark.createDataFrame(rows, "extract_name string, value string, freq long")
    terms = spark.createDataFrame(TERMS, "label string, line_no int, term string")
    return vc, terms, rows


def test_classify_values_matches_brute_force(spark, frames):
    vc, terms, rows = frames
    dictionary = _dictionary()
    got = {(r.extract_name, r.value, r.freq): r.label
           for r in SEM.classify_values(spark, vc, terms).collect()}
    want = {(e, v, f): brute_label(v, dictionary) for e, v, f in rows if v is not None}
    assert got == want


def test_join_strategy_gives_the_same_labels(spark, frames):
    vc, terms, rows = frames
    dictionary = _dictionary()
    got = {r.value: r.label for r in
           SEM._label_values_in_passes(spark, M.non_null_values(vc), terms, R.RULES).collect()}
    assert got == {v: brute_label(v, dictionary) for _, v, _ in rows if v is not None}


def test_fuzzy_pairs_at_once_and_in_passes(spark, frames):
    vc, terms, rows = frames
    dictionary = _dictionary()
    want = {(v, label) for _, v, _ in rows if v is not None
            for label, ts in dictionary.items()
            if any(_ratio(v.lower(), t.lower()) > 0.75 for t in ts)}
    broadcast = {(r.value, r.label) for r in SEM.fuzzy_value_match(spark, vc, terms).collect()}
    joined = {(r.value, r.label) for r in
              M.value_label_pairs_in_passes(M.non_null_values(vc), terms, 1000).collect()}
    assert broadcast == want
    assert joined == want


def test_fuzzy_token_pairs(spark, frames):
    vc, terms, rows = frames
    token_rules = [r for r in R.RULES if r.kind == R.TOKEN]
    want = {(e, v, r.label, f) for e, v, f in rows if v is not None for r in token_rules
            if brute_label(v, {}, (r,)) == r.label}
    got = {tuple(r) for r in SEM.fuzzy_token_match(spark, vc).collect()}
    assert got == want and want


def _brute_dominant(counts: dict[str, dict[str, int]], share: float = 0.5, k: int = 3):
    tie = {label: i for i, label in enumerate(R.LABEL_TIE_ORDER)}
    out = {}
    for name, per_label in counts.items():
        ranked = sorted(((n, label) for label, n in per_label.items()
                         if label != R.OTHER and n > 0),
                        key=lambda x: (-x[0], tie.get(x[1], len(tie)), x[1]))[:k]
        if not ranked:
            out[name] = (R.OTHER, 0)
            continue
        top = ranked[0][0]
        kept = [ranked[0]] + [x for x in ranked[1:] if x[0] > top * share]
        out[name] = (", ".join(label for _, label in kept), sum(n for n, _ in kept))
    return out


def test_dominant_labels_match_brute_force(spark, frames):
    vc, terms, rows = frames
    dictionary = _dictionary()
    counts: dict[str, dict[str, int]] = {}
    for e, v, f in rows:
        per = counts.setdefault(e, {})
        if v is not None:
            label = brute_label(v, dictionary)
            per[label] = per.get(label, 0) + f
    label_counts = SEM.semantic_label_counts(SEM.classify_values(spark, vc, terms))
    got = {r.extract_name: (r.semantic_type, r["count"])
           for r in SEM.dominant_labels(label_counts, vc).collect()}
    assert got == _brute_dominant(counts)


def test_dominant_labels_break_ties_and_keep_close_labels(spark):
    # Invented counts: a tie between street and city, a far third label.
    counts = spark.createDataFrame(
        [("a", "city", 10), ("a", "street", 10), ("a", "color", 2), ("a", "other", 99),
         ("b", "zip", 10), ("b", "phoneno", 6), ("b", "email", 5), ("b", "park", 5)],
        "extract_name string, label string, n long")
    columns = spark.createDataFrame([("a",), ("b",), ("c",)], "extract_name string")
    got = {r.extract_name: (r.semantic_type, r["count"])
           for r in SEM.dominant_labels(counts, columns).collect()}
    assert got == {"a": ("street, city", 20), "b": ("zip, phoneno", 16), "c": ("other", 0)}


@pytest.mark.parametrize("rule", [r for r in R.RULES], ids=lambda r: r.name)
def test_single_rule_detection(spark, frames, rule):
    vc, terms, rows = frames
    dictionary = _dictionary()

    def hit(v: str) -> bool:
        return brute_label(v, dictionary, (rule,)) == rule.label

    want: dict[str, tuple[int, int]] = {}
    for e, v, f in rows:
        if v is not None and hit(v):
            n, c = want.get(e, (0, 0))
            want[e] = (n + 1, c + f)
    got = {r.extract_name: (r.matched_values, r.matched_cells)
           for r in SEM.detect(spark, vc, rule, terms).collect()}
    assert got == want


_text = st.text(alphabet=st.sampled_from(list("abcdeAB -kzé")), max_size=14)


@settings(max_examples=300, deadline=None)
@given(value=_text, terms=st.lists(_text, max_size=8), strict=st.booleans())
def test_pruned_scorer_is_exact(value, terms, strict):
    index = S.TermIndex(terms)
    low = value.lower()
    lowered = {t.lower() for t in terms if t}
    if strict:
        want = bool(low) and any(_ratio(low, t) > 0.75 for t in lowered)
    else:
        want = bool(low) and any(_ratio(low, t) >= 0.75 for t in lowered)
    assert index.matches(low, strict) == want


_word = st.text(alphabet=st.sampled_from(list("aabbcdeeéxy Z")), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None)
@given(values=st.lists(_word, min_size=1, max_size=60, unique=True),
       terms=st.lists(_word, min_size=1, max_size=40))
def test_passes_find_every_match(spark, values, terms):
    vdf = spark.createDataFrame([(v,) for v in values], "value string")
    tdf = spark.createDataFrame([("lab", t) for t in terms], "label string, term string")
    got = {r.value for r in M.value_label_pairs_in_passes(vdf, tdf, 2000).collect()}
    lowered = {t.strip().lower() for t in terms if t.strip()}
    want = {v for v in values if any(_ratio(v.lower(), t) > 0.75 for t in lowered)}
    assert got == want


def test_both_strategies_agree_on_the_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    vc = spark.read.parquet(f"{root}/column_extracts.parquet")
    terms = spark.read.parquet(f"{root}/dictionary_terms.parquet")
    broadcast = {(r.value, r.label) for r in SEM.fuzzy_value_match(spark, vc, terms).collect()}
    joined = {(r.value, r.label) for r in
              M.value_label_pairs_in_passes(M.non_null_values(vc), terms, 100_000).collect()}
    assert joined == broadcast and broadcast


def test_label_shares_add_up_per_dataset(spark, frames):
    vc, terms, rows = frames
    dictionary = _dictionary()
    want: dict = {}
    for e, v, f in rows:
        if v is not None:
            key = (e.split(".")[0], brute_label(v, dictionary))
            want[key] = want.get(key, 0) + f
    totals: dict = {}
    for (d, _), n in want.items():
        totals[d] = totals.get(d, 0) + n
    classified = SEM.classify_values(spark, vc, terms)
    got = {(r.dataset_id, r.label): (r.n, r.share) for r in
           SEM.label_shares(classified, F.substring_index(F.col("extract_name"), ".", 1))
           .collect()}
    assert {k: n for k, (n, _) in got.items()} == want
    for (d, label), (n, share) in got.items():
        assert share == pytest.approx(n / totals[d])

"""Keys, quantiles, formats and spellings of columns against brute-force computations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from colscope.operators import keys, quantiles
from colscope.operators.dependencies import column_dependencies
from colscope.operators.formats import usual_formats
from colscope.operators.keys import composite_keys, smallest_outside
from colscope.operators.quantiles import weighted_quantiles
from colscope.operators.spelling import merged_spellings, one_edit_links
from colscope.session import stored


def _keys(rows, width):
    found = []
    for n in range(1, width + 1):
        for columns in itertools.combinations(range(width), n):
            values = {tuple(r[i] for i in columns) for r in rows}
            if len(values) == len(rows) and not any(set(k) <= set(columns) for k in found):
                found.append(columns)
    return found


def test_composite_keys(spark):
    rng = random.Random(5)
    lines, want = [], set()
    for dataset, width, n, values in [("a", 6, 60, 4), ("b", 7, 40, 3), ("one", 3, 1, 2), ("copies", 2, 50, 3), ("wide", 70, 3, 2)]:
        rows = [[rng.choice(["", "null", "x", "X", " x"][:values]) for _ in range(width)] for _ in range(n)]
        if dataset == "wide":
            rows = [["same"] * 68 + list(ends) for ends in ("xy", "xz", "wz")]
        lines += [(dataset, 0, "\t".join(["c"] * width))]
        # short and long lines, blank ones and carriage returns
        lines += [(dataset, i, "\t".join(r).rstrip("\t") + "\r") if any(r) and i % 2 else (dataset, i, "\t".join(r + ["more"]))
                  for i, r in enumerate(rows, 1)]
        lines.append((dataset, n + 1, ""))
        if dataset == "wide":
            want.add((dataset, "68,69", 2))
        else:
            want |= {(dataset, ",".join(map(str, k)), len(k)) for k in _keys(rows, width)}
    lines += [("headless", 1, "x\ty"), ("empty", 0, "x\ty")]
    got = composite_keys(spark.createDataFrame(lines, "dataset_id string, line_no long, line string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 5


@pytest.mark.parametrize("step", [1, 20000])
def test_composite_keys_in_few_checks(spark, monkeypatch, step):
    # numbers far apart put the lines into many parts
    rng = random.Random(2)
    rows = [[rng.choice("abcd") for _ in range(10)] for _ in range(25)]
    want = _keys(rows, 10)
    lines = [("a", 0, "\t".join("c" * 10))] + [("a", i * step, "\t".join(r)) for i, r in enumerate(rows, 1)]
    steps = []
    monkeypatch.setattr(keys, "stored", lambda df, name: steps.append(name) or stored(df, name))
    got = composite_keys(spark.createDataFrame(lines, "dataset_id string, line_no long, line string")).collect()
    assert sorted(r.column_positions for r in got) == sorted(",".join(map(str, k)) for k in want) and len(want) > 64
    # lines of one part are compared before any set is checked on all lines
    assert steps.count("candidates") == 1 if step == 1 else steps.count("candidates") < 5


def test_dependencies_shuffle_lines_of_small_datasets(spark):
    rng = random.Random(3)
    lines = []
    for dataset, n in (("small", 60), ("large", 300)):
        lines += [(dataset, 0, "a\tb\tc\td")]
        lines += [(dataset, i, "\t".join(rng.choice(["", "null", "x", "y", str(i)]) for _ in range(4))) for i in range(1, n)]
    table = spark.createDataFrame(lines, "dataset_id string, line_no long, line string")
    small = column_dependencies(table)
    want = set()
    for dataset in ("small", "large"):
        rows = [line.split("\t") for d, i, line in lines if d == dataset and i and line]
        for a, b in itertools.permutations(range(4), 2):
            pairs = Counter((r[a], r[b]) for r in rows if {r[a], r[b]}.isdisjoint(["", "null"]))
            kept = {x: max(n for (y, _), n in pairs.items() if y == x) for x, _ in pairs}
            want.add((dataset, a, b, pairs.total(), len(kept), sum(kept.values()) / pairs.total()))
    for limit in (0, 5000, 1 << 20):
        assert {tuple(r) for r in column_dependencies(table, limit).collect()} == want
    # pairs of cells are made for large datasets only
    assert "Generate" not in small._jdf.queryExecution().optimizedPlan().toString()


def test_smallest_sets_outside_agreements():
    assert smallest_outside([], 2) == [[0], [1]]
    assert smallest_outside([[0, 1]], 2) == []
    assert sorted(smallest_outside([[0, 1], [1, 2]], 3)) == [[0, 2]]


@pytest.mark.parametrize("part_rows", [1 << 16, 5000])
def test_quantiles_are_within_a_percent(spark, monkeypatch, part_rows):
    monkeypatch.setattr(quantiles, "PART_ROWS", part_rows)
    rng = random.Random(1)
    rows = [("wide", rng.gauss(0, 1) * 10**rng.randrange(9), rng.randrange(1, 50)) for _ in range(20000)]
    rows += [("heavy", float(i), 100000 if i == 700 else 1) for i in range(5000)] + [("one", 3.5, 2)]
    percents = (1, 5, 25, 50, 75, 95, 99)
    got = weighted_quantiles(spark.createDataFrame(rows, "c string, x double, weight long"), ["c"], percents).collect()
    assert len(got) == 21
    for r in got:
        cells = sum(w for c, _, w in rows if c == r.c)
        below, upto = (sum(w for c, x, w in rows if c == r.c and test(x)) for test in (r.quantile.__gt__, r.quantile.__ge__))
        assert r.n_cells == cells and any((r.c, r.quantile) == row[:2] for row in rows)
        assert 100 * below <= (r.percent + 1) * cells and 100 * upto >= (r.percent - 1) * cells
    by_column = {c: [r.quantile for r in sorted(got, key=lambda r: r.percent) if r.c == c] for c in ("wide", "heavy", "one")}
    assert all(q == sorted(q) for q in by_column.values())


def test_usual_formats_and_outliers(spark):
    rows = [("zip", f"{10000 + i}", 1) for i in range(90)] + [("zip", "1000A", 2), ("zip", " 10001", 1)]
    rows += [("plate", f"{'AB' * (1 + i % 9)}-{'7' * (1 + i % 13)}", 1) for i in range(200)] + [("plate", "é", 3)]
    rows += [("prose", " ".join("ab1-"[i >> j & 3] * (1 + j) for j in range(9)), 1) for i in range(400)]
    got = usual_formats(spark.createDataFrame(rows, "c string, value string, freq long"), ["c"]).collect()
    assert Counter(tuple(r) for r in got) == Counter([
        ("zip", "99999", None, 90), ("zip", None, "1000A", 2), ("zip", None, " 10001", 1),
        ("plate", "A…-9…", None, 200), ("plate", None, "é", 3), ("prose", None, None, 400)])


def _one_edit(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or any(c.isdigit() for c in a + b):
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_spellings_are_merged(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(4, 9))) for _ in range(60)}
    words |= {"Brooklyn", "brooklyn ", "BROOKLIN", "brokklin", "Broo  klyn", "broo klyn", "street 1", "street 2", "Straße", "strasse",
              "😀abcd", "abcd", "abcde", "x" * 3000, "x" * 2999 + "y"}
    rows = [(c, w, rng.randrange(1, 5)) for c in ("p", "q") for w in sorted(words) if rng.random() < 0.8]
    want = set()
    for c in ("p", "q"):
        left = [(w, n, " ".join(w.lower().split())) for column, w, n in rows if column == c]
        while left:
            group, rest = [left[0]], left[1:]
            for member in group:
                near = [r for r in rest if _one_edit(member[2], r[2])]
                group += near
                rest = [r for r in rest if r not in near]
            best = min(group, key=lambda r: (-r[1], r[0]))[0]
            want |= {(c, w, n, best, sum(r[1] for r in group)) for w, n, _ in group}
            left = rest
    got = merged_spellings(spark.createDataFrame(rows, "c string, value string, freq long"), "c").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_spellings_are_compared_in_one_shuffle(spark):
    forms = spark.createDataFrame([("c", "brooklyn", "1"), ("c", "broklyn", "2")], "column string, form string, node string")
    links = one_edit_links(forms)
    assert {tuple(r) for r in links.collect()} == {("1", "2")}
    assert links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hash") == 1

"""Jobs that combine others, compared with their parts or with plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from colscope.plans import corpus, profiling, requests, semantic


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """A catalog and two small invented datasets, one of them with uneven lines."""
    folder = str(tmp_path_factory.mktemp("tables"))
    text = {"aaaa-0001": ["id\tname\twhen", "1\tAnn\t01/02/2019", "2\tBob\t", "3\tnull", "", "4\tBob\t2.5\tmore"],
            "bbbb-0002": ["n\r", "7\r", "7\r"]}
    rows = [(d, n, line) for d, found in text.items() for n, line in enumerate(found)]
    spark.createDataFrame(rows, "dataset_id string, line_no long, line string").write.parquet(f"{folder}/dataset_lines.parquet")
    spark.createDataFrame([(d, "title") for d in text], "dataset_id string, dataset_title string"
                          ).write.parquet(f"{folder}/open_datasets.parquet")
    return folder


def test_report_equals_its_single_jobs(spark, root):
    report = defaultdict(list)
    for r in requests.request_housing_report(spark, root).collect():
        report[r.report].append(r)
    measures = {"borough": "borough", "complaint_type": "label", "descriptor": "label", "created_month": "bucket",
                "hour": "bucket", "rank": "bucket", "count": "value", "avg_days": "value", "rental": "value",
                "total": "value2", "rental_pct": "value", "heat_pct": "value2"}
    assert len(report) == 15
    for name, found in report.items():
        alone = getattr(requests, name)(spark, root)

        def rounded(v):
            return round(float(v), 6) if isinstance(v, (int, float)) else v

        want = Counter(tuple(rounded(v) for v in r) for r in alone.collect())
        assert Counter(tuple(rounded(r[measures[c]]) for c in alone.columns) for r in found) == want, name


def test_type_counts_of_built_lines(spark, lines):
    found = {(r.dataset_id, r.column_pos, r.data_type): r.n for r in profiling.dataset_type_counts(spark, lines).collect()}
    kinds = {key[2] for key in found}
    by_column = Counter()
    for (dataset, column, _), n in found.items():
        by_column[dataset, column] += n
    assert by_column == {("aaaa-0001", 0): 4, ("aaaa-0001", 1): 4, ("aaaa-0001", 2): 2, ("bbbb-0002", 0): 2}
    assert len(kinds) == 4 and len([k for k in found if k[:2] == ("aaaa-0001", 2)]) == 2


def test_profile_documents_of_built_lines(spark, lines):
    documents = {str(r[0]): str(r.asDict(recursive=True)) for r in corpus.profile_dataset_corpus(spark, lines).collect()}
    assert len(documents) == 2
    together = " ".join(documents.values())
    assert all(name in together for name in ("id", "name", "when", "Bob", "Ann"))
    report = {(r.kind, r.itemset if isinstance(r.itemset, str) else tuple(r.itemset)): r.n_columns
              for r in corpus.type_cooccurrence_report(spark, lines).collect() if r.kind == "type"}
    assert sorted(report.values()) == [1, 1, 1, 2]  # date, real, text; integers in two columns


def test_labels_of_listed_extracts_equal_dominant_labels(spark, root):
    listed = {r.extract_name for r in semantic.read_column_manifest(spark, root).collect() if r.found}
    found = {r.dataset_name: [tuple(t) for t in r.semantic_types]
             for r in semantic.label_column_extracts(spark, root).collect()}
    assert found == {r.extract_name: [(r.semantic_type, r["count"])]
                     for r in semantic.dominant_labels(spark, root).collect() if r.extract_name in listed}

"""Archives read back, benchmark passages found."""

import base64
import hashlib
import random

from pyarrow import fs

from colscope.llm import decontamination as leaks
from colscope.llm import warc
from colscope.session import new_work_path

PAGES = [(3, "http://b.example/ x", "same"), (1, "http://a.example/", "same"), (2, None, None), (4, "u", ""),
         (5, "u\r\nX: y", "é\r\n\r\nWARC/1.1" * 3), (6, "v", "z" * 300_000), (7, "v", "sâme"), (None, "n", "no id")]


def test_archive_round_trip(spark):
    docs = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, shard string")
    folder = new_work_path(spark, "archive")
    manifest = warc.write_archive(docs, folder, shard_bytes=100_000, file_bytes=200)
    assert manifest.count() > 3
    found = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None or bytes(row.payload) == payload
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 4: 2}


def test_archive_is_the_same_again(spark):
    docs = spark.createDataFrame([(k, f"u{k}", f"page {k % 50} " * 20) for k in range(400)],
                                 "page_id long, url string, html string")
    made = []
    for pages in (docs, docs.repartition(5)):
        folder = new_work_path(spark, "archive")
        names = [r.file for r in warc.write_archive(pages, folder, 10, 20_000, 3_000).collect()]
        store, base = fs.FileSystem.from_uri(folder)
        made.append({n: store.open_input_file(f"{base}/{n}").read() for n in names})
        left = {f.base_name for f in store.get_file_info(fs.FileSelector(base)) if f.is_file}
        assert left == set(names)
    assert made[0] == made[1] and len(made[0]) > 3


def test_large_archives_have_larger_shards(spark, monkeypatch):
    monkeypatch.setattr(warc, "MOST_SHARDS", 2)
    docs = spark.createDataFrame([(k, "u", f"{k} " * 100) for k in range(200)], "page_id long, url string, html string")
    folder = new_work_path(spark, "archive")
    files = [r.file for r in warc.write_archive(docs, folder, 0, 1_000, 2_000).collect()]
    assert {f.split("-")[1] for f in files} == {"000000", "000001"} and len(files) > 2
    assert warc.read_archive(spark, folder).count() == 200


def test_small_payloads_are_never_revisits_and_empty_tables_work(spark):
    docs = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = new_work_path(spark, "archive")
    warc.write_archive(docs, folder, least_revisit_bytes=5)
    assert warc.read_archive(spark, folder).filter("record_type = 'revisit'").count() == 0
    folder = new_work_path(spark, "archive")
    warc.write_archive(docs.limit(0), folder)
    assert warc.read_archive(spark, folder).count() == 0


def plain_distance(item, text):
    """Smallest edit distance of item to any part of text, and its first end."""
    row = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, c in enumerate(text, 1):
        new = [0]
        for k, d in enumerate(item, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (c != d)))
        row = new
        best = min(best, (row[-1], end))
    return best


def test_bit_parallel_distance_equals_table():
    draw = random.Random(4)
    for _ in range(150):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 90)))
        text = "".join(draw.choice("abcd") for _ in range(draw.randint(0, 120)))
        assert leaks.closest_end(item, text) == plain_distance(item, text)


def test_leaks_equal_brute_force(spark, monkeypatch):
    """The items and the documents that quote them are made up for this test."""
    monkeypatch.setattr(leaks, "PASS_CHARACTERS", 150)
    draw = random.Random(5)
    letters = "abcdefgh "
    def line(n):
        return "".join(draw.choice(letters) for _ in range(n))
    items = [(k % 5, line(80)) for k in range(6)] + [(9, "short"), (8, None), (None, line(60)), (7, "")]
    docs = [(0, None), (1, ""), (2, line(5000))]
    for k in range(60):
        item = list(draw.choice(items[:6])[1])
        for _ in range(draw.randint(0, 8)):
            item[draw.randrange(len(item))] = draw.choice(["", "X", "ab"])
        docs.append((len(docs), line(draw.randint(0, 90)) + "".join(item).upper() + line(draw.randint(0, 90))))
    found = leaks.benchmark_matches(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
                                    spark.createDataFrame(items, "item_id long, text string"), error_rate=0.05)
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items[:6]:
            item = leaks.plain(item)
            distance, end = plain_distance(item, leaks.plain(text))
            if distance <= int(len(item) * 0.05):
                expected[doc_id, item_id] = distance
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == expected
    assert len(expected) > 20
    assert leaks.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    """The questions and the documents that quote them are made up for this test."""
    items = spark.createDataFrame([(1, "What is  red?"), (2, "is red"), (3, "什么是红"), (4, " ")], "item_id long, text string")
    docs = [(1, "Asked: what is\nRED? Nobody knew."), (2, "somewhat is red?"), (3, "what is rad?"), (4, "this reddish is redder"),
            (5, "问题什么是红色"), (6, "this red; this is redder, is red")]
    found = leaks.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0, 19), (1, 2, 0, 18), (2, 2, 0, 15), (5, 3, 0, 6), (6, 2, 0, 32)]


def test_items_of_one_line_may_have_an_edit(spark):
    """An invented question of 34 characters, with a letter changed, missing and both."""
    items = spark.createDataFrame([(1, "Which river flows through Vostery?")], "item_id long, text string")
    docs = [(1, "Quiz: which river flows thraugh Vostery? Name it."), (2, "which river flows throgh vostery?"),
            (3, "which rivr flows thraugh vostery?")]
    found = leaks.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.distance) for r in found} == {(1, 1), (2, 1)}

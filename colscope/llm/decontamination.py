"""Benchmark passages in training documents, found by pigeonhole edit matching.

A test item may occur with a number of edits in proportion to its length.  Cut
into one more piece than that number, at least one piece is left unharmed by
the edits; so the pieces are searched exactly, all at once, and only the
surroundings of a hit are compared with the whole item, by Myers' bit-parallel
edit distance.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.session import ship_package

#: Characters of test items searched in one pass over the documents, on average.
PASS_CHARACTERS = 8_000_000
#: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u31a0-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """Lower case, every run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of nearly equal length with their offsets."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    Column by column, two bit vectors hold where the distance rises and falls
    along the item (Myers, 1999).  The first of several best ends counts.
    """
    where: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        where[c] |= 1 << k
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = every, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        match = where.get(c, 0)
        carried = (match & rises) + rises ^ rises | match | falls
        up = falls | ~(carried | rises) & every
        down = rises & carried
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises = (down | ~(carried | up)) & every
        falls = up & carried & every
        best = min(best, (distance, end))
    return best


def within_word(text: str, at: int) -> bool:
    """Whether the characters before and at ``at`` belong to one word.

    Scripts written without spaces have a possible word boundary everywhere.
    """
    return 0 < at < len(text) and all(
        unicodedata.category(c)[0] in "LMN" and not _UNSPACED.match(c) for c in text[at - 1:at + 1])


class ItemMatcher:
    """Searches test items, given as ids and plain texts, in documents.

    Items too short for an edit must occur as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.ids, self.items = zip(*items)
        self.edits = [int(len(text) * error_rate) for text in self.items]
        found = defaultdict(list)
        for i, text in enumerate(self.items):
            for offset, piece in pieces(text, self.edits[i]):
                found[piece].append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Each item found in ``text`` with its distance and the end of its best match."""
        spans = defaultdict(list)
        closest: dict[int, tuple[int, int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for item, offset in places:
                if not self.edits[item]:
                    if not within_word(text, end + 1 - length) and not within_word(text, end + 1):
                        here = 0, end + 1
                        closest[self.ids[item]] = min(closest.get(self.ids[item], here), here)
                    continue
                start, slack = end + 1 - length - offset, self.edits[item]
                spans[item].append((max(0, start - slack), start + len(self.items[item]) + slack))
        for item, found in spans.items():
            start, stop = None, -1
            for a, b in [*sorted(found), (len(text) + 1 << 1, 0)]:
                if a <= stop:
                    stop = max(stop, b)
                    continue
                if start is not None:
                    distance, end = closest_end(self.items[item], text[start:stop])
                    if distance <= self.edits[item]:
                        here = distance, start + end
                        closest[self.ids[item]] = min(closest.get(self.ids[item], here), here)
                start, stop = a, b
        for item_id, best in closest.items():
            yield item_id, *best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``end`` of every test item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Case and the kind of white space don't count.  An item may
    differ by ``error_rate`` edits per character; one row gives its closest
    match, ``end`` counted in the normalised text.  Items too short for an edit
    count only as whole words; one of a single common word is thus found
    wherever that word is.  Empty items and
    rows with a null are left out.  Items are taken in passes of bounded size, so a benchmark of any size
    is searched whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = (benchmark.select(F.col("item_id").cast("long"), "text").dropna().dropDuplicates()
             .withColumn("size", F.length("text")).filter(F.col("size") > 0))
    passes = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / PASS_CHARACTERS)
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes)))
    texts = docs.select("doc_id", "text").dropna()

    def search(found: list[tuple[int, str]]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(found, error_rate)
            for rows in batches:
                yield pd.DataFrame([(d, *m) for d, t in zip(rows.doc_id, rows.text)
                                    for m in matcher.matches(plain(t))],
                                   columns=["doc_id", "item_id", "distance", "end"])
        return run

    schema = "doc_id long, item_id long, distance int, end long"
    result = spark.createDataFrame([], schema)
    for k in range(passes):
        chosen = [(r.item_id, plain(r.text)) for r in items.filter(turn == k).collect()]
        chosen = [(i, text) for i, text in chosen if text]
        if chosen:
            result = result.unionByName(texts.mapInPandas(search(chosen), schema))
    return result

"""Interpolated modified Kneser-Ney n-gram model.

Words are counted first and get numbers, small ones for frequent words, so that
n-grams take few bytes.  N-grams are counted in Spark: tasks count stretches of
text, shuffle the counts by ranges of context hashes, and each range becomes a
compact table in a shared folder.  The most frequent contexts are spread over all ranges, and
a range adds up its counts as they arrive, so it holds its distinct n-grams at
most.  Lower orders count in how many contexts an n-gram occurs, and follow
from the order above in the same job.  To score texts, workers map the tables
into memory, so the model may exceed the memory of any of them.
"""

from __future__ import annotations

import math
import mmap
import os
import resource
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.tables import written
from colscope.session import ship_package

#: Tokens counted at a time by a task, and scored at a time.
STRETCH = 600_000
SCORED = 250_000
#: Tokens whose distinct words a task counts at a time.
WORD_STRETCH = 2_400_000
#: Leading bits of an n-gram's hash that come from its context; there are at most that many bits of ranges.
LEAD_BITS = 20
#: Tables that a worker keeps mapped at a time; systems limit the mappings of a process.
MOST_MAPS = 20_000
#: Tokens per range of hashes on average.
RANGE_TOKENS = 1_000_000
#: N-grams that a range takes in before it adds up equal ones.
WAITING = 1_000_000
#: Text in which the most frequent contexts are looked up, in bytes; it decides on their place alone.
SAMPLE_BYTES = 16 << 20
#: Numbers in place of a word: one that training lacks, and what comes before a text.
#: Words have greater ones. None is 0, which would give a context the hash of a shorter one.
_UNKNOWN, _BEGIN = np.uint64(1), np.uint64(2)


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words (runs without ASCII white space, A-Z lower-cased) and of one end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(b"\n")
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ h >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def _context(words: np.ndarray) -> np.ndarray:
    """Hash of all rows but the last of ``words`` (one column per n-gram)."""
    return _hashed(words[:-1])


def _places(stored: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` hashes are in the sorted ``stored`` ones, and whether they are there."""
    if not len(stored):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
    return at, stored[at] == wanted


def _hashed(rows: np.ndarray) -> np.ndarray:
    """One hash per column."""
    made = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        made = _mixed(made, row)
    return made


def _keys(context: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hash of n-grams; the top bits are the context's, so a range holds whole contexts.

    N-grams of ``frequent`` contexts have top bits of their own.
    """
    whole = _mixed(context, words[-1])
    if len(words) == 1:
        return whole
    lead = np.where(_places(frequent, context)[1], whole, context)
    rest = 64 - LEAD_BITS
    return lead >> np.uint64(rest) << np.uint64(rest) | whole & np.uint64((1 << rest) - 1)


def _stretches(texts: Iterator[tuple[object, str | None]],
               size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Rows and their token hashes, about ``size`` tokens at a time."""
    rows, tokens, n = [], [], 0
    for row, text in texts:
        rows.append(row)
        tokens.append(token_hashes(text))
        n += len(tokens[-1])
        if n >= size:
            yield rows, tokens
            rows, tokens, n = [], [], 0
    if rows:
        yield rows, tokens


def _ngrams(tokens: list[np.ndarray], order: int) -> np.ndarray:
    """One column per token: the ``order`` - 1 tokens before it (or begin marks) and the token."""
    begin = np.full(order - 1, _BEGIN)
    line = np.concatenate([part for t in tokens for part in (begin, t)])
    inside = np.concatenate([np.arange(len(t) + order - 1) >= order - 1 for t in tokens])
    at = np.flatnonzero(inside)
    return np.stack([line[at - back] for back in range(order - 1, -1, -1)])


def _summed(words: np.ndarray, value: np.ndarray, raw: np.ndarray, frequent: np.ndarray):
    """Equal n-grams as one: their keys, words, and sums of both counts."""
    keys = _keys(_context(words), words, frequent)
    keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
    return (keys, words[:, first], np.bincount(place, value, len(keys)).astype(np.uint64),
            np.bincount(place, raw, len(keys)).astype(np.uint64))


def _packed(keys, words, value, raw, bits: int) -> pd.DataFrame:
    """A row per range of the sorted ``keys``, with its n-grams sorted by their first words.

    First words are stored as steps, and of all numbers first the lowest bytes,
    then the second ones, ...: so they compress well.
    """
    found, starts = np.unique((keys >> np.uint64(64 - bits)).astype(np.int32), return_index=True)
    numbers, cells = [*words, value, raw], []
    for a, b in zip(starts, np.append(starts[1:], len(keys))):
        part = [row[a:b] for row in numbers]
        if len(words) > 1:
            order = np.argsort(part[0] << np.uint64(32) | part[1])
            part = [row[order] for row in part]
        part[0] = np.diff(part[0], prepend=np.uint64(0))
        part = [row.astype(np.min_scalar_type(row.max())) for row in part]
        planes = [row.view(np.uint8).reshape(b - a, -1).T.tobytes() for row in part]
        cells.append(bytes(row.itemsize for row in part) + zlib.compress(b"".join(planes), 1))
    return pd.DataFrame({"bucket": found, "cells": cells})


def _unpacked(cells: bytes, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    widths, planes = cells[:order + 2], np.frombuffer(zlib.decompress(cells[order + 2:]), np.uint8)
    n = len(planes) // sum(widths)
    numbers, at = np.empty((order + 2, n), np.uint64), 0
    for row, width in zip(numbers, widths):
        row[:] = planes[at:at + n * width].reshape(width, n).T.copy().view(f"u{width}")[:, 0]
        at += n * width
    numbers[0] = np.cumsum(numbers[0], dtype=np.uint64)
    return numbers[:order], numbers[order], numbers[order + 1]


def _save_table(path: str, keys: np.ndarray, fields: np.ndarray) -> None:
    """Store a row of ``fields`` for every key.

    Keys are hashed to slots of about 16, in which 32 more bits tell them apart.
    Fields that repeat are stored once, with a small number for every key.  The
    file is written under a name of its own, then renamed: a repeated task
    leaves the same file.
    """
    if not len(keys):
        return
    mixed = _mixed(keys, np.uint64(0))
    order = np.argsort(mixed)
    mixed, fields = mixed[order], fields[:, order]
    slot_bits = max(1, (len(keys) >> 4).bit_length())
    starts = np.searchsorted(mixed >> np.uint64(64 - slot_bits), np.arange((1 << slot_bits) + 1, dtype=np.uint64))
    _, first, codes = np.unique(_hashed(fields), return_index=True, return_inverse=True)
    kinds = fields[:, first]
    if len(fields) == 1 and 8 * len(first) > len(keys):
        kinds, codes = fields[:, :0], fields[0]
    codes = codes.astype(np.min_scalar_type(int(codes.max())))
    draft = f"{path}.{os.getpid()}.{os.urandom(4).hex()}"
    with open(draft, "wb") as file:
        for array in (np.array([len(keys), slot_bits, *kinds.shape, codes.itemsize], np.uint64), kinds.astype(np.uint64),
                      starts.astype(np.uint32), (mixed >> np.uint64(32 - slot_bits)).astype(np.uint32), codes):
            file.write(array.tobytes())
    os.replace(draft, path)


class _Table:
    """A stored table, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, self.slot_bits, fields, kinds, width = np.frombuffer(data, np.uint64, 5).tolist()
        at = 40
        parts = []
        for kind, count in ((np.uint64, fields * kinds), (np.uint32, (1 << self.slot_bits) + 1), (np.uint32, n), (f"u{width}", n)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        self.kinds, self.starts, self.hashes, self.codes = parts
        self.kinds = self.kinds.reshape(fields, kinds)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and the fields of those."""
        mixed = _mixed(keys, np.uint64(0))
        slot = (mixed >> np.uint64(64 - self.slot_bits)).astype(np.int64)
        wanted = (mixed >> np.uint64(32 - self.slot_bits)).astype(np.uint32)
        at, end = self.starts[slot].astype(np.int64), self.starts[slot + 1].astype(np.int64)
        most = len(self.hashes) - 1
        step = 1 << int((end - at).max()).bit_length()
        while step := step >> 1:
            beyond = at + step
            at += step * ((beyond <= end) & (self.hashes[np.minimum(beyond - 1, most)] < wanted))
        hit = np.flatnonzero((at < end) & (self.hashes[np.minimum(at, most)] == wanted))
        codes = self.codes[at[hit]]
        return hit, self.kinds[:, codes] if self.kinds.size else codes[None]


@dataclass
class StoredTables:
    """Tables in a folder, each cut into ranges of keys by their leading bits."""

    folder: str
    bits: int

    @cached_property
    def _maps(self) -> dict[str, _Table | None]:
        return {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_maps"}

    def _table(self, name: str) -> _Table | None:
        if name not in self._maps:
            # a mapped file stays open, and a process may open so many only
            files = resource.getrlimit(resource.RLIMIT_NOFILE)[0]
            most = MOST_MAPS if files == resource.RLIM_INFINITY else min(MOST_MAPS, files // 2)
            while len(self._maps) >= most:
                del self._maps[next(iter(self._maps))]
            path = f"{self.folder}/{name}"
            self._maps[name] = _Table(path) if os.path.exists(path) else None
        return self._maps[name]

    def _find(self, keys: np.ndarray, name: str, fields: int) -> np.ndarray:
        """A row for each of the ``fields`` stored, with 0 for keys that are not there."""
        found = np.zeros((fields, len(keys)))
        ranges = (keys >> np.uint64(64 - self.bits)).astype(np.uint16 if self.bits <= 16 else np.uint32)
        order = np.argsort(ranges, kind="stable")
        buckets, starts = np.unique(ranges[order], return_index=True)
        for bucket, a, b in zip(buckets, starts, np.append(starts[1:], len(keys))):
            table = self._table(f"{name}-{bucket}")
            if table is not None:
                hit, stored = table.find(keys[order[a:b]])
                found[:, order[a:b][hit]] = stored
        return found

    def _find_once(self, keys: np.ndarray, name: str, fields: int) -> np.ndarray:
        """``_find`` for keys that often repeat."""
        keys, place = np.unique(keys, return_inverse=True)
        return self._find(keys, name, fields)[:, place]

    def word_numbers(self, tokens: list[np.ndarray]) -> list[np.ndarray]:
        """The numbers of words given by their hashes."""
        words, place = np.unique(np.concatenate(tokens), return_inverse=True)
        rank = self._find(words, "words", 1)[0].astype(np.uint64)
        bits = np.uint64(self.bits)
        numbers = np.where(rank > 0, rank << bits | words >> np.uint64(64) - bits, _UNKNOWN)
        return np.split(numbers[place], np.cumsum([len(t) for t in tokens[:-1]], dtype=np.int64))


def _store_words(texts: DataFrame, tables: StoredTables) -> None:
    """Number the words of every range of hashes from 1, the most frequent first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens in _stretches(((None, t) for rows in batches for t in rows.text), WORD_STRETCH):
            words, n = np.unique(np.concatenate(tokens), return_counts=True)
            n = n.astype(np.uint64)
            yield _packed(words, words[None], n, np.zeros_like(n), tables.bits)

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        words, n, _ = (np.concatenate(part, axis=-1) for part in zip(*(_unpacked(c, 1) for c in rows.cells)))
        words, place = np.unique(words[0], return_inverse=True)
        rank = np.empty(len(words), np.uint64)
        rank[np.argsort(-np.bincount(place, n), kind="stable")] = np.arange(1, len(words) + 1, dtype=np.uint64)
        _save_table(f"{tables.folder}/words-{rows.bucket.iloc[0]}", words, rank[None])
        return pd.DataFrame({"n": [len(words)]})

    (texts.select("text").mapInPandas(count, "bucket int, cells binary")
     .groupBy("bucket").applyInPandas(store, "n long").agg(F.sum("n")).first())


#: What is stored of a context: the sum of its counts, and its n-grams counted once, twice and more.
CONTEXT_FIELDS = ("total", "one", "two", "more")


@dataclass
class NgramModel(StoredTables):
    """Where the tables are, and the totals of each order."""

    discounts: list[tuple[float, ...]]  # per order, for counts 1, 2 and above
    continuations: int
    kinds: tuple[int, int, int]  # distinct words with one, two and more contexts
    train_tokens: int
    frequent: np.ndarray  # sorted hashes of the contexts spread over all ranges
    frequent_totals: np.ndarray  # a column for each: total, and n-grams counted once, twice and more

    @property
    def vocabulary(self) -> int:
        return sum(self.kinds)

    def _kept(self, value: np.ndarray, order: int) -> np.ndarray:
        """Counts less their discount."""
        return np.maximum(0.0, value - np.array([0.0, *self.discounts[order - 1]])[
            np.minimum(value, 3).astype(int)])

    def chances(self, tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability and training count of every token of some documents."""
        top = len(self.discounts)
        words = _ngrams(self.word_numbers(tokens), top)
        value, count = self._find_once(_keys(_context(words[-1:]), words[-1:], self.frequent), "1", 2)
        total = max(1, self.continuations)
        rest = np.dot(self.discounts[0], self.kinds) / total if self.continuations else 1.0
        chance = self._kept(value, 1) / total + rest / (self.vocabulary + 1)
        for order in range(2, top + 1):
            part = words[-order:]
            context = _context(part)
            at, spread = _places(self.frequent, context)
            sums = np.zeros((4, len(context)))
            sums[:, spread] = self.frequent_totals[:, at[spread]]
            sums[:, ~spread] = self._find_once(context[~spread], f"{order}-context", len(CONTEXT_FIELDS))
            total, one, two, more = sums
            value, = self._find(_keys(context, part, self.frequent), f"{order}", 1)
            known = total > 0
            rest = np.where(known, np.dot(self.discounts[order - 1], [one, two, more]) / np.maximum(total, 1), 1.0)
            chance = np.where(known, self._kept(value, order) / np.maximum(total, 1), 0.0) + rest * chance
        return chance, count


#: In place of an order: totals of a range, and its share of the frequent contexts' totals.
_TOTALS, _FREQUENT = 0, -1


def _store_range(folder: str, order: int, bits: int, frequent: np.ndarray, bucket: int,
                 counted: list[tuple]) -> Iterator[pd.DataFrame]:
    """Writes the tables of one range; passes on its totals and the n-grams one word shorter."""
    def passed(kind: int, cells: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"order": [kind], "bucket": [bucket], "cells": [cells.tobytes()]})

    keys, words, value, raw = _added_up(counted, frequent)
    _save_table(f"{folder}/{order}-{bucket}", keys, np.stack([value, raw] if order == 1 else [value]))
    yield passed(_TOTALS, np.array([order, *((value == k).sum() for k in (1, 2, 3, 4)), len(value),
                                    value.sum(), raw.sum()], np.int64))
    if order > 1:
        context, place = np.unique(_context(words), return_inverse=True)
        sums = np.stack([np.bincount(place, weights, len(context)).astype(np.uint64)
                         for weights in (value, value == 1, value == 2, value > 2)])
        spread = _places(frequent, context)[1]
        _save_table(f"{folder}/{order}-context-{bucket}", context[~spread], sums[:, ~spread])
        yield passed(_FREQUENT, np.vstack([context, sums])[:, spread])
        shorter = _summed(words[1:], np.ones(len(value)), raw, frequent)
        yield _packed(*shorter, bits).assign(order=order - 1)[["order", "bucket", "cells"]]


def _added_up(counted: list[tuple], frequent: np.ndarray):
    words, value, raw = zip(*counted)
    return _summed(np.concatenate(words, axis=1), np.concatenate(value), np.concatenate(raw), frequent)


def _store_ranges(folder: str, order: int, bits: int, frequent: np.ndarray):
    """Stores the n-grams of ``order`` from rows sorted by range; other rows pass."""
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, counted, waiting, kept = None, [], 0, 0
        for rows in batches:
            ours = rows.order == order
            yield rows[~ours]
            for here, cells in zip(rows.bucket[ours], rows.cells[ours]):
                if counted and here != bucket:
                    yield from _store_range(folder, order, bits, frequent, bucket, counted)
                    counted, waiting, kept = [], 0, 0
                bucket = here
                counted.append(_unpacked(cells, order))
                waiting += len(counted[-1][1])
                if waiting > max(WAITING, kept):
                    counted = [_added_up(counted, frequent)[1:]]
                    waiting, kept = 0, len(counted[0][1])
        if counted:
            yield from _store_range(folder, order, bits, frequent, bucket, counted)

    return store


def _frequent_contexts(texts: DataFrame, tables: StoredTables, size: int, order: int, most: int) -> np.ndarray:
    """Sorted hashes of about the ``most`` frequent contexts of every order, from a sample."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens in _stretches(((None, t) for rows in batches for t in rows.text), STRETCH):
            words = _ngrams(tables.word_numbers(tokens), order)
            for k in range(2, order + 1):
                context, n = np.unique(_context(words[-k:]), return_counts=True)
                yield pd.DataFrame({"order": k, "context": context.view(np.int64), "n": n})

    counts = (texts.select("text").sample(min(1.0, SAMPLE_BYTES / max(1, size)), seed=0)
              .mapInPandas(count, "order int, context long, n long")
              .groupBy("order", "context").agg(F.sum("n").alias("n")))
    found = [counts.filter(F.col("order") == k).orderBy(F.desc("n"), "context").limit(most).toPandas().context
             for k in range(2, order + 1)]
    return np.unique(np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64).view(np.uint64))


def _frequent_sums(totals: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """The totals of the frequent contexts over all ranges."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for cells in rows.cells:
                yield pd.DataFrame(np.frombuffer(cells, np.int64).reshape(5, -1).T, columns=["context", *CONTEXT_FIELDS])

    schema = ", ".join(f"{name} long" for name in ("context", *CONTEXT_FIELDS))
    found = (totals.filter(F.col("order") == _FREQUENT).mapInPandas(unpack, schema).groupBy("context")
             .agg(*(F.sum(name).alias(name) for name in CONTEXT_FIELDS)).toPandas())
    sums = np.zeros((4, len(frequent)))
    at, _ = _places(frequent, found.context.to_numpy(np.int64).view(np.uint64))
    sums[:, at] = found[list(CONTEXT_FIELDS)].to_numpy(float).T
    return sums


def fit_ngram_model(texts: DataFrame, folder: str, order: int = 2) -> NgramModel:
    """Count the ``text`` column of ``texts`` and store the model in the new ``folder``.

    ``folder`` is a path or ``file:`` address on storage that all executors
    mount, since a file can only be mapped into memory from there.  A null text
    counts as an empty document, which is one end.
    """
    spark = texts.sparkSession
    ship_package(spark)
    address = urlparse(folder)
    if address.scheme not in ("", "file"):
        raise ValueError(f"{folder}: the model must be in a folder that the executors mount")
    folder = address.path
    os.makedirs(folder)
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(LEAD_BITS, max(2, math.ceil(math.log2(1 + size / 6 / RANGE_TOKENS))))
    tables = StoredTables(folder, bits)
    _store_words(texts, tables)
    # by Zipf's law, fewer contexts than this have more n-grams than an average range
    frequent = _frequent_contexts(texts, tables, size, order, max(1, (1 << bits) // 8))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens in _stretches(((None, t) for rows in batches for t in rows.text), STRETCH):
            words = _ngrams(tables.word_numbers(tokens), order)
            ones = np.ones(words.shape[1])
            yield _packed(*_summed(words, ones, ones, frequent), bits).assign(order=order)[["order", "bucket", "cells"]]

    schema = "order int, bucket int, cells binary"
    counts = texts.select("text").mapInPandas(count, schema)
    for step in range(order, 0, -1):
        counts = (counts.repartition("bucket").sortWithinPartitions("bucket")
                  .mapInPandas(_store_ranges(folder, step, bits, frequent), schema))
    stored = written(counts, "ngram-totals")
    # a few numbers for every range of every order
    totals = stored.filter(F.col("order") == _TOTALS).toPandas().cells.map(lambda c: np.frombuffer(c, np.int64))
    discounts, sums = [], {}
    for k in range(1, order + 1):
        n1, n2, n3, n4, distinct, value, raw = sums[k] = sum(
            (t[1:] for t in totals if t[0] == k), np.zeros(7, np.int64)).tolist()
        y = n1 / max(1, n1 + 2 * n2)
        discounts.append(tuple(min(max(c - (c + 1) * y * after / here, 0.0), c) if here else 0.5
                               for c, here, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))
    n1, n2, _, _, distinct, value, raw = sums[1]
    return NgramModel(folder, bits, discounts, value, (n1, n2, distinct - n1 - n2), raw,
                      frequent, _frequent_sums(stored, frequent))


def text_scores(model: NgramModel, docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``).

    ``n_tokens`` counts the words and the end, ``n_known`` those seen in
    training; ``base_score`` is the log10 probability under smoothed word
    frequencies, ``score`` that under the model.  A null text is empty.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = (pair for rows in batches for pair in zip(rows.doc_id, rows.text))
        for ids, tokens in _stretches(pairs, SCORED):
            chance, count = model.chances(tokens)
            starts = np.cumsum([0, *map(len, tokens[:-1])])
            base = np.log10((count + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary + 1)))
            yield pd.DataFrame({
                "doc_id": pd.array(ids, "Int64"), "n_tokens": list(map(len, tokens)),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": model.train_tokens, "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts)})

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

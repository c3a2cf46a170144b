"""Hard negatives for training an embedding: near misses of each anchor's true neighbours.

A negative is hard for a positive if its score is a given share of the
positive's: close, but not so close that it may be a missing label.  Scores are
computed in blocks, every row against all anchors of a pass.  A task passes on
only the pairs that can still be among an anchor's first.  They are shuffled by
anchor and sorted by (anchor, descending score, id) within their partition, so one
walk over the sorted pairs finds everything: a positive opens its window of
scores and the next negatives inside it are its results.  The walk
remembers the open windows alone, however many pairs an anchor has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.tables import written
from colscope.session import ship_package

#: Bytes of anchor vectors that one pass over the rows brings to every task.
ANCHOR_BYTES = 32 << 20
#: Scores that a task holds at once.
SCORES_HELD = 1 << 21
POSITIVE, NEGATIVE = 0, 1
PAIRS = "anchor_id long, score long, kind int, id long"


def _whole_numbers(rows: pd.DataFrame, scale: int, width: int | None = None) -> tuple[pd.DataFrame, np.ndarray]:
    """The usable rows and ``floor(scale * x)`` of their components, as exact doubles.

    Vectors shorter than ``width`` end in zeros; what is longer would only meet zeros.
    """
    found = [np.asarray(v, float) for v in rows.embedding]
    good = np.array([bool(np.isfinite(v).all()) for v in found], bool)
    found = [v for v, ok in zip(found, good) if ok]
    width = max(map(len, found), default=0) if width is None else width
    x = np.zeros((len(found), width))
    for row, v in zip(x, found):
        row[:min(width, len(v))] = v[:width]
    return rows[good], np.floor(scale * x)


def _best_pairs(anchors: pd.DataFrame, x: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool,
                keep: int, scale: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task's first ``keep`` pairs in every score window of every anchor.

    ``low`` and ``high`` have one row per anchor and one column per window.
    ``same`` asks for partners of the anchor's own label, else for others.
    """
    ids, labels, windows = anchors.vec_id.to_numpy(), anchors.label.to_numpy(), low.shape[1]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"slot": [], "score": [], "id": []}, dtype=np.int64)
        least = low.copy()  # a window that is full asks for its worst score at least
        top = high.max(axis=1, initial=-np.inf)[:, None]
        step = max(1, SCORES_HELD // max(1, len(ids)))
        for batch in batches:
            batch, y = _whole_numbers(batch, scale, x.shape[1])
            row_ids, row_labels = batch.vec_id.to_numpy(), batch.label.to_numpy()
            for start in range(0, len(y), step):
                part = slice(start, start + step)
                scores = x @ y[part].T
                a, r = np.nonzero((scores >= least.min(axis=1, initial=np.inf)[:, None]) & (scores <= top))
                fits = ((labels[a] == row_labels[part][r]) == same) & (ids[a] != row_ids[part][r])
                a, r = a[fits], r[fits]
                score = scores[a, r]
                i, window = np.nonzero((score[:, None] >= least[a]) & (score[:, None] <= high[a]))
                if not len(i):
                    continue
                new = pd.DataFrame({"slot": a[i] * windows + window, "score": score[i].astype(np.int64),
                                    "id": row_ids[part][r[i]]})
                best = (pd.concat([best, new]).drop_duplicates()
                        .sort_values(["slot", "score", "id"], ascending=[True, False, True]))
                place = best.groupby("slot").cumcount()
                best = best[place < keep]
                full = best[place[place < keep] == keep - 1]
                least.flat[full.slot.to_numpy()] = full.score.to_numpy()
        pairs = pd.DataFrame({"anchor_id": ids[best.slot // max(1, windows)], "score": best.score,
                              "kind": POSITIVE if same else NEGATIVE, "id": best.id})
        yield pairs.drop_duplicates()

    return search


def _open_windows(negatives: int, low: int, high: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The walk over sorted pairs: every positive opens a window, negatives inside it are returned."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, last, windows = None, None, []
        for batch in batches:
            out = []
            for pair in zip(batch.anchor_id, batch.score, batch.kind, batch.id):
                if pair == last:  # a repeated row
                    continue
                last = pair
                anchor_id, score, kind, other = pair
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if kind == POSITIVE:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], other, window[1], score))
                windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id",
                                             "positive_score", "negative_score"])

    return walk


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the first negatives in the positive's window.

    ``vectors`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding``; rows with a
    null in any of them, and vectors with a null or non-finite component, take no part.
    Components become ``floor(scale * x)``, so scores are exact whole numbers as
    long as they stay below 2**53.  An anchor's positives are the ``positives`` rows of its label with the highest
    scores, its negatives the rows of other labels that score between ``low`` and ``high``
    percent of the positive; equal scores are in order of ``vec_id``.  A row is never its
    own partner, and repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").dropna()
    anchors = vectors.filter(is_anchor)
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    passes = 1 + size.n * 8 * (size.width or 0) // ANCHOR_BYTES
    found = []
    for i in range(passes):
        block, x = _whole_numbers(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toPandas(), scale)
        first = ~block.vec_id.duplicated().to_numpy()
        found.append(_negatives_of(vectors, block[first], x[first], positives, negatives, low, high, scale))
    return reduce(DataFrame.unionByName, found)


def _negatives_of(vectors: DataFrame, block: pd.DataFrame, x: np.ndarray, positives: int, negatives: int,
                  low: int, high: int, scale: int) -> DataFrame:
    """Results of the anchors in ``block``, whose components are ``x``."""
    everything = np.full((len(block), 1), np.inf)
    near = vectors.mapInPandas(_best_pairs(block, x, -everything, everything, True, positives, scale), PAIRS)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = written(near.distinct().withColumn("place", place).filter(F.col("place") <= positives), "positives")
    # no negative fits a window that is missing
    floor, ceiling = everything.repeat(positives, 1), -everything.repeat(positives, 1)
    scores = near.select("anchor_id", "place", "score").toPandas()
    slot = (pd.Index(block.vec_id).get_indexer(scores.anchor_id), scores.place.to_numpy() - 1)
    floor[slot] = -(-low * scores.score.to_numpy() // 100)
    ceiling[slot] = high * scores.score.to_numpy() // 100
    misses = vectors.mapInPandas(_best_pairs(block, x, floor, ceiling, False, negatives, scale), PAIRS)
    pairs = near.drop("place").unionByName(misses)
    return written(
        pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "kind", "id")
        .mapInPandas(_open_windows(negatives, low, high), "anchor_id long, positive_id long, rank int, "
                     "negative_id long, positive_score long, negative_score long"), "hard-negatives")

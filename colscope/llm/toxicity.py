"""Toxicity grades by cumulative-link ordinal regression.

The chance that a text's grade exceeds ``k`` is ``logistic(w . x - t_k)``: the
weights are shared by all grades, only the ordered thresholds differ.  ``x``
holds the words of a text and the beginnings of its words, so that inflected
and compounded forms of a harmful stem are recognised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.optimise import minimise
from colscope.llm.samples import labelled_sample, sample_features
from colscope.session import ship_package

_BLOCK = 1 << 20
_LETTERS = np.array([c if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], np.uint64)
#: Beginnings of words that count as features, in bytes; eight bytes stand for the word.
STEMS = (4, 5, 6, 8)


def word_stems(text: str | None) -> np.ndarray:
    """Distinct features of a text: the first 4, 5, 6 and 8 bytes of its words, lower-cased."""
    raw = f"\0{(text or '').lower()}".encode("utf-8", "replace") + bytes(8)
    found = []
    for start in range(0, len(raw) - 8, _BLOCK):
        b = _LETTERS[np.frombuffer(raw[start:start + _BLOCK + 9], np.uint8)]
        begins = np.flatnonzero((b[1:-8] != 0) & (b[:-9] == 0)) + 1
        packed = np.zeros(len(begins), np.uint64)
        inside = np.ones(len(begins), bool)
        for k in range(8):
            letter = b[begins + k]
            inside &= letter != 0
            packed |= np.where(inside, letter, 0) << np.uint64(56 - 8 * k)
            if k + 1 in STEMS:
                stems = np.unique(packed if k == 7 else packed[inside])
                # the last byte of a shorter stem is free and tells its length
                found.append(stems if k == 7 else stems | np.uint64(k + 1))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray  # sorted features
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def exceeds(self, text: str | None) -> np.ndarray:
        """Chance that the grade is above 0, above 1, ..."""
        worth = 0.0
        if len(self.vocabulary):
            stems = word_stems(text)
            at = np.minimum(np.searchsorted(self.vocabulary, stems), len(self.vocabulary) - 1)
            worth = self.weights[at[self.vocabulary[at] == stems]].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - worth, -500, 500)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds from a sparse 0/1 matrix given by its set cells.

    ``rows`` and ``columns`` place the cells, ``grades`` holds every row's
    grade.  Thresholds are kept in order by learning the first one and the
    logarithms of the gaps.
    """
    steps = int(grades.max())
    n = len(grades)

    def loss(p):
        w, first, gaps = p[:n_features], p[n_features], np.exp(p[n_features + 1:])
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        worth = np.bincount(rows, w[columns], minlength=n)
        below = 1 / (1 + np.exp(np.clip(worth - cuts[grades + 1], -500, 500)))
        under = 1 / (1 + np.exp(np.clip(worth - cuts[grades], -500, 500)))
        chance = np.maximum(below - under, 1e-12)
        d_below, d_under = below * (1 - below) / chance, under * (1 - under) / chance
        d_worth = (d_below - d_under) / n
        d_cuts = (np.bincount(grades, d_under, minlength=steps + 1)[1:]
                  - np.bincount(grades, d_below, minlength=steps + 1)[:steps]) / n
        slope = np.concatenate([penalty * w + np.bincount(columns, d_worth[rows], minlength=n_features),
                                [d_cuts.sum()],
                                [d_cuts[k + 1:].sum() * gaps[k] for k in range(steps - 1)]])
        return float(-np.log(chance).mean() + penalty / 2 * (w @ w)), slope

    p = minimise(loss, np.concatenate([np.zeros(n_features), [0.0], np.zeros(steps - 1)]))
    cuts = p[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(p[n_features + 1:]))])
    return p[:n_features], cuts


def telling_stems(stems: np.ndarray, harmful: np.ndarray, least_documents: int,
                  least_deviations: float) -> np.ndarray:
    """Stems whose document frequency differs between harmful and harmless documents.

    ``stems`` holds the stems of all documents, ``harmful`` marks those of
    harmful ones.  A stem stays if it occurs in ``least_documents`` and the two
    frequencies differ by ``least_deviations`` standard errors (as shares of
    the stems of each side).
    """
    found, place, documents = np.unique(stems, return_inverse=True, return_counts=True)
    inside = np.bincount(place, harmful, minlength=len(found))
    n_in, n_out = max(1.0, harmful.sum()), max(1.0, (~harmful).sum())
    share = documents / len(stems)
    gap = np.abs(inside / n_in - (documents - inside) / n_out)
    error = np.sqrt(share * (1 - share) * (1 / n_in + 1 / n_out))
    return found[(documents >= least_documents) & (gap >= least_deviations * error)]


def fit_toxicity_model(docs: DataFrame, grades: DataFrame, per_grade: int = 1500,
                       least_documents: int = 4, least_deviations: float = 4.0) -> ToxicityModel:
    """Learn from ``grades`` (``doc_id``, ``label``: 0, 1, 2, ... by severity).

    At most ``per_grade`` documents of each grade are used, and of their stems
    only those that ``telling_stems`` keeps.  Without a harmless and a harmful
    document nothing counts as toxic.
    """
    ship_package(docs.sparkSession)
    found, marks = sample_features(docs, labelled_sample(grades, per_grade),
                                   lambda t: word_stems(t).tobytes())
    levels, grade = np.unique(np.array(marks, int), return_inverse=True)
    if len(levels) < 2 or levels[0] != 0:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.array([500.0]))
    stems = [np.frombuffer(f, np.uint64) for f in found]
    rows = np.repeat(np.arange(len(stems)), [len(s) for s in stems])
    cells = np.concatenate(stems)
    vocabulary = telling_stems(cells, grade[rows] > 0, least_documents, least_deviations)
    known = np.isin(cells, vocabulary)
    weights, cuts = fit_ordinal(rows[known], np.searchsorted(vocabulary, cells[known]), grade,
                                len(vocabulary))
    return ToxicityModel(vocabulary, weights, cuts)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Struct of ``severity`` (expected grade) and ``toxic`` (chance of any grade above 0).

    Null counts as empty; texts of any length are read whole.
    """
    @F.pandas_udf("severity double, toxic double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = [model.exceeds(t) for t in texts]
        return pd.DataFrame({"severity": [float(a.sum()) for a in above],
                             "toxic": [float(a[0]) for a in above]})

    return grade.asNondeterministic()(F.col(text))

"""Document quality by Bradley-Terry pairwise ranking.

The model gives every document a worth ``w . x``; the chance that one document
is preferred to another is the logistic function of the difference of their
worths.  The weights are learned from preference pairs by logistic loss on
feature differences, and a quantile of the worths sets the threshold.

Features describe the form of a text, not its subject: how characters follow
each other by class (case, punctuation, digits, spaces) and how much repeats.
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
#: Score of a document whose worth is exactly the threshold.
CUT_SCORE = 0.7
#: The threshold's rank among the labelled documents is right to one part in so many.
RANKS = 100_000


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 3, np.uint8)  # other bytes: letters outside ASCII
    for code in range(128):
        c = chr(code)
        kinds[code] = (0 if c.isspace() else 1 if c.islower() else 2 if c.isupper()
                       else 4 if c.isdigit() else 5 if c in ".,;:'\"-()" else 6)
    kinds[ord("\n")] = 7
    return kinds


_CLASSES = _character_classes()
N_FEATURES = 512 + 6


def form_features(text: str | None) -> np.ndarray:
    """Frequencies of character-class trigrams, repetition shares and log length."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.zeros(512)
    for start in range(0, len(raw) - 2, _BLOCK):
        k = _CLASSES[np.frombuffer(raw[start:start + _BLOCK + 2], np.uint8)].astype(np.int16)
        counts += np.bincount(k[:-2] << 6 | k[1:-1] << 3 | k[2:], minlength=512)
    words = raw.split()
    lines = raw.split(b"\n")
    n = max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.concatenate([
        np.sqrt(counts / max(1.0, counts.sum())),
        [repeats, np.sqrt(repeats), len(set(words)) / n, len(set(lines)) / len(lines),
         np.log1p(len(words)) / 10, float(not words)],
    ]).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float  # worth at the chosen quantile
    spread: float

    def worth(self, text: str | None) -> float:
        return float(self.weights @ form_features(text))

    def score(self, text: str | None) -> float:
        """0 to 1, increasing with worth; ``CUT_SCORE`` at the threshold."""
        gap = (self.worth(text) - self.threshold) / self.spread
        odds = np.exp(-np.clip(gap, -500, 500)) * (1 - CUT_SCORE) / CUT_SCORE
        return float(1.0 / (1.0 + odds))


def fit_pairwise(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Bradley-Terry weights from rows of preferred and rejected features."""
    gaps = better - worse

    def loss(w):
        margin = gaps @ w
        value = np.logaddexp(0.0, -margin).mean() + penalty / 2 * (w @ w)
        return value, penalty * w - gaps.T @ (1 / (1 + np.exp(np.clip(margin, -500, 500)))) / len(gaps)

    return minimise(loss, np.zeros(gaps.shape[1]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000,
                      pairs: int = 20000) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    The weights come from at most ``per_label`` documents of each label;
    ``pairs`` preference pairs set a good one against a bad one.  The threshold
    is the quantile of the worths of all labelled documents below which the
    labelled share of bad ones lies.  Without both labels every document scores
    the same.
    """
    ship_package(docs.sparkSession)
    share = labels.select(F.avg((F.col("label") == 0).cast("double"))).first()[0] or 0.0
    found, marks = sample_features(docs, labelled_sample(labels, per_label),
                                   lambda t: form_features(t).tobytes())
    x = np.array([np.frombuffer(f, np.float32) for f in found], float).reshape(-1, N_FEATURES)
    marks = np.array(marks)
    good, bad = x[marks == 1], x[marks == 0]
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 1.0)
    draw = np.random.default_rng(0)
    weights = fit_pairwise(good[draw.integers(len(good), size=pairs)],
                           bad[draw.integers(len(bad), size=pairs)])
    model = QualityModel(weights, 0.0, 1.0)

    @F.pandas_udf("double")
    def worth(texts: pd.Series) -> pd.Series:
        return pd.Series([model.worth(t) for t in texts], dtype=float)

    # scored before the join, so that no text is shuffled
    worths = (docs.select("doc_id", worth.asNondeterministic()("text").alias("worth"))
              .join(labels.select("doc_id", "label").dropna(), "doc_id"))
    model.threshold = worths.select(F.percentile_approx("worth", share, RANKS)).first()[0]
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Quality of every text, 0 to 1; null counts as empty and is scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score.asNondeterministic()(F.col(text))

"""Language identification in two steps: the family first, then the language.

Pairwise linear support vector machines first decide the language family of a
text; a second set, trained only on the languages of that family, separates
the close relatives.  Both see the text as relative frequencies of letter
trigrams (as UTF-8 bytes, hashed), counted over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.optimise import minimise
from colscope.llm.samples import labelled_sample, sample_features
from colscope.session import ship_package

#: Families of common languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "finnic": ("fi", "et"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "ur"),
}
UNDETERMINED = "und"
TRIGRAM_BINS = 4096
_BLOCK = 1 << 20
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigram_profile(text: str | None) -> np.ndarray:
    """Square roots of the relative trigram frequencies: a vector of length one."""
    raw = f" {(text or '').lower()} ".encode("utf-8", "replace").translate(_LETTERS)
    counts = np.zeros(TRIGRAM_BINS)
    for start in range(0, len(raw) - 2, _BLOCK):
        b = np.frombuffer(raw[start:start + _BLOCK + 2], np.uint8).astype(np.uint32)
        codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(codes, minlength=TRIGRAM_BINS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class PairwiseSvm:
    """One linear SVM for every pair of classes; the class that wins most duels is chosen."""

    classes: list[str]
    duels: np.ndarray  # one row of weights per pair of classes

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> PairwiseSvm:
        classes = sorted(set(labels))
        duels = []
        for a, b in combinations(classes, 2):
            rows = np.isin(labels, [a, b])
            side = np.where(labels[rows] == a, 1.0, -1.0)
            share = np.where(side > 0, 0.5 / (side > 0).sum(), 0.5 / (side < 0).sum())
            part = x[rows].astype(float)

            def loss(w, part=part, side=side, share=share):
                gap = np.maximum(0.0, 1.0 - side * (part @ w))
                value = share @ gap**2 + penalty / 2 * (w @ w)
                return value, penalty * w - 2 * part.T @ (share * side * gap)

            duels.append(minimise(loss, np.zeros(x.shape[1])))
        return PairwiseSvm(classes, np.array(duels).reshape(-1, x.shape[1]))

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """The class with most wins (then the larger margins) and its confidence."""
        n = len(self.classes)
        if n == 1:
            return self.classes[0], 1.0
        wins, sure = np.zeros(n), np.zeros(n)
        for (a, b), margin in zip(combinations(range(n), 2), self.duels @ profile):
            chance = 1.0 / (1.0 + np.exp(-3.0 * float(margin)))
            wins[a if margin > 0 else b] += 1
            sure[a] += chance
            sure[b] += 1.0 - chance
        best = int(np.lexsort((sure, wins))[-1])
        return self.classes[best], float(sure[best] / (n - 1))


@dataclass
class LanguageModel:
    families: PairwiseSvm
    within: dict[str, PairwiseSvm]

    def identify(self, text: str | None) -> tuple[str, float]:
        if not self.within or not has_letter(text):
            return UNDETERMINED, 0.0
        profile = trigram_profile(text)
        family, sure = self.families.choose(profile)
        lang, surer = self.within[family].choose(profile)
        return lang, sure * surer


def fit_language_model(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Train on at most ``per_language`` documents of every non-null ``lang``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Without a labelled row
    the model answers ``und`` for every text.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", F.col("lang").alias("label")), per_language)
    found, langs = sample_features(docs, sample, lambda t: trigram_profile(t).tobytes())
    if not found:
        return LanguageModel(PairwiseSvm([], np.empty((0, 0))), {})
    x = np.array([np.frombuffer(f, np.float32) for f in found])
    langs = np.array(langs)
    families = np.array([family_of(lang) for lang in langs])
    return LanguageModel(PairwiseSvm.fit(x, families),
                         {f: PairwiseSvm.fit(x[families == f], langs[families == f])
                          for f in sorted(set(families))})


def identified(model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    A null text, an empty one and one without any letter give ``und`` with
    score 0; a text of any length is read whole.
    """
    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "score"])

    return identify.asNondeterministic()(F.col(text))

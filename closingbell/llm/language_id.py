"""Tell which languages a text is written in, and in what proportions.

A model holds how often each letter trigram occurs in every language,
counted over all labelled texts. A text is then taken as a mixture:
expectation-maximisation estimates the share of each language from the
likelihood of its trigrams, and a language only joins the text's set when it
raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # trigrams are hashed into so many counters
SMOOTHING = 0.5
PENALTY = 3.0  # neighbouring trigrams share letters, so each counts for about a third
STEPS = 30
UNDETERMINED = "und"
RESULT = "lang string, score double, shares array<struct<lang:string,share:double>>"


class LanguageModel(NamedTuple):
    languages: list[str]
    chances: np.ndarray  # trigram bucket x language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams of ``text``; runs of anything but letters count as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])].astype(np.uint32)
    if len(codes) < 3:
        return np.empty(0, np.uint32)
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    mixed = first * np.uint32(2654435761) ^ second * np.uint32(2246822519) ^ third * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(16)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of a whole partition, one row per language and bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own += np.bincount(trigrams(text), minlength=BUCKETS)
    for lang, own in counts.items():
        found = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": found, "times": own[found]})


def learn(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every text with a language (columns ``text`` and ``lang``).

    The counts come to the driver as one row per language and bucket, at most
    65,536 for each language, whatever the size of the corpus.
    """
    rows = (labelled.select("lang", "text").dropna().mapInPandas(_count, "lang string, bucket int, times long")
            .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[rows["bucket"], [languages.index(lang) for lang in rows["lang"]]] += rows["times"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def mixture(chances: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages that best explain the trigrams, and their log-likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    weights = times / times.sum()
    for _ in range(STEPS if len(shares) > 1 else 0):
        before, shares = shares, shares * ((weights / (chances @ shares)) @ chances)
        if abs(shares - before).max() < 1e-3:
            break
    return shares, float(times @ np.log(chances @ shares))


def identify(text: str, model: LanguageModel) -> tuple[str, float, list[tuple[str, float]]]:
    """The main language of ``text``, its share, and the shares of all its languages."""
    times = np.bincount(trigrams(text), minlength=BUCKETS)
    found = np.flatnonzero(times)
    times = times[found]
    if not len(found) or not model.languages:
        return UNDETERMINED, 0.0, []
    chances = model.chances[found]
    order = np.argsort(-mixture(chances, times)[0], kind="stable")
    alone = int(np.argmax(times @ np.log(chances)))
    order = [alone, *(i for i in order if i != alone)]
    shares, best = mixture(chances[:, order[:1]], times)
    for size in range(2, len(order) + 1):
        more, likelihood = mixture(chances[:, order[:size]], times)
        if likelihood - best <= PENALTY * np.log(times.sum()):
            break
        shares, best = more, likelihood
    named = sorted(((model.languages[i], float(share)) for i, share in zip(order, shares)), key=lambda x: (-x[1], x[0]))
    return *named[0], named


def language(text: Column, model: LanguageModel) -> Column:
    """Main language, score and shares of a text column; ``und`` for null and for text without letters."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def apply(texts: pd.Series) -> pd.DataFrame:
        rows = [(UNDETERMINED, 0.0, []) if t is None else identify(t, shared.value) for t in texts]
        return pd.DataFrame(rows, columns=["lang", "score", "shares"])

    return apply(text)

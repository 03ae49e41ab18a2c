"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. Document frequencies
come from every text that may be learned from; the weights are trained on a
bounded sample of each language with follow-the-regularised-leader and elastic-net
penalties, which leave most of them at zero. A temperature fitted on held-back
examples turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 15
BUCKETS = 1 << BITS
ORDERS = 3  # n-grams of 1 to 3 characters
EXAMPLES = 1000  # texts of each language that the weights are trained on
EPOCHS, RATE, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.01
ROWS = 64  # texts scored together


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text, in lower case."""
    characters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total, rolled = np.zeros(BUCKETS, np.int64), np.zeros(len(characters) + 1, np.uint32)
    for order in range(1, min(ORDERS, len(characters)) + 1):
        rolled = (rolled[:-1] + characters[order - 1 :] + np.uint32(order)) * np.uint32(0x9E3779B1)
        total += np.bincount((rolled ^ rolled >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return total


@dataclass
class LanguageModel:
    """Trained weights (buckets x languages), inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of unit length."""
        rows = counts * self.idf
        return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(counts) @ self.weights / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def _document_frequencies(examples: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and the number of texts."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held[:-1] += ngram_counts(text) > 0
                held[-1] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": used, "n": held[used]})

    rows = examples.select("text").mapInPandas(tally, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(BUCKETS + 1, np.int64)
    for row in rows:
        held[row["bucket"]] = row["n"]
    return held[:-1], int(held[-1])


def _sample(examples: DataFrame, per_language: int) -> pd.DataFrame:
    """The n-gram counts of about ``per_language`` texts of each language, chosen by hashed id.

    Each language's share follows from its number of texts, so a row is chosen
    where it is read and no language has to be put in order.
    """
    sizes = {row["lang"]: row["count"] for row in examples.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    turn = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    chosen = examples.withColumn("turn", turn).where(F.col("turn") < shares[F.col("lang")] * F.lit(float(1 << 40)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(text) for text in batch["text"]]
            used = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame({"turn": batch["turn"], "lang": batch["lang"], "buckets": used, "counts": [c[u] for c, u in zip(counts, used)]})

    rows = chosen.select("turn", "lang", "text").mapInPandas(count, "turn long, lang string, buckets array<int>, counts array<int>").toPandas()
    return rows.sort_values(["turn", "lang"], ignore_index=True)


def _train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_languages: int) -> np.ndarray:
    """Follow the regularised leader over sparse rows (buckets, values), with a learning rate for each weight."""
    z, n = np.zeros((BUCKETS, n_languages)), np.zeros((BUCKETS, n_languages))
    solve = lambda z, n: np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / RATE + L2), 0.0)
    for _ in range(EPOCHS):
        for (used, values), label in zip(rows, labels):
            weights = solve(z[used], n[used])
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[used] + gradient**2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(n[used])) / RATE * weights
            n[used] = grown
    return solve(z, n)


def _fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature between 0.01 and 10 with the least log loss."""
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.01, 10, 61), key=loss)) if len(labels) else 1.0


def train_language_model(examples: DataFrame, per_language: int = EXAMPLES) -> LanguageModel | None:
    """Learn from ``examples``: id (unique), text and lang.

    Document frequencies cover all of them. The weights come from about
    ``per_language`` texts of each language, a fifth of which only serves the
    temperature. Rows with a null text or language are left out; None if
    nothing remains.
    """
    examples = examples.where("text is not null and lang is not null")
    frequencies, n_texts = _document_frequencies(examples)
    if not n_texts:
        return None
    sample = _sample(examples, per_language)
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.log((1 + n_texts) / (1 + frequencies)) + 1)
    rows = []
    for used, counts in zip(sample["buckets"], sample["counts"]):
        values = np.asarray(counts) * model.idf[used]
        rows.append((np.asarray(used), values / max(np.linalg.norm(values), 1e-12)))
    held_back = (sample["turn"] % 5 == 0).to_numpy()
    model.weights = _train([r for r, held in zip(rows, held_back) if not held], labels[~held_back], len(languages))
    scores = np.array([values @ model.weights[used] for (used, values), held in zip(rows, held_back) if held])
    model.temperature = _fit_temperature(scores, labels[held_back])
    return model


def with_language(documents: DataFrame, text: Column, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated probability of that language.

    A null text, or one without any letter, is ``und`` with score 0, and so is
    every text where there is no model.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        lettered = [i for i, t in enumerate(texts) if model and isinstance(t, str) and any(map(str.isalpha, t))]
        for start in range(0, len(lettered), ROWS):
            part = lettered[start : start + ROWS]
            chances = model.probabilities(np.stack([ngram_counts(texts.iloc[i]) for i in part]))
            found.loc[part, "lang_pred"] = [model.languages[i] for i in chances.argmax(axis=1)]
            found.loc[part, "score"] = chances.max(axis=1)
        return found

    return documents.withColumn("_language", predict(text)).select(*documents.columns, "_language.lang_pred", "_language.score")

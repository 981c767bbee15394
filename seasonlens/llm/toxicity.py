"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only toxic labels are trusted; the other texts are a mixture that holds toxic
ones too, in the share given by the class prior.  The non-negative
positive-unlabelled risk subtracts the toxic share from the unlabelled texts'
loss and never lets that part fall below zero, which would be overfitting.

A word counts by itself and by the letter runs it holds, so inflected and joined
forms of a toxic word are found too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.llm.workers import only_model, ship_package
from seasonlens.session import materialize

EDGE_SIGNS = ".,;:!?()[]{}\"'"
# Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# Bias of a model that could learn nothing: every text scores 0, or nearly.
NEVER = -30.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature; a text's margin is the bias plus the weights of its different words."""

    weights: tuple[tuple[str, float], ...]
    bias: float


def word_features(word: str) -> list[str]:
    """A lower-case word with its ends marked, and its runs of five characters."""
    marked = "<" + word.strip(EDGE_SIGNS) + ">"
    return [marked, *[marked[i : i + 5] for i in range(len(marked) - 4)]]


def different_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def _drawn(rows: DataFrame, most: int) -> DataFrame:
    return rows.orderBy(F.xxhash64("id"), "id").limit(most)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    prior: float | None = None, most_toxic: int = 3000, most_unlabelled: int = 6000, most_features: int = 4000,
) -> ToxicityModel:
    """Fit the classifier on a sample of ``docs`` drawn by hash, of bounded size.

    ``labels`` says which ids are toxic (1); every text may be drawn as
    unlabelled.  ``prior`` is the share of toxic texts; by default it is taken
    from the labels.  Without a toxic text every score is 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id is not null and toxic is not null")
    marks = marks.join(texts.select("id"), "id", "left_semi")
    if prior is None:
        prior = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = _drawn(marks.where("toxic = 1").select("id").distinct(), most_toxic).withColumn("toxic", F.lit(1))
    other = _drawn(texts.select("id").distinct(), most_unlabelled).withColumn("toxic", F.lit(0))
    drawn = materialize(texts.join(F.broadcast(toxic.union(other)), "id").select("toxic", "text"))
    sizes = {row["toxic"]: row["count"] for row in drawn.groupBy("toxic").count().collect()}
    if not prior or not sizes.get(1):
        return ToxicityModel((), NEVER)
    counted = drawn.mapInPandas(_text_counts, "feature string, toxic int, texts long").groupBy("feature")
    shares = counted.agg(*(F.sum(F.when(F.col("toxic") == side, F.col("texts")).otherwise(0)).alias(name) for side, name in ((1, "toxic"), (0, "other"))))
    # By Bayes' rule, the share of toxic texts among those with the feature, by a count lowered by 1.5 standard errors.
    precision = prior * ((F.col("toxic") - 1.5 * F.sqrt("toxic")) / sizes[1]) / ((F.col("other") + 1) / sizes[0])
    telling = shares.where(precision >= 0.5).orderBy(F.desc("toxic"), "feature").limit(most_features)
    names = [row["feature"] for row in telling.select("feature").collect()]
    if not names:
        return ToxicityModel((), NEVER)
    found = drawn.select("toxic", F.monotonically_increasing_id().alias("text_no"), "text").mapInPandas(_feature_finder(names), "toxic int, text_no long, feature int, words int")
    weights, bias = fit_positive_unlabelled(found.toPandas(), len(names), sizes[1], sizes[0], min(prior, 0.9))
    return ToxicityModel(tuple(zip(names, weights.tolist(), strict=True)), bias)


def _text_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each feature occurs, for a thousand texts at a time."""
    for frame in frames:
        for (toxic, _), texts in frame.groupby(["toxic", np.arange(len(frame)) // 1000])["text"]:
            counts: Counter = Counter()
            for text in texts:
                counts.update({feature for word in different_words(text) for feature in word_features(word)})
            yield pd.DataFrame({"feature": list(counts), "toxic": toxic, "texts": list(counts.values())})


def _feature_finder(names: list[str]):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column = {name: i for i, name in enumerate(names)}
        for frame in frames:
            rows = []
            for toxic, text_no, text in frame.itertuples(index=False):
                counts = Counter(column[f] for word in different_words(text) for f in {*word_features(word)} if f in column)
                rows += [(toxic, text_no, feature, words) for feature, words in counts.items()]
            yield pd.DataFrame(rows, columns=["toxic", "text_no", "feature", "words"])

    return find


def fit_positive_unlabelled(found: pd.DataFrame, features: int, toxic_texts: int, other_texts: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss.

    ``found`` has a row for each text (toxic, text_no) and feature in it, with the
    number of its words that have it; texts without a feature only count as texts.
    """
    sides = {}
    for toxic, texts in ((1, toxic_texts), (0, other_texts)):
        own = (found["toxic"] == toxic).to_numpy()
        sides[toxic] = (pd.factorize(found["text_no"][own])[0], found["feature"].to_numpy(int)[own], found["words"].to_numpy(float)[own], texts)
    weights, bias = np.zeros(features), -1.0
    first, second = np.zeros(features + 1), np.zeros(features + 1)

    def risk(toxic: int, sign: float) -> tuple[float, np.ndarray]:
        """Mean loss of the texts of one side if all had the class ``sign``, and its gradient."""
        text, feature, words, texts = sides[toxic]
        margin = sign * (np.bincount(text, weights[feature] * words, minlength=texts) + bias)
        slope = -sign / (1 + np.exp(np.clip(margin, -50, 50))) / texts
        return np.logaddexp(0, -margin).mean(), np.append(np.bincount(feature, slope[text] * words, minlength=features), slope.sum())

    for step in range(1, steps + 1):
        _, toxic_gradient = risk(1, 1.0)
        as_clean, as_clean_gradient = risk(1, -1.0)
        other, other_gradient = risk(0, -1.0)
        clean_gradient = other_gradient - prior * as_clean_gradient
        if other - prior * as_clean < 0:
            gradient = -clean_gradient
        else:
            gradient = prior * toxic_gradient + clean_gradient
        gradient[:-1] += decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _word_scores(model: ToxicityModel) -> tuple[dict[str, float], dict[str, float]]:
    return dict(model.weights), {}


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null and empty texts get the score of a text without any feature."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        weights, known = only_model(_word_scores, model)
        margins = np.empty(len(column))
        for i, value in enumerate(column):
            words = different_words(value.as_py())
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in words.difference(known):
                known[word] = sum(weights.get(f, 0.0) for f in {*word_features(word)})
            margins[i] = model.bias + sum(map(known.__getitem__, words))
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return score(text)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_score(F.col(text_col), model) < threshold)

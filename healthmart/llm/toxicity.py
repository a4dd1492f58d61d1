"""Toxicity scores by weak supervision.

Many simple voters each look for one insulting word, or for words that begin
alike, since insults are inflected.  Given labels are one more voter, of known
accuracy.  A generative label model estimates how accurate each other voter is
and how voters correlate, so that near copies of one voter don't count as many,
and gives each training document the probability that it is toxic.  A linear
classifier is then trained on these probabilities over a larger vocabulary and
scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Common English insults, the lexicon voters to start from.
INSULTS = ["idiot", "moron", "stupid", "dumb", "loser", "trash", "scum", "pathetic", "worthless", "disgusting", "clown",
           "imbecile", "filth", "vermin", "bastard", "jerk", "freak", "creep", "coward", "liar"]

TRAINING_DOCS = 20_000
VOCABULARY = 600
VOTERS = 64
GIVEN_ACCURACY = 0.99
MOST_EVIDENCE = 7.0
PREFIXES = (3, 4, 5, 6, 7)
DENSE_WORDS = 40
VOTE_FROM = 0.2
CACHED_WORDS = 300_000
CACHED_SIZE = 200
LETTERS = re.compile(r"[^\W\d_]+")
# What is longer is text without blanks, and counts as one word for every ``WORD_LENGTH`` characters.
LONGEST_WORD = 50
WORD_LENGTH = 6
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without blanks.
UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")


class Terms(dict):
    """Terms of each word: the word itself and its beginnings, or those among
    them that are in ``index`` once there is one.  In letters without blanks
    between words, a term may begin anywhere.  Words are read whole; those that
    are long or have many terms are not cached, which bounds memory."""

    def __init__(self, index: dict[str, int] | None = None):
        super().__init__()
        self.index = index

    def __missing__(self, word: str) -> tuple:
        found = []
        for part in LETTERS.findall(word):
            if len(part) > LONGEST_WORD or UNSPACED.search(part):
                found += [part[i:i + n] for n in (2, *PREFIXES) for i in range(len(part) - n + 1)]
            else:
                found += [f"{part}$", *(part[:n] for n in PREFIXES if len(part) >= n)]
        terms = tuple(found if self.index is None else [self.index[t] for t in found if t in self.index])
        if len(self) < CACHED_WORDS and len(word) + len(terms) <= CACHED_SIZE:
            self[word] = terms
        return terms

    def of(self, text: str) -> dict:
        """How densely each term stands in a text: 1 from one word in
        ``DENSE_WORDS`` on.  A few words more are assumed, so that a single
        word in a short text does not decide."""
        words = Counter(text.lower().split())
        found: dict = {}
        for word, n in words.items():
            for term in self[word]:
                found[term] = found.get(term, 0) + n
        total = sum(n if len(word) <= LONGEST_WORD else n * (len(word) // WORD_LENGTH) for word, n in words.items())
        size = (total + 10) / DENSE_WORDS
        return {t: min(1.0, n / size) for t, n in found.items()}


def term_density(labelled: DataFrame) -> DataFrame:
    """Each term's density summed over toxic and over other texts, and the
    number of toxic texts that have it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for batch in batches:
            for at in range(0, len(batch), 500):
                seen: dict[str, list[float]] = {}
                for text, toxic in batch[at:at + 500].itertuples(index=False):
                    for term, value in terms.of(text or "").items():
                        sums = seen.setdefault(term, [0.0, 0.0, 0])
                        sums[int(toxic)] += value
                        sums[2] += toxic
                yield pd.DataFrame([(t, *sums) for t, sums in seen.items()], columns=["term", "other", "toxic", "texts"])

    return labelled.select("text", "toxic").mapInPandas(count, "term string, other double, toxic double, texts long").groupBy(
        "term").agg(*[F.sum(c).alias(c) for c in ("other", "toxic", "texts")])


def densities(labelled: DataFrame, index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The density of each term in each training text, then whether it stands
    there at all, and the texts' labels."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms(index)
        for batch in batches:
            found = [terms.of(t or "") for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [np.array(list(f), "i4") for f in found],
                                "values": [np.array(list(f.values()), "f4") for f in found]})

    rows = labelled.select("text", "toxic").mapInPandas(find, "toxic long, terms array<int>, values array<float>").toPandas()
    x = np.zeros((len(rows), len(index)), "f4")
    for i, (terms, values) in enumerate(zip(rows["terms"], rows["values"], strict=True)):
        x[i, terms] = values
    return np.concatenate([x, x > 0], axis=1, dtype="f4"), rows["toxic"].to_numpy("f8")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LabelModel:
    """What the generative model has learnt of the voters."""

    accuracy: np.ndarray  # share of a voter's votes that are right
    correlation: np.ndarray  # between voters, within a class
    posterior: np.ndarray  # of each training text


def fit_label_model(votes: np.ndarray, given: np.ndarray, accuracy: float = GIVEN_ACCURACY, rounds: int = 30) -> LabelModel:
    """Expectation maximisation of two classes of texts in which each voter
    finds something at its own rate.  ``given`` labels (0 or 1) are independent
    votes that are right as often as ``accuracy`` says.

    A vote counts by the ratio of the voter's rates, and a voter that finds
    nothing says nothing.  Voters that correlate within a class share their
    weight, so that copies count as one.  The voters' evidence is bounded, but
    several of them together can overrule a label.
    """
    share = min(max(given.mean(), 1e-3), 1 - 1e-3)
    known = np.log(share / (1 - share)) + (2 * given - 1) * np.log(accuracy / (1 - accuracy))
    p = np.where(given > 0, accuracy, 1 - accuracy)
    for _ in range(rounds):
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - p, p)]
        covariance = sum(((votes - m) * w[:, None]).T @ (votes - m) for m, w in zip(rates, (1 - p, p), strict=True)) / len(votes)
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = covariance / np.outer(spread, spread)
        weights = np.log(rates[1] / rates[0]) / np.maximum((correlation**2).sum(0), 1)
        p = sigmoid(np.clip(votes @ weights, -MOST_EVIDENCE, MOST_EVIDENCE) + known)
    return LabelModel((p @ votes) / np.maximum(votes.sum(0), 1), correlation, p)


def fit_classifier(x: np.ndarray, p: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on soft labels,
    with classes balanced."""
    share = min(max(p.mean(), 1e-3), 1 - 1e-3)
    sure = (p / share + (1 - p) / (1 - share)) / 2 / len(p)
    weights, seen, speed = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    weights[-1] = -1
    for n in range(1, rounds + 1):
        off = sure * (sigmoid(x @ weights[:-1].astype("f4") + weights[-1]) - p)
        gradient = np.append(off.astype("f4") @ x, off.sum()) + decay * np.append(weights[:-1], 0)
        speed = 0.9 * speed + 0.1 * gradient
        seen = 0.99 * seen + 0.01 * gradient**2
        weights -= 0.1 * (speed / (1 - 0.9**n)) / (np.sqrt(seen / (1 - 0.99**n)) + 1e-8)
    return weights


def train(labelled: DataFrame, vocabulary: int = VOCABULARY, voters: int = VOTERS) -> tuple[dict[str, int], np.ndarray]:
    """Terms and weights of a classifier, from ``text`` and ``toxic`` (0 or 1).

    The caller bounds the size of ``labelled``.  Without toxic or without other
    texts the built-in insults alone decide.
    """
    total = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, other = int(total[0] or 0), int(total[1]) - int(total[0] or 0)
    if not toxic or not other:
        return {f"{w}$": i for i, w in enumerate(INSULTS)}, np.array([8.0] * len(INSULTS) + [1.0] * len(INSULTS) + [-2.0])
    ratio = (F.col("toxic") + 0.05) * other / ((F.col("other") + 0.05) * toxic)
    chosen = (term_density(labelled).where("texts > 1").withColumn("ratio", ratio)
              .orderBy(F.desc(F.col("toxic") * F.log("ratio")), "term").limit(vocabulary).toPandas())
    index = {t: i for i, t in enumerate(dict.fromkeys([*chosen["term"], *(f"{w}$" for w in INSULTS)]))}
    x, truth = densities(labelled, index)
    used = list(dict.fromkeys([*(index[t] for t in chosen["term"][chosen["ratio"] > 10][:voters]), *(index[f"{w}$"] for w in INSULTS)]))
    model = fit_label_model((x[:, used] > VOTE_FROM).astype("f8"), truth)
    return index, fit_classifier(x, model.posterior)


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from 0.5 on.

    Only ``text`` is scored, whole.  A null or empty text gets the score of a
    text without any known term, below 0.5.  Columns named ``score`` or
    ``predicted`` are replaced.
    """
    index, weights = train(labelled)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        terms = Terms(index)
        return pd.Series([sigmoid(weights[-1] + sum(weights[i] * v + weights[i + len(index)] for i, v in terms.of(t or "").items()))
                          for t in texts], dtype="f8")

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Toxicity of every document.

    A fifth of the documents, chosen by a hash of the id, is held out.  Of the
    others, at most about ``training_docs`` labelled ones train the model.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic").where("toxic IN (0, 1)").where(~held_out)
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(training_docs)
    scored = score_toxicity(docs.withColumn("held_out", held_out), docs.join(F.broadcast(chosen), "doc_id"))
    return scored.select("doc_id", "held_out", "score", "predicted")

"""Score toxicity with a classifier trained by weak supervision.

Few documents have labels, and toxic vocabulary differs by language. So word
beginnings that mark toxic documents are looked up in a labelled sample; they
and some patterns vote on each document; a generative model of the votes says
how likely each document is toxic; a linear classifier learns from that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from trendcast.llm.texts import ALPHANUMERIC, NOT_SPACE, Block, Words, _ranges, blocks, gram_hashes, map_texts, mix
from trendcast.session import ensure_rdd_checkpoint_dir

# Labelled documents that training reads at most.
MAX_TRAINING = 10_000
# How surprising a marker's share of toxic documents must be, for samples of any
# size: a language may have few toxic documents in a large one. Some markers
# pass by chance, and the linear classifier gives them little weight.
MIN_SURPRISE = 6
# Bytes of a word's beginning that are looked at; 99 is the whole word.
BEGINNINGS = (4, 5, 6, 8, 99)
PATTERNS = ("shouting", "exclaiming", "cluttered")


def _beginnings(words: Words) -> list[np.ndarray]:
    """For each length in BEGINNINGS, a hash of every word's beginning; 0 for shorter words."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)[words.block.data]
    sizes = words.ends - words.starts
    found = []
    for length in BEGINNINGS:
        ends = np.minimum(words.starts + length, words.ends)
        hashes = mix(_ranges(values, words.starts, ends) + np.uint64(length))
        found.append(np.where((sizes >= length) | (length == BEGINNINGS[-1]), hashes, np.uint64(0)))
    return found


def _patterns(block: Block, raw: Block) -> np.ndarray:
    """A row for each text: whether it is mostly capitals, exclaims often, is cluttered with symbols."""

    def share(of: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(of[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    letters = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
    capitals = np.array([65 <= b <= 90 for b in range(256)])
    marks = np.arange(256) == ord("!")
    symbols = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
    size = np.maximum(1, np.diff(raw.offsets))
    return np.stack([
        share(capitals, raw.data, raw.offsets) > 0.5 * np.maximum(1, share(letters, raw.data, raw.offsets)),
        share(marks, raw.data, raw.offsets) > 0.01 * size,
        share(symbols, raw.data, raw.offsets) > 0.03 * size,
    ], axis=1)


def _lowered(texts: pa.Array):
    """Blocks of the texts in lower case, each beside the same texts as they were."""
    for raw in blocks(texts):
        own = texts.slice(raw.first, len(raw)).fill_null("")
        low = next(blocks(pc.utf8_lower(own), limit=1 << 60))
        yield raw, low


def _sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents, near copies with the same label reduced to the smallest id."""

    def sign(_: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        """The smallest hash of five words in a row, in each of 16 orders: similar texts share most."""
        signs = []
        for block in blocks(texts):
            words = Words(block, NOT_SPACE)
            hashes = words.hashes(lower=True)
            for i in range(len(block)):
                own = hashes[words.of_text[i] : words.of_text[i + 1]]
                grams = gram_hashes(own, min(5, len(own))) if len(own) else np.zeros(1, np.uint64)
                signs.append(np.array([mix(grams ^ np.uint64(order)).min() for order in range(16)]).view(np.int64))
        return pa.array(signs, pa.list_(pa.int64()))

    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    signed = map_texts(docs.join(F.broadcast(chosen), "doc_id"), "text", "sign", ArrayType(LongType()), sign)
    group = Window.partitionBy(F.col("sign")[0], "label").orderBy("doc_id", "text")
    signed = signed.select("*", F.first("sign").over(group).alias("first"), F.row_number().over(group).alias("place"))
    shared = F.size(F.filter(F.zip_with("sign", "first", lambda a, b: a == b), lambda same: same))
    return signed.where((F.col("place") == 1) | (shared < 8)).select("doc_id", "text", "label")


def _features(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of all word beginnings that mark toxic documents."""

    def distinct(_: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        found = []
        for _, low in _lowered(texts):
            words = Words(low, ALPHANUMERIC)
            parts = np.stack(_beginnings(words), axis=1)
            found += [np.unique(parts[a:b]).view(np.int64) for a, b in zip(words.of_text[:-1], words.of_text[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    toxic, n = sample.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == n:
        return np.empty(0, np.uint64)
    seen = map_texts(sample, "text", "features", ArrayType(LongType()), distinct, ["label"])
    base = toxic / n
    counts = seen.select("label", F.explode("features").alias("feature")).where("feature != 0").groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    share = F.least(F.col("toxic") / F.col("n"), F.lit(1 - 1e-9))
    # How unlikely the share of toxic documents would be by chance, as a logarithm.
    surprise = F.col("n") * (share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    strong = counts.where((share > 0.5) & (surprise > MIN_SURPRISE))
    return np.sort(np.array([r[0] for r in strong.select("feature").collect()], np.int64).view(np.uint64))


@dataclass
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # of the features, then of the patterns
    bias: float

    def active(self, low: Block, raw: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature) of every feature that a text has, and its patterns."""
        patterns = _patterns(low, raw)
        if not len(self.features):
            return np.empty(0, np.int64), np.empty(0, np.int64), patterns
        words = Words(low, ALPHANUMERIC)
        pairs = []
        for hashes in _beginnings(words):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = np.flatnonzero(self.features[at] == hashes)
            text = np.searchsorted(words.of_text, hit, "right") - 1
            pairs.append(text * len(self.features) + at[hit])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(self.features), pairs % len(self.features), patterns

    def score(self, texts: pa.Array) -> np.ndarray:
        scores = [np.empty(0)]
        for raw, low in _lowered(texts):
            text, feature, patterns = self.active(low, raw)
            total = self.bias + np.bincount(text, self.weights[feature], len(raw)) + patterns @ self.weights[len(self.features) :]
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(scores)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """How likely each document is toxic, from votes of 1, 0 (none) and -1.

    Expectation maximisation over each voter's accuracy in either class. The
    given labels take part as one more voter that is right 19 times in 20.
    Voters that repeat each other, as their correlation within the classes
    shows, share one voice.
    """
    prior, odds = max(labels.mean(), 1e-3), np.where(labels > 0, 1.0, -1.0) * np.log(19)
    likely = 1 / (1 + np.exp(-odds))
    for _ in range(rounds):
        evidence, rest = np.zeros(votes.shape), votes.astype(float).copy()
        for y, weight in ((1, likely), (-1, 1 - likely)):
            rest -= weight[:, None] * (weight @ votes / weight.sum())
            for vote in (-1, 0, 1):
                chance = (weight @ (votes == vote) + 1) / (weight.sum() + 3)
                evidence += y * np.log(chance) * (votes == vote)
        spread = rest.std(axis=0) + 1e-9
        shared = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread)).clip(0, 1)
        np.fill_diagonal(shared, 1)
        total = evidence @ (1 / shared.sum(axis=0)) + np.log(prior / (1 - min(prior, 0.999))) + odds
        likely = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        prior = likely.mean()
    return likely


def fit_linear(rows: list[np.ndarray], patterns: np.ndarray, target: np.ndarray, n_features: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels on sparse features, by Adam over all rows."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
    weights, bias = np.zeros(n_features + patterns.shape[1]), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        total = bias + np.bincount(row, weights[column], len(rows)) + patterns @ weights[n_features:]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - target) / len(rows)
        slope = np.concatenate([np.bincount(column, error[row], n_features), error @ patterns, [error.sum()]])
        slope[:-1] += 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        change = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_training: int = MAX_TRAINING) -> Model:
    """Train on the labelled documents, at most ``max_training`` of them.

    Near copies with the same label count once in the sample. Documents without a label, and labels
    without a document or value, are left out; without labels of both kinds,
    every score is the share of toxic labels (0 if there are none). Only the
    sample's features reach the driver, so its memory is bounded.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    labels = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("int").alias("label"))
    sample = _sample(docs, labels, max_training).checkpoint()
    features = _features(sample)
    model = Model(features, np.zeros(len(features) + len(PATTERNS)), 0.0)

    def describe(_: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        found = []
        for raw, low in _lowered(texts):
            text, feature, patterns = model.active(low, raw)
            ends = np.searchsorted(text, np.arange(len(raw) + 1))
            found += [np.concatenate([feature[a:b], len(features) + np.flatnonzero(p)]) for a, b, p in zip(ends[:-1], ends[1:], patterns)]
        return pa.array(found, pa.list_(pa.int64()))

    rows = map_texts(sample, "text", "active", ArrayType(LongType()), describe, ["doc_id", "label"]).orderBy("doc_id").collect()
    if not rows:
        return Model(features, model.weights, -30.0)
    target = np.array([r.label for r in rows], float)
    active = [np.array(r.active, np.int64) for r in rows]
    patterns = np.array([np.isin(np.arange(len(PATTERNS)) + len(features), a) for a in active], float)
    active = [a[a < len(features)] for a in active]
    # Voters: features dealt into small lexicons, which vote clean if they find nothing, and the patterns.
    n_lexicons = min(12, len(features))
    votes = np.full((len(rows), n_lexicons + len(PATTERNS)), 0)
    votes[:, :n_lexicons] = -1
    for i, own in enumerate(active):
        votes[i, own % max(1, n_lexicons)] = 1
    votes[:, n_lexicons:] = patterns
    weights, bias = fit_linear(active, patterns, label_model(votes, target), len(features))
    return Model(features, weights, bias)


def score_toxicity(docs: DataFrame, model: Model, result: str = "toxicity", keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add how likely each text is toxic, from 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, result, DoubleType(), lambda _, texts: pa.array(shared.value.score(texts), pa.float64()), keep)

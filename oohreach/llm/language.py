"""Language identification: averaged hashed subword embeddings with a linear softmax.

Every run of three or four bytes of a text is hashed to a bucket with a
learned vector; the mean vector goes through a linear layer and a softmax. The
model is fitted by stochastic gradient descent on a bounded sample, its scores
are calibrated on held-back rows, and scores under the calibrated limit are
marked as not accepted.

Texts that are null or have no letter get ``und`` with score 0. Without any
labelled document every text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.llm.scan import text_chunks

BUCKETS = 1 << 14
GRAM_SIZES = (3, 4)
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def gram_buckets(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the run of ``size`` bytes at every place; BUCKETS where the text ends sooner."""
    folded = _FOLD[data]
    code = np.zeros(len(data), np.uint32)
    for k in range(size):
        code[:len(data) - k] += folded[k:] << np.uint32(8 * k)
    bucket = ((code + np.uint32(size)) * np.uint32(2654435769) >> np.uint32(18)).astype(np.int32)
    ends = bounds[1:][np.diff(bounds) > 0]
    for k in range(1, size):
        at = ends - k
        bucket[at[at >= 0]] = BUCKETS
    return bucket


@dataclass
class LanguageModel:
    """``weights[bucket]`` is a bucket's share in the logit of each language."""

    languages: list[str]
    weights: np.ndarray
    temperature: float
    limit: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        out = []
        for _, _, data, bounds in text_chunks(column, 1 << 19):
            sums, counts = np.zeros((len(bounds) - 1, len(self.languages))), np.zeros(len(bounds) - 1)
            filled = np.flatnonzero(np.diff(bounds))
            for size in GRAM_SIZES if len(filled) else ():
                bucket = gram_buckets(data, bounds, size)
                sums[filled] += np.add.reduceat(self.weights[bucket], bounds[:-1][filled], axis=0)
                counts[filled] += np.add.reduceat((bucket < BUCKETS).astype(float), bounds[:-1][filled])
            out.append(softmax(sums / np.maximum(counts, 1)[:, None] / self.temperature))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, n_languages: int, dimensions: int = 16, epochs: int = 30,
          rate: float = 30.0, batch: int = 32, seed: int = 5) -> np.ndarray:
    """Embedding table times output layer, learned from gram shares ``x`` and language numbers ``y``."""
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (x.shape[1], dimensions)).astype(np.float32)
    output = random.normal(0, 0.1, (dimensions, n_languages)).astype(np.float32)
    target = np.eye(n_languages, dtype=np.float32)[y]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // batch)):
            mean = x[rows] @ embed
            error = (softmax(mean @ output) - target[rows]) / len(rows)
            push = x[rows].T @ (error @ output.T)
            output -= np.float32(step / 30) * (mean.T @ error)
            embed -= np.float32(step) * push
    return embed @ output


def gram_shares(column: pa.Array) -> Iterator[bytes]:
    """For each text its distinct buckets and their shares, as packed bytes."""
    for _, _, data, bounds in text_chunks(column, 1 << 19):
        every = [gram_buckets(data, bounds, size) for size in GRAM_SIZES]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            counts = np.bincount(np.concatenate([x[low:high] for x in every]), minlength=BUCKETS + 1)[:BUCKETS]
            at = np.flatnonzero(counts)
            yield at.astype("<u2").tobytes() + (counts[at] / max(counts.sum(), 1)).astype("<f4").tobytes()


def fit_language_model(docs: DataFrame, sample_rows: int = 2_000, min_precision: float = 0.99) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs`` (doc_id, text, lang).

    At most about ``sample_rows`` documents are used, the same number for each
    language: those with the lowest hash of their id. A fifth of them is held
    back to set the temperature and the lowest score at which predictions
    reach ``min_precision``, or one half if all of them together do.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    if not languages:
        return None
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= max(10, sample_rows // len(languages))).drop("place").distinct())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "grams": pa.array(list(gram_shares(batch.column("text"))), pa.binary())})

    rows = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("doc_id", "lang", "text").mapInArrow(measure, "doc_id long, lang string, grams binary").collect())
    rows.sort(key=lambda row: (row.doc_id, row.lang, row.grams))
    x, y = np.zeros((len(rows), BUCKETS), np.float32), np.array([languages.index(row.lang) for row in rows])
    for k, row in enumerate(rows):
        n = len(row.grams) // 6
        x[k, np.frombuffer(row.grams[:2 * n], "<u2")] = np.frombuffer(row.grams[2 * n:], "<f4")

    held = np.arange(len(rows)) % 5 == 4
    weights = train(x[~held], y[~held], len(languages))
    temperature, limit = 1.0, 0.0
    if held.any():
        logits, truth = x[held] @ weights, y[held]
        nll = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in 2.0 ** np.arange(-6, 5)}
        temperature = float(min(nll, key=nll.get))
        p = softmax(logits / temperature)
        right, score = p.argmax(1) == truth, p.max(1)
        order = np.argsort(-score)
        precise = np.flatnonzero(np.cumsum(right[order]) >= min_precision * np.arange(1, len(truth) + 1))
        limit = 1.0 if not len(precise) else 0.5 if precise[-1] == len(truth) - 1 else float(score[order][precise[-1]])
    return LanguageModel(languages, np.vstack([weights, np.zeros((1, len(languages)))]).astype(np.float32), temperature, limit)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and whether the score is high enough to be accepted."""
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            p = model.probabilities(batch.column("text"))
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best = np.where(letters, p.argmax(1), len(model.languages))
            score = np.where(letters, p.max(1), 0.0)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score, "accepted": letters & (score >= model.limit)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")

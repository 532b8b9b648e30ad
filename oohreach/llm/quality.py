"""Quality rules: rule statistics of each document and an isolation forest over them.

Hard rules reject documents that are too short or repeat themselves. The
forest scores how few random splits set a document's statistics apart from
the corpus; scores above a limit calibrated on all labelled documents, good
and bad, are rejected too.

Null and empty texts have no words and fail the rules. Repeated rows are
judged one by one, each with the same result. Without labelled documents the
forest rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.llm.scan import ALNUM, BYTE_VALUES, NOT_SPACE, covered, mix, run_hashes, text_chunks, window_starts, words_of

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", "n_alnum", "n_bytes")

_IS_SYMBOL = np.array([b in SYMBOLS for b in range(256)])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flagged places each text has."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _in_text(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A key that is equal only for equal hashes of one text."""
    return mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))


def rule_counts(column: pa.Array, repeat_window: int = 5) -> dict[str, np.ndarray]:
    """The statistics named in COUNTS for every text of an Arrow column."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in COUNTS}
    for _, _, data, bounds in text_chunks(column):
        n = len(bounds) - 1
        words = words_of(data, bounds)

        def per_doc(doc: np.ndarray, n: int = n) -> np.ndarray:
            return np.bincount(doc, minlength=n)

        # Lines end at a newline or at the end of the text.
        newline = np.flatnonzero(data == 10)
        owner = np.searchsorted(bounds, newline, "right") - 1
        begins = np.sort(np.concatenate([bounds[:-1], newline + 1]), kind="stable")
        ends = np.sort(np.concatenate([bounds[1:], newline]), kind="stable")
        line_doc = np.repeat(np.arange(n), 1 + per_doc(owner))
        filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
        begins, ends, line_doc = begins[filled], ends[filled], line_doc[filled]
        lines = _in_text(line_doc, run_hashes(BYTE_VALUES[data], begins, ends))
        _, once = np.unique(lines, return_index=True)

        at = window_starts(words.first, repeat_window)
        windows = _in_text(words.doc[at], run_hashes(words.hash, at, at + repeat_window))
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        repeats = covered(twice, twice + repeat_window, len(words.start))

        _, new = np.unique(_in_text(words.doc, words.hash), return_index=True)
        for name, values in (
            ("n_words", words.counts),
            ("word_chars", _per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), bounds)),
            ("n_symbols", _per_text(_IS_SYMBOL[data], bounds)),
            ("n_dup_lines", per_doc(line_doc) - per_doc(line_doc[once])),
            ("n_repeat_words", per_doc(words.doc[repeats])),
            ("n_distinct_words", per_doc(words.doc[new])),
            ("n_lines", per_doc(line_doc)),
            ("n_alnum", _per_text(ALNUM[data], bounds)),
            ("n_bytes", np.diff(bounds)),
        ):
            parts[name].append(values.astype(np.int64))
    return {name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in parts.items()}


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Ratios the forest splits on, one row per text."""
    words, lines, size = (np.maximum(counts[x], 1) for x in ("n_words", "n_lines", "n_bytes"))
    return np.column_stack([
        counts["word_chars"] / words, counts["n_symbols"] / words, counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words, counts["n_distinct_words"] / np.sqrt(words), counts["n_alnum"] / size,
    ])


def hard_rules_fail(counts: dict[str, np.ndarray], min_words: int = 10, max_repeat_percent: int = 20) -> np.ndarray:
    """Too few words, or too large a share of words in passages that the text repeats."""
    return (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Random split trees in level order: node i has children 2i+1 and 2i+2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    per_tree: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, per_tree: int = 256, seed: int = 7) -> IsolationForest:
        random, levels = np.random.default_rng(seed), int(np.ceil(np.log2(per_tree)))
        nodes = 2 ** (levels + 1) - 1
        feature, split, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            members = {0: random.choice(len(rows), min(per_tree, len(rows)), replace=False)}
            for node in range(nodes):
                if node not in members:
                    continue
                own, level = rows[members[node]], int(np.log2(node + 1))
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(rows.shape[1]),) * 2
                usable = np.flatnonzero(high > low)
                if level == levels or len(own) < 2 or not len(usable):
                    depth[tree, node] = level + _expected_depth(len(own))
                    continue
                k = random.choice(usable)
                at = random.uniform(low[k], high[k])
                feature[tree, node], split[tree, node] = k, at
                left = own[:, k] < at
                members[2 * node + 1], members[2 * node + 2] = members[node][left], members[node][~left]
        return cls(feature, split, depth, min(per_tree, len(rows)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1; about 0.5 and less is ordinary."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                k = feature[node]
                step = 2 * node + 1 + (rows[every, k] >= split[node])
                node = np.where(k < 0, node, step)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / max(float(_expected_depth(self.per_tree)), 1e-9))


@dataclass
class QualityRules:
    """Fitted rules. A document fails if it is short, repeats itself or scores above ``limit``."""

    forest: IsolationForest | None
    limit: float

    def judge(self, column: pa.Array) -> dict[str, np.ndarray]:
        counts = rule_counts(column)
        failed = hard_rules_fail(counts)
        score = self.forest.score(features(counts)) if self.forest else np.zeros(len(failed))
        return counts | {"base_failed": failed, "anomaly": score, "kept": ~failed & (score <= self.limit)}


def _sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents whose ids are in the bounded table ``ids``, with their label."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = rule_counts(batch.column("text"))
            values = features(counts)
            yield pa.RecordBatch.from_pydict({"quality": batch.column("quality"), "failed": hard_rules_fail(counts), **{f"f{k}": v for k, v in enumerate(values.T)}})

    width = features({name: np.zeros(1) for name in COUNTS}).shape[1]
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("quality", "text")
    return rows.mapInArrow(measure, "quality int, failed boolean, " + ", ".join(f"f{k} double" for k in range(width))).toPandas().to_numpy(float)


def fit_quality_rules(docs: DataFrame, labels: DataFrame | None, sample_rows: int = 5_000,
                      max_good_rejected: float = 0.001, margin: float = 0.03) -> QualityRules:
    """Fit the forest and calibrate its limit.

    The trees are fitted on up to ``sample_rows`` labelled documents, those
    with the lowest hash of their id, or on as many of all documents if fewer
    than two have labels. The limit comes from every labelled document that
    passes the other rules. At most the share ``max_good_rejected`` of the good
    ones scores above it, and it lies halfway from there to the next bad ones,
    but no more than ``margin`` away.
    """
    def lowest(ids: DataFrame) -> DataFrame:
        return ids.dropna(subset=["doc_id"]).groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    known, rows = None, np.zeros((0, 0))
    if labels is not None:
        known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
        rows = _sampled_features(docs, lowest(known.join(docs.select("doc_id"), "doc_id", "left_semi")))
    if len(rows) < 2:
        rows = _sampled_features(docs, lowest(docs.select("doc_id", F.lit(None).cast("int").alias("quality"))))
    if len(rows) < 2:
        return QualityRules(None, 1.0)
    forest = IsolationForest.fit(rows[:, 2:][np.lexsort(rows[:, 2:].T)])
    return QualityRules(forest, 1.0 if known is None else _score_limit(docs, known, forest, max_good_rejected, margin))


def _score_limit(docs: DataFrame, known: DataFrame, forest: IsolationForest, max_good_rejected: float, margin: float) -> float:
    """The limit that ``fit_quality_rules`` describes, from the scores of all documents in ``known`` (doc_id, quality)."""
    # Scores are rounded up to four digits, so the aggregates hold few different values.
    score = F.ceil(F.col("anomaly") * 10_000) / 10_000
    scored = judge_documents(docs, QualityRules(forest, 1.0)).filter(~F.col("base_failed")).select("doc_id", score.alias("score")).join(known, "doc_id")
    good, bad = scored.agg(F.expr(f"percentile_disc({1 - max_good_rejected}) within group (order by if(quality = 1, score, null))"),
                           F.collect_set(F.when(F.col("quality") == 0, F.col("score")))).first()
    if good is None:
        return 1.0
    return good + min([margin, *((x - good) / 2 for x in bad if x > good)])


def judge_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """One row per document: its id, the statistics, ``base_failed``, ``anomaly`` and ``kept``."""
    names = [*COUNTS, "base_failed", "kept", "anomaly"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rules.judge(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{name: found[name] for name in names}})

    kinds = {"base_failed": "boolean", "kept": "boolean", "anomaly": "double"}
    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, " + ", ".join(f"{x} {kinds.get(x, 'long')}" for x in names))


def keep_good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rules.judge(batch.column("text"))["kept"]))

    return docs.mapInArrow(keep, docs.schema)

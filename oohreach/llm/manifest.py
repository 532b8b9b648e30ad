"""A Merkle manifest of a document table: one root digest, and a proof for every document.

Each language has a tree over its documents in order of doc_id, and one more
tree joins the languages' roots. Eight nodes that follow each other have one
parent; the last parent of a level may have fewer.

Nodes are kept in an append log, in the order in which they are complete when
leaves arrive one by one: a node stands right after its last descendant. So a
node's position follows from the sizes of the subtrees before it, and the
siblings that a proof needs are found without searching. Builders work side by
side, each on the aligned subtree of 4,096 leaves, whose nodes are one
consecutive piece of the log; further builders join the tops of the subtrees.

Null values have a digest of their own. Rows with equal ids are ordered by
their digests, so repeated rows are leaves too. An empty table has no leaves
and no root. Texts of any length are hashed by Spark and never leave its
engine. Columns other than those of the manifest are not part of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.llm.order import number_rows

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
# Levels that one builder makes above its leaves: subtrees of 8 ** 4 leaves.
LEVELS = 4
HEX = 64

_LOG = "tree long, n long, block long, first long, digests string, is_root boolean"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, and a null as a dash."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(n: int) -> int:
    """Levels above the leaves of a tree with n leaves."""
    return -(-(n - 1).bit_length() // FANOUT_BITS)


def nodes_at(n: int | np.ndarray, level: int) -> int | np.ndarray:
    return -(-n >> FANOUT_BITS * level)


def log_position(level: int, index: int | np.ndarray, n: int) -> int | np.ndarray:
    """Where the log of a tree with n leaves holds node ``index`` of ``level``.

    The node is complete with its last leaf. Before it stand all nodes of its
    own and lower levels up to that leaf, and the higher ones that were
    complete before the leaf came.
    """
    leaves = np.minimum((index + 1) << FANOUT_BITS * level, n)
    lower = sum(nodes_at(leaves, k) for k in range(level + 1))
    return lower + sum((leaves - 1) >> FANOUT_BITS * k for k in range(level + 1, height(n) + 1)) - 1


def grow(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and ``levels`` levels of parents above them."""
    out = [nodes]
    for _ in range(levels):
        out.append([digest("".join(out[-1][k:k + FANOUT])) for k in range(0, len(out[-1]), FANOUT)])
    return out


def write_log(leaves: DataFrame, folder: str) -> DataFrame:
    """Build the trees of ``leaves`` (tree, n, place, digest) and return their log, stored in ``folder``.

    A row holds consecutive log entries: a builder's whole subtree, or a single node above those subtrees.
    """
    def builder(base: int) -> object:
        def build(key: tuple, rows: pa.Table) -> pa.Table:
            tree, n, block = (x.as_py() for x in key)
            place = rows.column("place").to_numpy()
            nodes = rows.column("digest").take(pa.array(np.argsort(place))).to_pylist()
            made = grow(nodes, min(LEVELS, height(n) - base))
            found = [(log_position(base + k, (block << FANOUT_BITS * (LEVELS - k)) + i, n), x) for k, level in enumerate(made) if k or not base for i, x in enumerate(level)]
            found.sort()
            done = base + len(made) - 1 == height(n)
            if not base:
                found = [(found[0][0], "".join(x for _, x in found))]
            return pa.table({"tree": [tree] * len(found), "n": [n] * len(found), "block": [block] * len(found), "first": [int(x) for x, _ in found],
                             "digests": [x for _, x in found], "is_root": [done and k == len(found) - 1 for k in range(len(found))]})
        return build

    spark, nodes, base = leaves.sparkSession, leaves.select("tree", "n", "place", "digest"), 0
    most = leaves.agg(F.max("n")).first()[0] or 0
    while not base or base < height(most):
        block = F.shiftright("place", FANOUT_BITS * LEVELS).alias("block")
        nodes.groupBy("tree", "n", block).applyInArrow(builder(base), _LOG).write.parquet(f"{folder}/base={base}")
        # The last entry of a builder is the top of its subtree, and a leaf for the next builders.
        built = spark.read.schema(_LOG).parquet(f"{folder}/base={base}")
        tops = built.groupBy("tree", "n", "block").agg(F.max_by(F.struct("digests", "is_root"), "first").alias("top"))
        nodes = tops.where("not top.is_root").select("tree", "n", F.col("block").alias("place"), F.right("top.digests", F.lit(HEX)).alias("digest"))
        base += LEVELS
    return spark.read.schema(f"{_LOG}, base int").parquet(folder)


def roots(log: DataFrame) -> DataFrame:
    """tree and its root digest."""
    return log.where("is_root").select("tree", F.right("digests", F.lit(HEX)).alias("root"))


_STEPS = "array<struct<left:string,right:string>>"


def prove(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """``leaves`` (tree, n, place and more) with ``steps``: for each level the siblings left and right of the path to the root."""
    shift = FANOUT_BITS * LEVELS
    placed = leaves.withColumn("block", F.shiftright("place", shift))

    def read(key: tuple, rows: pa.Table, pieces: pa.Table) -> pa.Table:
        _, n, block = (x.as_py() for x in key)
        place, first, entries = rows.column("place").to_numpy(), pieces.column("first")[0].as_py(), pieces.column("digests")[0].as_py()
        steps: list[list[dict[str, str]]] = []
        for level in range(min(LEVELS, height(n))):
            low, high = block << shift - FANOUT_BITS * level, min(nodes_at(n, level), (block + 1) << shift - FANOUT_BITS * level)
            at = ((log_position(level, np.arange(low, high), n) - first) * HEX).tolist()
            here = [entries[a:a + HEX] for a in at]
            steps.append([{"left": "".join(here[k // FANOUT * FANOUT:k]), "right": "".join(here[k + 1:k // FANOUT * FANOUT + FANOUT])} for k in range(len(here))])
        within = (place - (block << shift)).tolist()
        found = [[level[k >> FANOUT_BITS * depth] for depth, level in enumerate(steps)] for k in within]
        return rows.append_column("lower", pa.array(found, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))

    def siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Log positions of the nodes beside the path above each subtree, and of the path itself."""
        for batch in batches:
            found = []
            for tree, n, block in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                for level in range(LEVELS, height(n)):
                    own = block >> FANOUT_BITS * (level - LEVELS)
                    for k in range(own // FANOUT * FANOUT, min(own // FANOUT * FANOUT + FANOUT, nodes_at(n, level))):
                        found.append((tree, block, level, k - own, int(log_position(level, k, n))))
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_pydict({name: pa.array(list(x), pa.int64()) for name, x in zip(("tree", "block", "level", "side", "position"), columns, strict=True)})

    pieces = log.where("base = 0").select("tree", "n", "block", "first", "digests")
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in placed.schema)
    below = placed.groupBy("tree", "n", "block").cogroup(pieces.groupBy("tree", "n", "block")).applyInArrow(read, f"{schema}, lower {_STEPS}")

    entries = log.select("tree", (F.col("first") + F.length("digests") / HEX - 1).cast("long").alias("position"), F.right("digests", F.lit(HEX)).alias("digest"))
    asked = pieces.select("tree", "n", "block").mapInArrow(siblings, "tree long, block long, level long, side long, position long")
    beside = asked.join(entries, ["tree", "position"]).groupBy("tree", "block", "level").agg(F.sort_array(F.collect_list(F.struct("side", "digest"))).alias("nodes"))

    def joined(keep: object) -> Column:
        return F.array_join(F.transform(F.filter("nodes", keep), lambda x: x.digest), "")

    step = F.struct("level", joined(lambda x: x.side < 0).alias("left"), joined(lambda x: x.side > 0).alias("right"))
    upper = beside.groupBy("tree", "block").agg(F.sort_array(F.collect_list(step)).alias("upper"))
    above = F.transform(F.coalesce("upper", F.array()), lambda x: F.struct(x.left.alias("left"), x.right.alias("right")))
    return below.join(upper, ["tree", "block"], "left").select(*leaves.columns, F.concat("lower", above).alias("steps"))


def fold(claimed: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, claimed, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def check_documents(docs: DataFrame, received_text: str, folder: str) -> DataFrame:
    """Build the manifest of ``docs`` in ``folder`` and check received texts against it.

    ``docs`` has doc_id, source, lang, n_chars and text, and in the column
    ``received_text`` each text as a receiver has it. One row per document:
    doc_id, lang, leaf, subroot (its language's), root, steps (its proof, from
    the leaf up), folded_root (from the received text and the proof) and
    verified, whether that is the root.
    """
    spark = docs.sparkSession
    columns = [F.col(x) for x in ("doc_id", "source", "lang", "n_chars")]
    claimed = F.when(F.col(received_text).eqNullSafe(F.col("text")), F.lit(None)).otherwise(row_digest(*columns, F.col(received_text)))
    digests = docs.select("lang", "doc_id", row_digest(*columns, F.col("text")).alias("digest"), claimed.alias("claimed"))
    placed = number_rows(digests, "lang", ["doc_id", "digest", "claimed"], f"{folder}/leaves")

    languages = placed.groupBy("lang").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    trees = number_rows(languages, "all", ["lang"], f"{folder}/trees").select(F.col("lang").alias("_lang"), "n", F.col("place").alias("tree"))
    leaves = placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
    log = write_log(leaves, f"{folder}/log")

    subroots = roots(log).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    subroots = subroots.join(trees.agg(F.count("*").alias("n")), how="cross")
    top_log = write_log(subroots, f"{folder}/top-log")
    tops = prove(subroots, top_log).join(roots(top_log), "tree").select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("top_steps"))

    steps = F.concat("steps", "top_steps")
    proven = prove(leaves, log).join(tops, "tree").select("doc_id", "lang", F.col("digest").alias("leaf"), "subroot", "root", steps.alias("steps"), F.coalesce("claimed", "digest").alias("claimed"))
    return proven.withColumn("folded_root", fold(F.col("claimed"), F.col("steps"))).withColumn("verified", F.col("folded_root") == F.col("root")).drop("claimed")

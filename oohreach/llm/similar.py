"""Similarity join on word shingles: a grouped prefix join with a Jaccard limit.

A document is its set of distinct five-word shingles (after lower-casing A-Z).
Documents with equal sets are one set from the start and are never compared with
each other.

In any order of shingles, two sets that are similar enough share several of the
first shingles of each. A first look, in order of hashes, leaves out the sets
that share too few of theirs with others. The others must share one of the
rarest shingles of each: its prefix. Shingles that only one set has come first
in that order, so a set with enough of them drops out too. Sets with the same
prefix and size form one group. Groups that share a prefix shingle are paired
if their sizes, and the places of that shingle, allow a similar pair. Only then
are the groups' members compared, shingle by shingle. Members that links
already join are not compared again.

The result is exact but for collisions of hashes. Null and empty texts and
texts without words are linked with nothing, not even with each other.
Repeated rows are linked like other equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.operators.components import connected_components
from oohreach.llm.deal import Columns, deal, pack, shuffle_partitions, take_ranges, unpack
from oohreach.llm.scan import FOLDED_VALUES, NOT_SPACE, mix, run_hashes, text_chunks, window_starts, words_of
from oohreach.session import materialize

SHINGLE = 5

# Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75

# Sets of two slices are compared in one task; slices hold about so many bytes.
SLICE_BYTES = 8_000_000

# Shingles are dealt into so many times the usual number of partitions: sorting them takes several times their size.
SHINGLE_PARTS = 4

# So many row keys are sent to all executors, to spare a shuffle of the texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: (text number, hash) pairs in order, set sizes and a key of each set."""
    n = len(bounds) - 1
    words = words_of(data, bounds, NOT_SPACE, FOLDED_VALUES)
    start = window_starts(words.first, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    start, end = np.concatenate([start, words.first[short]]), np.concatenate([start + SHINGLE, words.first[short + 1]])
    shingles, doc = run_hashes(words.hash, start, end), words.doc[start]
    order = np.argsort(shingles)
    order = order[np.argsort(doc[order].astype(np.uint32), kind="stable")]
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    shingles, doc = shingles[new], doc[new]
    sizes = np.bincount(doc, minlength=n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    edge = np.concatenate([[0], np.cumsum(sizes)])
    keys = mix((sums[edge[1:]] - sums[edge[:-1]]) ^ mix(sizes.astype(np.uint64))).view(np.int64)
    return doc, shingles, sizes, keys


def prefix_length(size: np.ndarray) -> np.ndarray:
    """So many of a set's first shingles include one of every similar set's."""
    return size - (PERCENT * size + 99) // 100 + 1


def row_key() -> Column:
    """Equal only for rows with equal id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def set_keys(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, the key of its shingle set and the set's size."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_chunks(batch.column("text")):
                _, _, sizes, key = shingle_sets(data, bounds)
                own = batch.slice(low, high - low)
                yield pa.RecordBatch.from_pydict({"doc_id": own.column("doc_id"), "row_key": own.column("row_key"), "key": key, "n_shingles": sizes.astype(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(), "text").mapInArrow(keys, "doc_id long, row_key long, key long, n_shingles long")


def fewest_shared(size: Column) -> Column:
    """So many of a set's first shingles, one and a half prefixes, are shared at least with any similar set's.

    That is half a prefix and one more, of the smallest set that can be similar.
    """
    least = F.ceil(PERCENT * size / 100)
    return F.floor((least - F.ceil(PERCENT * least / 100) + 1) / 2) + 1


def neighbours(docs: DataFrame) -> DataFrame:
    """How many of its first shingles, in order of hashes, each set shares with other sets' first ones: key, n."""
    parts = shuffle_partitions(docs)

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for _, _, data, bounds in text_chunks(batch.column("text")):
            doc, shingles, sizes, keys = shingle_sets(data, bounds)
            one = np.zeros(len(keys), bool)
            one[np.unique(keys, return_index=True)[1]] = True
            place = np.arange(len(doc)) - (np.cumsum(sizes) - sizes)[doc]
            first = one[doc] & (place < (3 * prefix_length(sizes) // 2)[doc])
            doc, shingles = doc[first], shingles[first]
            # Half a hash will do: shingles that are taken for equal only let a set through.
            yield ((shingles >> np.uint64(40)) % np.uint64(parts)).astype(np.int64), {"low": shingles.astype(np.uint32), "key": keys[doc]}

    def receive(got: Columns) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((got["key"], got["low"]))
        low, key = got["low"][order], got["key"][order]
        new = np.concatenate([[True], (low[1:] != low[:-1]) | (key[1:] != key[:-1])])
        low, key = low[new], key[new]
        edge = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1], [True]]))
        several = key[edge[:-1]] != key[edge[1:] - 1]
        key, n = np.unique(key[np.repeat(several, np.diff(edge))], return_counts=True)
        yield pa.RecordBatch.from_pydict({"key": key, "n": n})

    return deal(docs.select("text"), send, {"low": "<u4", "key": "<i8"}, receive, "key long, n long", parts).groupBy("key").agg(F.sum("n").alias("n"))


def with_neighbours(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The texts of all sets that may have a partner, one of each set; ``sets`` are the set keys of ``docs``."""
    near = sets.join(neighbours(docs), "key").filter(F.col("n") >= fewest_shared(F.col("n_shingles")))
    chosen = materialize(near.groupBy("key").agg(F.min("row_key").alias("row_key")).select("row_key"))
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    return docs.select(row_key(), "text").join(chosen, "row_key", "left_semi").select("text")


def shared_shingles(docs: DataFrame) -> DataFrame:
    """Sets that may have a partner: key, size, prefix length and shared shingles from the rarest on."""
    homes = shuffle_partitions(docs)
    parts = SHINGLE_PARTS * homes

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for _, _, data, bounds in text_chunks(batch.column("text")):
            doc, shingles, sizes, keys = shingle_sets(data, bounds)
            _, once = np.unique(keys, return_index=True)
            one = np.zeros(len(keys), bool)
            one[once] = True
            doc, shingles = doc[one[doc]], shingles[one[doc]]
            low = np.frombuffer(shingles.tobytes(), np.uint8).reshape(-1, 8)[:, :5]
            yield ((shingles >> np.uint64(40)) % np.uint64(parts)).astype(np.int64), {"low": low, "key": keys[doc], "size": sizes[doc].astype(np.int32)}

    def receive(got: Columns) -> Iterator[pa.RecordBatch]:
        # The low 40 bits of a shingle and its partition stand for it from here on.
        shingle = np.zeros((len(got["key"]), 8), np.uint8)
        shingle[:, :5] = got["low"].reshape(-1, 5)
        shingle = shingle.view(np.uint64).ravel()
        keys, first, group = np.unique(got["key"], return_index=True, return_inverse=True)
        sizes, part = got["size"][first], int(got["part"][0])
        for whole in np.unique(got["part"]) if (got["part"] != part).any() else [part]:
            own = got["part"] == whole
            order = np.lexsort((group[own], shingle[own]))
            s, g = shingle[own][order], group[own][order]
            new = np.ones(len(s), bool)
            new[1:] = (s[1:] != s[:-1]) | (g[1:] != g[:-1])
            s, g = s[new], g[new]
            begins = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))
            held = np.diff(np.append(begins, len(s)))
            rarity = np.repeat(np.ceil(np.log2(held)), held).astype(np.uint8)
            keep = rarity > 0
            s, g, rarity = s[keep], g[keep], rarity[keep]
            for some in np.array_split(np.argsort(g, kind="stable"), max(1, len(g) // 500_000)):
                if len(some):
                    low = np.frombuffer(s[some].tobytes(), np.uint8).reshape(-1, 8)[:, :5]
                    source = np.tile(np.frombuffer(int(whole).to_bytes(3, "little"), np.uint8), (len(some), 1))
                    yield pack((keys[g[some]].view(np.uint64) % np.uint64(homes)).astype(np.int64),
                               {"low": low, "source": source, "key": keys[g[some]], "size": sizes[g[some]], "rarity": rarity[some]})

    types = {"low": "u1", "key": "<i8", "size": "<i4"}
    back = {"low": "u1", "source": "u1", "key": "<i8", "size": "<i4", "rarity": "u1"}
    shared = deal(docs.select("text"), send, types, receive, "part int, " + ", ".join(f"{x} binary" for x in back), parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpack(batches, {name: np.dtype(kind) for name, kind in back.items()})
        if not len(got["key"]):
            return
        shingle = np.zeros((len(got["key"]), 8), np.uint8)
        shingle[:, :5], shingle[:, 5:] = got["low"].reshape(-1, 5), got["source"].reshape(-1, 3)
        shingle = shingle.view(np.uint64).ravel()
        order = np.lexsort((mix(shingle), got["rarity"], got["key"]))
        key, shingle = got["key"][order], shingle[order]
        edge = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key))
        size, held = got["size"][order][edge[:-1]].astype(np.int64), np.diff(edge)
        left = prefix_length(size) - (size - held)
        raw = shingle.tobytes()
        for some in np.array_split(np.flatnonzero(left > 0), max(1, len(key) // 1_000_000)):
            yield pa.RecordBatch.from_pydict({"key": key[edge[some]], "size": size[some], "prefix": left[some],
                                              "shingles": pa.array([raw[8 * edge[k]:8 * edge[k + 1]] for k in some], pa.binary())})

    return shared.repartition(homes, "part").mapInArrow(gather, "key long, size long, prefix long, shingles binary")


def prefix_groups(sets: DataFrame) -> DataFrame:
    """``sets`` with the group of each: sets of one size with the same prefix are one group."""
    return sets.withColumn("group", F.xxhash64("size", "prefix", F.expr("substring(shingles, 1, cast(8 * prefix as int))")))


def group_pairs(groups: DataFrame, typical: bool) -> DataFrame:
    """Pairs (a, b) of groups that share a prefix shingle and may be similar by size and by that shingle's places.

    With ``typical``, a is the group with the fewest shingles of its own among those of about one size that share the
    shingle, which is as many pairs as there are prefix shingles at most. Otherwise pairs of one class are left out.
    """
    parts = shuffle_partitions(groups)

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        lists = [np.frombuffer(x, np.uint64) for x in batch.column("prefix_shingles").to_pylist()]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        if counts.sum():
            shingle = np.concatenate(lists)
            of = np.repeat(np.arange(len(lists)), counts)
            size, own, group, known = (batch.column(x).to_numpy()[of] for x in ("size", "own", "group", "class"))
            place = own + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield (mix(shingle) % np.uint64(parts)).astype(np.int64), {
                "shingle": shingle, "size": size.astype(np.int32), "own": own.astype(np.int32), "place": place.astype(np.int32), "class": known, "group": group}

    def receive(got: Columns) -> Iterator[pa.RecordBatch]:
        groups, number = np.unique(got["group"], return_inverse=True)
        size, known = got["size"].astype(np.int64), np.unique(got["class"], return_inverse=True)[1]
        # How many shingles a set can share from this one on.
        rest = size - got["place"]

        def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (100 + PERCENT) * np.minimum(rest[a], rest[b]) >= PERCENT * (size[a] + size[b])

        def pairs(codes: list[np.ndarray]) -> pa.RecordBatch:
            code = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.int64)
            return pa.RecordBatch.from_pydict({"a": groups[code // len(groups)], "b": groups[code % len(groups)]})

        if typical:
            band = np.floor(np.log(size) / np.log(100 / PERCENT)).astype(np.int64)
            order = np.lexsort((number, got["own"] / size, band, got["shingle"]))
            new = np.concatenate([[True], (got["shingle"][order][1:] != got["shingle"][order][:-1]) | (band[order][1:] != band[order][:-1])])
            head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            keep = (head != order) & alike(head, order)
            yield pairs([number[head[keep]] * len(groups) + number[order[keep]]])
            return

        order = np.lexsort((size, got["shingle"]))
        opens = np.flatnonzero(np.concatenate([[True], got["shingle"][order][1:] != got["shingle"][order][:-1]]))
        several = np.minimum.reduceat(known[order], opens) != np.maximum.reduceat(known[order], opens)
        order = order[np.repeat(several, np.diff(np.append(opens, len(order))))]
        # Each entry meets the next one, then the one after it, until the sizes differ too much.
        low, step, codes, held = np.arange(len(order)), 0, [], 0
        while len(low):
            step += 1
            low = low[low + step < len(order)]
            a, b = order[low], order[low + step]
            near = (got["shingle"][a] == got["shingle"][b]) & (100 * size[a] >= PERCENT * size[b])
            low, a, b = low[near], a[near], b[near]
            keep = (known[a] != known[b]) & alike(a, b)
            first, second = np.minimum(number[a[keep]], number[b[keep]]), np.maximum(number[a[keep]], number[b[keep]])
            codes.append(first * len(groups) + second)
            held += len(first)
            if held > 2_000_000:
                yield pairs(codes)
                codes, held = [], 0
        yield pairs(codes)

    types = {"shingle": "<u8", "size": "<i4", "own": "<i4", "place": "<i4", "class": "<i8", "group": "<i8"}
    return deal(groups, send, types, receive, "a long, b long", parts).distinct()


def overlap(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many of each other set's shingles the set ``one`` has."""
    one, shingles = np.sort(one), np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, shingles), len(one) - 1)] == shingles
    sums = np.concatenate([[0], np.cumsum(hit)])
    edge = np.concatenate([[0], np.cumsum([len(x) for x in others])])
    return sums[edge[1:]] - sums[edge[:-1]]


def verify_members(pairs: pa.Table, members: pa.Table) -> pa.Table:
    """Links between similar members of paired groups; pairs that earlier links already join are passed over."""
    members = members.sort_by([("group", "ascending"), ("key", "ascending")])
    group, key, size = (members.column(x).to_numpy() for x in ("group", "key", "size"))
    packed = pa.concat_arrays(members.column("shingles").chunks).cast(pa.large_binary())
    bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1] // 8
    every, held = np.frombuffer(packed.buffers()[2], np.uint64, bounds[-1]), np.diff(bounds)
    sets = [every[x:y] for x, y in pairwise(bounds)]
    root = np.unique(members.column("class").to_numpy(), return_inverse=True)[1]
    pairs = pairs.sort_by([("a", "ascending"), ("b", "ascending")])
    a, b = pairs.column("a").to_numpy(), pairs.column("b").to_numpy()
    low, high = np.searchsorted(group, b, "left"), np.searchsorted(group, b, "right")
    edges = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1], [True]]))
    links = []
    for begin, end in pairwise(edges):
        others = take_ranges(np.arange(len(group)), low[begin:end], high[begin:end])
        for one in range(*np.searchsorted(group, [a[begin], a[begin] + 1])):
            rest = others[root[others] != root[one]]
            if not len(rest):
                continue
            # The rarest shingles tell most pairs apart: at best all others are shared.
            common = overlap(sets[one], [sets[k][:size[k] // 4 + 1] for k in rest])
            best = common + np.maximum(held[rest] - size[rest] // 4 - 1, 0)
            rest = rest[(100 + PERCENT) * best >= PERCENT * (size[one] + size[rest])]
            if not len(rest):
                continue
            common = overlap(sets[one], [sets[k] for k in rest])
            for k in rest[100 * common >= PERCENT * (size[one] + size[rest] - common)]:
                if root[k] != root[one]:
                    links.append((key[one], key[k]))
                    root[root == root[k]] = root[one]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def member_links(pairs: DataFrame, members: DataFrame, slices: int) -> DataFrame:
    """Links (a, b) between similar members of paired groups.

    Members are dealt into slices by their keys, and each pair of slices is a task of its own. It gets only the members
    that its pairs of groups name, so a large group or one with many partners is spread like all others.
    """
    members = members.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)))
    homes = members.select("group", "slice").distinct()
    placed = (pairs.join(homes.select(F.col("group").alias("a"), F.col("slice").alias("slice_a")), "a")
              .join(homes.select(F.col("group").alias("b"), F.col("slice").alias("slice_b")), "b")
              .withColumn("cell", F.col("slice_a") * slices + F.col("slice_b")))
    placed = materialize(placed)
    named = placed.select("cell", F.explode(F.array(F.struct(F.col("a").alias("group"), F.col("slice_a").alias("slice")),
                                                    F.struct(F.col("b").alias("group"), F.col("slice_b").alias("slice")))).alias("home"))
    held = named.select("cell", "home.*").distinct().join(members, ["group", "slice"]).select(F.col("cell").alias("goal"), "group", "key", "size", "class", "shingles")
    return placed.select("cell", "a", "b").groupBy("cell").cogroup(held.groupBy("goal")).applyInArrow(verify_members, "a long, b long")


def similar_links(sets: DataFrame, slices: int | None = None) -> DataFrame:
    """Links (a, b) between similar sets that connect all that similar pairs connect."""
    if slices is None:
        held = sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
        slices = max(isqrt(shuffle_partitions(sets)) + 1, held // SLICE_BYTES + 1)
    members = materialize(prefix_groups(sets).withColumn("class", F.col("key")))

    def groups(members: DataFrame) -> DataFrame:
        one = F.min("class") == F.max("class")
        return members.groupBy("group").agg(
            F.min("size").alias("size"), F.min(F.col("size") - F.octet_length("shingles") / 8).cast("long").alias("own"), F.count("*").alias("n"),
            F.min(F.expr("substring(shingles, 1, cast(8 * prefix as int))")).alias("prefix_shingles"), F.when(one, F.min("class")).otherwise(F.col("group")).alias("class"))

    # First every group meets the typical ones among its neighbours, and large groups are compared within themselves.
    # That joins nearly all copies of a text, so that few pairs are left to be compared.
    first = groups(members)
    within = first.filter("n > 1").select(F.col("group").alias("a"), F.col("group").alias("b"))
    links = materialize(member_links(group_pairs(first, typical=True).union(within), members, slices))
    roots = connected_components(links).select(F.col("node").alias("key"), "root")
    members = materialize(members.join(roots, "key", "left").withColumn("class", F.coalesce("root", "key")).drop("root"))
    return links.union(member_links(group_pairs(groups(members), typical=False), members, slices))


def similar_classes(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per document: doc_id, row_key, n_shingles, and the root and smallest doc_id of its class."""
    sets = materialize(set_keys(docs))
    shared = materialize(shared_shingles(with_neighbours(docs, sets)))
    roots = connected_components(similar_links(shared, slices)).select(F.col("node").alias("key"), "root")
    classes = (sets.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least")).join(roots, "key", "left")
               .select("key", "least", F.coalesce("root", "key").alias("root")))
    named = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("key", "root", "component_id")
    linked = F.col("n_shingles") > 0
    return (sets.join(named, "key", "left")
            .select("doc_id", "row_key", "n_shingles", F.when(linked, F.col("root")).alias("root"), F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    return similar_classes(docs, slices).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, but one row only of each class: that with the smallest id.

    Documents without words all stay.
    """
    classes = similar_classes(docs)
    first = classes.filter("root is not null").groupBy("root").agg(F.min_by("row_key", F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("row_key")).select("row_key")
    alone = classes.filter("root is null").select("row_key").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), row_key())
    one = rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
    return one.union(rows.join(alone, "row_key", "left_semi")).select("row.*")

"""Benchmark decontamination by winnowing, in native expressions.

Words are compared after lower-casing A-Z. In every window of ten consecutive
words the smallest hash of its five-word runs is the window's fingerprint, so
equal windows always have equal fingerprints, and neighbouring windows mostly
share one. Documents that share a fingerprint with a benchmark item are read
again, and each of their windows with such a fingerprint is compared in full.

A benchmark item of fewer than ten words is one window of its own length.
Null and empty texts have no words: such documents are clean and such items
match nothing. Items with equal ids count once, and items without an id mark
words but are not listed. Repeated documents are reported row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oohreach.llm.text import WORD, count_words, fold_ascii
from oohreach.session import materialize

WINDOW = 10
GRAM = 5

# Rows of benchmark windows (three numbers each) that may be broadcast; more are shuffled.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(fold_ascii(text), F.lit(WORD), F.lit(0))


def _hashes(words: Column, size: int, seed: int = 0) -> Column:
    """Hash of each run of ``size`` words; none if there are fewer words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(F.lit(seed), *[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(grams: Column) -> Column:
    """The smallest hash in each window of five-word runs."""
    width = WINDOW - GRAM + 1
    least = F.transform(F.sequence(F.lit(0), F.size(grams) - width), lambda i: F.least(*[F.get(grams, i + k) for k in range(width)]))
    return F.when(F.size(grams) >= width, least).otherwise(F.array().cast("array<bigint>"))


def _windows(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Every window of ``size`` words of ``rows`` (keys, words): its place, fingerprint and a second hash."""
    if size == WINDOW:
        grams = rows.select(*keys, _hashes(F.col("words"), GRAM).alias("grams"))
        marked = grams.select(*keys, "grams", _fingerprints(F.col("grams")).alias("prints"))
        spots = F.transform("prints", lambda p, i: F.struct(i.alias("place"), p.alias("print"), F.xxhash64(F.get("grams", i), F.get("grams", i + GRAM)).alias("whole")))
    else:
        marked = rows.select(*keys, _hashes(F.col("words"), size).alias("prints"), _hashes(F.col("words"), size, 1).alias("wholes"))
        spots = F.transform("prints", lambda p, i: F.struct(i.alias("place"), p.alias("print"), F.get("wholes", i).alias("whole")))
    return marked.select(*keys, F.inline(spots)).withColumn("size", F.lit(size))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, n_items, items and ``contaminated``.

    ``items`` lists the ids of the benchmark items found in it, as sorted strings.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    sizes = [row[0] for row in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]
    whole = keyed.select("doc_id", "text_key", count_words(F.col("text")).alias("n_words"))
    if not sizes:
        empty = F.array().cast("array<string>")
        return whole.select("doc_id", "text_key", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), empty.alias("items"), F.lit(False).alias("contaminated"))

    # A longer item has windows of ten words only; a shorter one is a single window.
    own_size = F.least(F.size("words"), F.lit(WINDOW))
    targets = materialize(_union([_windows(items.filter(own_size == size), ["item_id"], size) for size in sizes])
                          .select("item_id", "size", "print", "whole").distinct())
    small = targets.count() <= broadcast_rows

    def bounded(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # Which documents share a fingerprint with any item.
    marks = []
    for size in sizes:
        words = keyed.select("doc_id", "text_key", _words(F.col("text")).alias("words"))
        if size == WINDOW:
            grams = words.select("doc_id", "text_key", _hashes(F.col("words"), GRAM).alias("grams"))
            prints = _fingerprints(F.col("grams"))
        else:
            grams, prints = words, _hashes(F.col("words"), size)
        marks.append(grams.select("doc_id", "text_key", F.explode(F.array_distinct(prints)).alias("print")))
    suspects = _union(marks).join(bounded(targets.select("print").distinct()), "print", "left_semi").select("doc_id", "text_key").distinct()

    # Extend each shared fingerprint to its whole window.
    same = keyed.doc_id.eqNullSafe(suspects.doc_id) & (keyed.text_key == suspects.text_key)
    again = keyed.join(suspects, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", _words(F.col("text")).alias("words"))
    window = ["size", "print", "whole"]
    hits = materialize(_union([_windows(again, ["doc_id", "text_key"], size) for size in sizes])
                       .join(bounded(targets.select(*window).distinct()), window, "left_semi"))

    in_order = Window.partitionBy("doc_id", "text_key").orderBy("place", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("place") + F.col("size")
    reach = F.greatest(F.coalesce(F.max(end).over(in_order), F.lit(0)), F.col("place"))
    n_hit = (hits.select("doc_id", "text_key", F.greatest(end - reach, F.lit(0)).alias("new"))
             .groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit")))
    found = (hits.select("doc_id", "text_key", *window).distinct().join(bounded(targets), window)
             .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    per_doc = n_hit.alias("n").join(found.alias("f"), F.col("n.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("n.text_key") == F.col("f.text_key")))
    per_doc = per_doc.select(F.col("n.doc_id").alias("hit_doc"), F.col("n.text_key").alias("hit_key"), "n_hit", "items")

    listed = F.coalesce("items", F.array().cast("array<string>"))
    counted = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (whole.join(per_doc, whole.doc_id.eqNullSafe(per_doc.hit_doc) & (whole.text_key == per_doc.hit_key), "left")
            .select("doc_id", "text_key", "n_words", counted.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"), (counted > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no window with the benchmark."""
    bad = find_contamination(docs, benchmark).filter("contaminated").select(F.struct("doc_id", "text_key").alias("bad")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key")).alias("own"))
    return rows.join(bad, F.col("own").eqNullSafe(F.col("bad")), "left_anti").select("row.*")

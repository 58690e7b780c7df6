"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles.  Under each of ``HASHES`` permutations both the smallest
and the largest value are kept, so a signature of twice as many values costs one pass.  Documents
that agree on ``ROWS`` values of a band meet in a bucket; 32 bands of 4 miss a pair of likeness 0.75
with a chance of 5 in a million.  All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shared_copy, ship_package, text_or_empty

SHINGLE, PERCENT = 5, 75
HASHES, ROWS = 64, 4
#: Counters for how many sets hold a shingle, and how many holders of one shingle meet in one part of a join.
COUNTERS, PART = 1 << 18, 1000

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_ODD = np.random.default_rng(7).integers(0, 1 << 63, HASHES + SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """The set of hashed shingles, sorted. Words end at ASCII white space; A to Z count as a to z.

    A text of fewer than five words is one shingle, one without words has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    blank = _BLANK[raw]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1])) if len(raw) else raw
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw)))) if not starts[0] else None
    if place is None:
        return shingles(text.lstrip(" \t\n\v\f\r"))
    powers = np.cumprod(np.full(place.max() + 1, _MIX[0], np.uint64))
    words = _mixed(np.add.reduceat(np.where(blank, 0, raw.astype(np.uint64) + np.uint64(1)) * powers[place], starts))
    n = min(SHINGLE, len(words))
    return np.unique(_mixed(sum(words[i : len(words) - n + 1 + i] * _ODD[HASHES + i] for i in range(n)) + np.uint64(n)))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a set under each permutation."""
    low, high = np.full(HASHES, ~np.uint64(0)), np.zeros(HASHES, np.uint64)
    for start in range(0, len(found), 1024):
        values = found[start : start + 1024, None] * _ODD[:HASHES]
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    return (np.concatenate([low, high]) >> np.uint64(32)).astype(np.int64)


def _digest(found: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([_mixed(found * k).sum(dtype=np.uint64) for k in _MIX[:2]]).tobytes()


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            values = np.concatenate([signature(s) for s in sets] or [np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(_digest, sets), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * 2 * HASHES, pa.int32()), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, signature array<long>"
    )


def _sets(docs: DataFrame) -> DataFrame:
    """``digest, shingles`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sets = [shingles(t) for t in batch["text"].slice(start, 256).to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.binary()), lists], ["digest", "shingles"])

    return docs.select(text_or_empty().alias("text")).mapInArrow(run, "digest binary, shingles array<long>")


def _sets_of(needed: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``digest, shingles`` of the sets with a ``digest`` in ``needed``, each once."""
    wanted = classes.join(needed, "digest", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    sets = _sets(docs.join(wanted, "doc_id", "left_semi")).join(needed, "digest", "left_semi")
    return shared_copy(sets.dropDuplicates(["digest"]), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` of different sets whose likeness is high enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return both.where(100 * shared >= PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> 20) & (COUNTERS - 1)


def _holders(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, by its counter; shingles that share a counter are added up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(_counter(batch["shingles"].flatten().to_numpy()), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(COUNTERS, np.int64)
    holders[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return holders


def _rarest(sets: DataFrame) -> DataFrame:
    """``shingle, digest, n, most``: the rarest shingles of each set of ``n``.

    All sets order their shingles alike, rare ones first.  If a shingle is the first that two sets share, all
    they share lies from there on in both.  ``most`` is the size of the largest set for which that can be
    enough for a link.  Shingles of a single set are left out.
    """
    holders = _holders(sets)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for i, found in enumerate(part["shingles"]):
                    found = found.values.to_numpy()
                    n, held = len(found), holders[_counter(found)]
                    order = np.lexsort((found, held))[: n - -(-PERCENT * n // 100) + 1]
                    most = (100 + PERCENT) * (n - np.arange(len(order))) // PERCENT - n
                    shared = held[order] > 1
                    order, most = order[shared], most[shared]
                    rows.append((found[order], np.full(len(order), i), np.full(len(order), n), most))
                shingle, at, n, most = (np.concatenate(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle), part["digest"].take(pa.array(at)), pa.array(n), pa.array(most)], ["shingle", "digest", "n", "most"]
                )

    return sets.mapInArrow(run, "shingle long, digest binary, n long, most long")


def _possible_links(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of the sets ``digest, root`` that can be linked and have different roots."""
    rows = shared_copy(_rarest(sets).join(apart, "digest"), "near-rarest")
    rows = rows.join(rows.groupBy("shingle").agg(F.min("n").alias("least")), "shingle").where("most >= least").drop("least")
    groups = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    rows = shared_copy(rows.join(groups.where("low < high").drop("low", "high"), "shingle"), "near-rarest")
    one = rows.withColumn("part", F.pmod(F.xxhash64("digest"), "parts")).alias("x")
    other = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    met = one.join(other, ["shingle", "part"]).where("x.root < y.root AND x.most >= y.n AND y.most >= x.n")
    return met.select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")).distinct()


def _apart(groups: DataFrame) -> DataFrame:
    """Values of groups, written before they are joined to the groups' rows.

    A join that follows directly on the aggregate would keep all rows of a group in one task;
    on the written values, adaptive execution can broadcast them or split a large group.
    """
    return shared_copy(groups, "near-groups")


def connect(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b``: every node but the smallest of each as ``a``, with that as ``b``.

    Large and small stars take turns: each node's neighbours are tied to its smallest neighbour, first
    the larger ones, then the smaller ones, until nothing changes.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        seen = edges.union(edges.select("b", "a")) if larger else edges
        least = _apart(seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        moved = seen.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        return tied.where("a > b").distinct()

    edges = shared_copy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near-links")
    state = None
    while state != (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()):
        edges = shared_copy(star(star(edges, True), False), "near-links")
    return edges


def near_components(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by near-equal texts: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets share at least 75 in 100 shingles.  ``component_id`` is the
    smallest doc_id that can be reached over links; ``kept`` marks the document with that id.  Texts
    without words, NULL among them, are linked with nothing.

    Equal sets count once.  In every bucket all sets are compared with the one that meets most others in
    all its buckets, as the origin of many edited copies does.  That joins most of what belongs together.
    The sets of buckets that still hold several components are then searched for all further links:
    two sets can only be linked if they share one of their rarest shingles.  Edited copies that are too
    far from their origin differ from it in just these, so few pairs have to be compared.
    """
    ship_package(docs.sparkSession)
    bands = [F.xxhash64(F.lit(i), *[F.get("signature", F.lit(i + k)) for k in range(ROWS)]) for i in range(0, 2 * HASHES, ROWS)]
    signed = shared_copy(_signed(docs).select("doc_id", "n_shingles", "digest", F.array(*bands).alias("buckets")), "near-signatures")
    classes = shared_copy(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")),
        "near-classes",
    )
    rows = classes.select(F.explode("buckets").alias("bucket"), "digest", "n")
    sizes = _apart(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    met = shared_copy(rows.join(sizes, "bucket"), "near-buckets")
    ranked = met.join(met.groupBy("digest").agg(F.sum("size").alias("rank")), "digest")
    heads = _apart(ranked.groupBy("bucket").agg(F.max(F.struct("rank", "digest", "n")).alias("head")))
    near = (F.col("digest") != F.col("head.digest")) & (100 * F.least("n", "head.n") >= PERCENT * F.greatest("n", "head.n"))
    pairs = met.join(heads, "bucket").where(near).select(F.col("digest").alias("a"), F.col("head.digest").alias("b"))
    pairs = shared_copy(pairs.distinct(), "near-pairs")
    roots = connect(_confirmed(pairs, _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), classes, docs)))
    placed = met.where("size > 2").join(roots.toDF("digest", "root"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    mixed = _apart(placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high"))
    apart = shared_copy(placed.join(mixed, "bucket", "left_semi").select("digest", "root").distinct(), "near-apart")
    sets = _sets_of(apart.select("digest"), classes, docs)
    roots = connect(roots.union(_confirmed(_possible_links(apart, sets), sets)))
    placed = classes.select("digest", "first_id").join(roots.toDF("digest", "root"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = placed.join(_apart(placed.groupBy("root").agg(F.min("first_id").alias("component_id"))), "root").select("digest", "component_id")
    found = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )

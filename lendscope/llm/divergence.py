"""Which words set the sources of a language apart, and how far the sources differ from one another.

Terms are counted within each task and stored as text beside a 64-bit digest.  All further
counting shuffles digests only.  Where the smallest and the largest text of a digest differ, several terms share
it; these few are counted again by their text.  The text is joined back for the terms that are kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import shared_copy, ship_package, text_or_empty

DOCUMENTS, TERMS = 10, 10
#: Shares are whole numbers of this unit; every count is raised by ``SMOOTHING``.
UNIT, SMOOTHING = 1_000_000_000, 2
#: Letters A to Z and everything outside ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Different terms that a task gathers before it passes them on, and rows of counts that are compared in one group.
GATHERED, COMPARED = 1_000_000, 250_000
#: Bits of the filter that holds back the texts of rare terms; it is sent to every task as 64-bit words.
SLOTS = 1 << 26
KEY = ["lang", "digest", "twin"]


def _local_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents`` of each task; an empty term stands for a source without any."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in found.items():
                size = len(n)
                columns = [pa.repeat(lang, size), pa.repeat(source, size), pa.array(n, pa.binary()).cast(pa.string())]
                numbers = [pa.array(n.values(), pa.int64()), pa.array(map(documents.__getitem__, n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + numbers, ["lang", "source", "term", "n", "documents"])
            found.clear()

        gathered = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                n, documents = found[lang.as_py(), source.as_py()]
                before = len(n)
                terms = TERM.findall(text.as_buffer().to_pybytes().lower())
                n.update(terms)
                documents.update(set(terms))
                n.setdefault(b"", 0)
                gathered += len(n) - before
                if gathered > GATHERED:
                    yield from counted()
                    gathered = 0
        yield from counted()

    named = docs.select(*[text_or_empty(c).alias(c) for c in ("lang", "source", "text")])
    return named.mapInArrow(run, "lang string, source string, term string, n long, documents long")


def _common(rows: DataFrame, *key: str) -> DataFrame:
    """Counts by source of the keys that occur in enough documents of their language."""
    # rows are counted by task already, so one shuffle by key serves both steps
    counts = rows.repartition("lang", *key).groupBy("lang", "source", *key).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same = Window.partitionBy("lang", *key)
    found = counts.withColumn("in_all", F.sum("documents").over(same)).withColumn("lang_n", F.sum("n").over(same))
    return found.where(F.col("in_all") >= DOCUMENTS).drop("documents", "in_all")


def _possible(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``terms`` whose digest may be among ``candidates``, so that hardly any other text is shuffled."""
    slot = F.pmod(F.xxhash64("lang", "digest"), F.lit(SLOTS))
    place = {"word": F.floor(slot / 64), "bit": F.pmod(slot, F.lit(64)).cast("int")}
    words = candidates.withColumns(place).groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit")).alias("bits"))
    return terms.withColumns(place).join(F.broadcast(words), "word").where(F.getbit("bits", "bit") == 1).drop("word", "bit", "bits")


def _kept_terms(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of kept terms, ``lang, source, digest, twin, n, lang_n``, and their texts, ``lang, digest, twin, term``.

    ``twin`` is 0, or numbers the terms that share a digest.
    """
    terms = stored.where("term != ''")
    candidates = shared_copy(_common(terms.drop("term"), "digest"), "divergence-candidates")
    # each task sends a text once, however many sources use it
    texts = _possible(terms, candidates).groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    names = shared_copy(texts.join(candidates.select("lang", "digest").distinct(), ["lang", "digest"], "left_semi"), "divergence-names")
    shared = names.where("term != last").select("lang", "digest")
    apart = _common(terms.join(shared, ["lang", "digest"], "left_semi"), "digest", "term")
    apart = apart.withColumn("twin", F.dense_rank().over(Window.partitionBy("lang", "digest").orderBy("term")))
    apart = shared_copy(apart, "divergence-twins")
    single = candidates.join(shared, ["lang", "digest"], "left_anti").withColumn("twin", F.lit(0))
    counts = shared_copy(single.unionByName(apart.drop("term")), "divergence-counts")
    single_names = names.where("term = last").select(*KEY[:2], F.lit(0).alias("twin"), "term")
    return counts, single_names.union(apart.select(*KEY, "term").distinct())


def _share(n: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a count among all of its group, in whole units; decimals keep it exact."""
    scaled = (F.col(n) if isinstance(n, str) else n).cast("decimal(28,0)") + SMOOTHING
    return (F.lit(1) + F.floor(F.call_function("div", scaled * F.lit(UNIT).cast("decimal(10,0)"), F.expr(f"{total} + 2 * {terms}").cast("decimal(20,0)")))).cast("long")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_sums(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between all sources of a language, added up over some of its terms."""
    names = sources["source"].to_pylist()
    row_keys = np.stack([terms[c].to_numpy().astype(np.int64) for c in ("digest", "twin")], 1)
    rows, at = np.unique(row_keys, axis=0, return_inverse=True)
    shares = np.tile(sources["least"].to_numpy(), (len(rows), 1))
    place = {name: i for i, name in enumerate(names)}
    shares[at.ravel(), np.array([place[s] for s in terms["source"].to_pylist()], int)] = terms["share"].to_numpy()
    found = []
    for i in range(len(names)):
        own = shares[:, i : i + 1]
        found.append(((own - shares) ** 2 // (own + shares)).sum(0))
    values = np.array(found, np.int64)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    labels = sources["source"].combine_chunks()
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(one)), "source": labels.take(pa.array(one)), "item": labels.take(pa.array(other)), "value": values[one, other]})


def compare_sources(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """How sources differ in their use of words: ``lang, source, part, item, value, rank``.

    A term is a run of letters A to Z and characters outside ASCII; only A to Z are lower-cased.  Each language
    keeps the terms that occur in at least 10 of its documents.  NULL in ``text``, ``lang`` or ``source``
    counts as empty; repeated rows count as documents of their own.  With p and q the smoothed shares of a term in
    two groups, the difference is ``(p - q)^2 / (p + q)``, rounded down.

    Part ``pair`` compares a source with every other source of its language over all kept terms.  Part
    ``term`` lists the terms that a source uses more than its language does, up to rank 10.  Ranks run from the
    largest value, then by item.  An empty table, and a language with one source and no kept term,
    give no rows.  ``digest`` is what terms are shuffled by, a 64-bit hash if not given.

    The result has a row for each pair of sources, so the list of sources, which is copied to each group of
    terms, is always small beside it.
    """
    ship_package(docs.sparkSession)
    key = F.xxhash64("term") if digest is None else digest
    stored = shared_copy(_local_counts(docs).withColumn("digest", key), "divergence-terms")
    counts, names = _kept_terms(stored)

    per_term = counts.groupBy(*KEY).agg(F.first("lang_n").alias("n"))
    langs = per_term.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("rows"))
    groups = stored.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    parts = F.ceil(F.sum("rows").over(Window.partitionBy("lang")) / COMPARED)
    groups = shared_copy(groups.withColumn("parts", F.greatest(parts, F.lit(1))), "divergence-groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    placed = shares.select("lang", "source", "digest", "twin", "share", F.pmod(F.xxhash64("digest", "twin"), "parts").alias("part"))
    least = F.when(F.col("terms") > 0, _share(F.lit(0), "total", "greatest(terms, 1)")).otherwise(1)
    listed = groups.select("lang", "source", least.alias("least"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    compared = placed.groupBy("lang", "part").cogroup(listed.groupBy("lang", "part")).applyInArrow(
        _pair_sums, "lang string, source string, item string, value long"
    )
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    group = Window.partitionBy("lang", "source")
    typical = shares.withColumn("lang_share", _share("lang_n", "lang_total", "terms")).where("share > lang_share")
    valued = typical.select("source", *KEY, _difference("share", "lang_share").alias("value"))
    leading = valued.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= TERMS)
    terms = leading.join(names, KEY).select("lang", "source", F.col("term").alias("item"), "value")

    ranked = group.orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    return pairs.union(terms.where(F.col("rank") <= TERMS))

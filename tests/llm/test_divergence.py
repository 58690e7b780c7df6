"""Comparison of sources against a direct count."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendscope.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string, n int"


def compared(rows):
    """All result rows, counted without Spark."""
    terms, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        terms[lang, source].update(words)
        documents[lang].update(set(words))
        sources[lang].add(source)
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]
        whole = Counter({t: sum(terms[lang, s][t] for s in names) for t in kept})

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        q = shares(whole)
        for source in names:
            p = shares(terms[lang, source])
            pairs = []
            for other in names - {source}:
                r = shares(terms[lang, other])
                pairs.append((-sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), other.encode(), other))
            top = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode(), t) for t in kept if terms[lang, source][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def documents():
    """Made-up texts: languages of different size, a source without terms, NULLs, odd characters and rare words."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "ABcdéß中" for b in "xyZ"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["web", "web", "news", "böok", None])
        text = " ".join(rng.choices(words, [1 / (k + 1 + len(source or "") % 3) for k in range(len(words))], k=rng.randrange(40)))
        rows.append((i, rng.choice([text, text, text.replace(" ", "1,"), None]), lang, source, "x", i))
    return rows + [(900, None, "fr", "a", "x", 1), (901, "seul", "fr", "b", "x", 1), (902, "...", "en", "empty", "x", 1), (903, "x", "it", "a", "x", 1)]


@pytest.mark.parametrize("digests", [None, 4])
def test_equal_to_a_direct_count_even_if_terms_share_digests(spark, digests):
    rows = documents()
    found = divergence.compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), digests and F.xxhash64("term") % digests)
    assert sorted(map(tuple, found.collect())) == compared(rows)


def test_counts_passed_on_early_and_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED", 7)
    rows = documents()
    assert sorted(map(tuple, divergence.compare_sources(spark.createDataFrame(rows, SCHEMA)).collect())) == compared(rows)


def test_an_empty_table_has_no_sources(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []

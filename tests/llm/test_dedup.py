"""Exact, near and line deduplication against brute force; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, line_dedup, near_dedup

WORDS = [f"w{i}" for i in range(400)]


def odd_texts():
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=n)) for n in (3, 5, 12, 80, 200, 400)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "One"), (5, base[2]), (5, base[2]), (6, base[2].replace(" ", "  ")), (None, "lost id")]
    for i, text in enumerate(base * 12):
        words = text.split()
        for _ in range(draw.randint(0, 1 + len(words) // 25)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        rows.append((100 + i, " ".join(words)))
    return [*rows, (999, "long " * 30_000)]


@pytest.mark.parametrize("together,digest", [(500, True), (3, True), (3, False), (500, False)])
def test_exact_copies(texts, monkeypatch, together, digest):
    monkeypatch.setattr(exact_dedup, "TOGETHER", together)
    if not digest:  # all texts share one digest, so only their content can tell them apart
        monkeypatch.setattr(exact_dedup, "content_digest", lambda content: F.lit("same"))
    rows = odd_texts()
    found = exact_dedup.mark_equal_texts(texts(rows)).collect()
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), -1 if doc is None else doc))
    expected = Counter()
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc in members:
            expected[doc, keep, len(members), hashlib.sha256(content.encode()).hexdigest() if digest else "same"] += 1
    number = lambda x: -1 if x is None else x
    assert Counter((number(r.doc_id), number(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    if not digest:
        return
    staying = exact_dedup.drop_equal_texts(texts(rows))
    assert staying.columns == ["doc_id", "text", "lang", "score"]
    assert staying.count() == len(groups)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def edited_family():
    """Copies of one text with few edits, and pairs too far from it whose only link is to each other."""
    draw = random.Random(6)
    origin = draw.choices(WORDS, k=150)
    new = (f"new{i}" for i in range(10_000))

    def edited(words, places):
        return [next(new) if i in places else w for i, w in enumerate(words)]

    texts = [origin, *(edited(origin, draw.sample(range(150), 1)) for _ in range(100))]
    for _ in range(250):
        start = draw.randrange(5, 60)
        far = edited(origin, range(start, start + 7))
        texts += [edited(far, {p, p + 6}) for p in (start + 15, start + 50)]
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("family", [odd_texts, edited_family])
def test_near_copies(texts, family):
    rows = [r for r in family() if r[0] is not None]
    sets = [(doc, shingle_set(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}
    for doc, a in sets:
        for other, b in sets:
            if a and b and root[doc] != root[other] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[doc], root[other]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_dedup.near_components(texts(rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == Counter((d, len(s), root[d], root[d] == d) for d, s in sets)


def test_repeated_lines(texts):
    rows = [
        (1, "a b\nc d\ne f\ng h"), (2, "x\na b \n\nc d\ne f\ny"), (3, "c d\ne f"), (4, None), (5, "r\nr\nr\nr"), (6, "c d\ne f\ng h\nz\na b\nc d\ne f"),
    ]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_lines(texts(rows)).collect()}
    assert found == {
        1: ("a b\nc d\ne f\ng h", 4, 0), 2: ("x\n\ny", 6, 3), 3: ("c d\ne f", 2, 0), 4: ("", 1, 0), 5: ("r\nr\nr", 4, 1), 6: ("z", 7, 6),
    }


def without_repeated_lines(rows):
    """The same rule, document by document."""
    first, kept = {}, {}
    for doc, text in sorted((d, t or "") for d, t in rows):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        going = set()
        for places in zip(full, full[1:], full[2:]):
            window = tuple(lines[i].strip() for i in places)
            where, old = first.setdefault(window, (doc, places))
            if (where, old) != (doc, places):
                going |= set(places) - (set(old) if where == doc else set())
        kept[doc] = "\n".join(line for i, line in enumerate(lines) if i not in going), len(lines), len(going)
    return kept


def test_repeated_lines_equal_a_direct_search(texts):
    draw = random.Random(8)
    line = lambda: draw.choice(["a", "b", "c", "d", "e"]) + draw.choice(["", "", "\r", "\t"])
    rows = [(i, "\n".join(draw.choice(["", " "]) + line() if draw.random() < 0.9 else " \t" for _ in range(draw.randint(0, 9)))) for i in range(150)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_lines(texts(rows)).collect()}
    assert found == without_repeated_lines(rows)


@pytest.mark.parametrize("operator", [exact_dedup.mark_equal_texts, exact_dedup.drop_equal_texts, near_dedup.near_components, line_dedup.drop_repeated_lines])
def test_no_documents(texts, operator):
    assert operator(texts([])).count() == 0

"""Chat rendering, fingerprints, page extraction, tokenising and packing; all input is made up for the tests."""

import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lendscope.llm import chat, fingerprints, main_text, packing, sentence_pieces, words

ODD = [None, "", " ", "a", "  two  spaces\n\n\tand tabs ", "▁▁a ▁b", "<s> </s> <|endoftext|>", "a  <|endoftext|>\n\n<|endoftext|>b", "日本語 🙂 é̂", "a  b \n c", "x" * 3000, "word " * 9000]


def test_chats(spark):
    said = {1: "ab", 2: "abc", 3: "abc", 4: "b", 5: "abd", 6: "a"}
    rows = [(conv, i, "user" if i % 2 == 0 else "assistant", t) for conv, turns in said.items() for i, t in enumerate(turns)]
    rows += [(2, 0, "user", "a"), (7, 0, None, None), (7, 1, "user", "<|im_end|>")]
    found = {r.conv_id: r for r in chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in found.items()} == {2: (3, 2), 4: (1, 1), 5: (3, 1), 7: (2, 1)}
    assert found[4].text == "<|im_start|>user\nb<|im_end|>\n"
    assert found[7].text == "<|im_start|>user\n<|im_end|>\n<|im_start|>user\n|im_end|><|im_end|>\n"


def test_turns_without_a_conversation_are_separate(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "user", "b"), (None, 1, "user", "b"), (None, 2, "user", None), (1, 2, "user", "b")]
    found = chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    expected = [(None, 1, 1, "a"), (None, 1, 1, ""), (1, 1, 2, "b")]
    assert {(r.conv_id, r.n_turns, r.n_copies, r.text) for r in found} == {(*r[:3], f"<|im_start|>user\n{r[3]}<|im_end|>\n") for r in expected}
    assert len(found) == len(expected)


def test_winnowing_keeps_the_rightmost_smallest_hash_of_each_window():
    draw = random.Random(2)
    for text in ["", "ab", "a" * 300, *("".join(draw.choices("abc ", k=n)) for n in (9, 80, 700))]:
        hashes = fingerprints.gram_hashes(text) >> np.uint64(24)
        expected = set()
        for end in range(1, len(hashes) + fingerprints.WINDOW):
            window = range(max(0, end - fingerprints.WINDOW), min(end, len(hashes)))
            if window:
                expected.add(min(window, key=lambda i: (hashes[i], -i)))
        kept, places = fingerprints.winnow(text)
        assert places.tolist() == sorted(expected)
        assert kept.tolist() == [hashes[i] for i in sorted(expected)]


def test_fingerprints_of_equal_and_different_texts(texts):
    docs = fingerprints.with_fingerprints(texts([(i, t) for i, t in enumerate(ODD)]), own="text", language="lang")
    rows = docs.select("doc_id", fingerprints.likeness("own", "own").alias("same"), fingerprints.likeness("own", "language").alias("other")).collect()
    assert len(rows) == len(ODD) and all(r.same == 1 and r.other == 0 for r in rows)


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(3)
    for _ in range(60):
        n = draw.randint(1, 8)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        ties = {(i, j): draw.uniform(0, 1.5) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.4}
        price = lambda labels: sum(c for c, x in zip(costs, labels) if x) + sum(t for (i, j), t in ties.items() if labels[i] != labels[j])
        best = min(price([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert abs(price(main_text.content_labels(costs, ties)) - best) < 1e-6


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Title</h1><p>First &amp;  <b>se</b>cond<br>line.<p>Next.<div class=ad>Buy now.</div>
    <script>var t="</p>";</script></article><section id=comments><p>A long comment of a reader, with many words in it.</p></section><footer>&copy; us</footer>"""
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "v", "", 0), (4, "w", "<p>Only words.", 0)]
    found = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in found} == {1: ("Title First & second line. Next.", 32), 2: ("", 0), 3: ("", 0), 4: ("Only words.", 11)}


LONG = "A long paragraph, made up for the test, with enough words to be taken for an article. " * 3


@pytest.mark.parametrize(
    "page",
    [
        '<body><div><p>{}</p></div><div class="comment-body"><p>I like it.</p></div><div class="footer-content">All rights.</div></body>',
        '<div class="content with-sidebar"><div><p>{}</p></div><div class="sidebar"><p>Links here.</p></div></div>',
        '<div class="site-name">Site</div><div class="page sidebar-right"><article><p>{}</p><div class="ad">Buy.</div></article></div>',
        "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
        "<head><style>p{{}}</style><p>{}</p>",
        "<head><title>T</title>{}",
    ],
)
def test_whole_article_stays(page):
    assert main_text.main_text(page.format(LONG)).startswith(LONG.strip())


def test_neighbours_decide_about_short_blocks(monkeypatch):
    page = f"<body><div>Our site</div><div><p>{LONG}<p>Second part<p>{LONG}<ul><li>one point<li>another point</ul><p>{LONG}</div><div>Contact us</div>"
    article = f"{LONG}Second part {LONG}one point another point {LONG}".strip()
    assert main_text.main_text(page) == article
    monkeypatch.setattr(main_text, "NEIGHBOUR", 0)
    monkeypatch.setattr(main_text, "SIBLING", 0)
    assert main_text.main_text(page) != article


@pytest.mark.parametrize(
    "page,text",
    [
        ("<form id=page><div>Menu</div><div><p>{0}<p>{0}</div><input value=x></form>", "{0} {0}"),
        ("<article><p>{0}</article><form>Your mail address <input></form>", "{0}"),
        ("<p>First<script>a()</script>, <img src=x>second<!-- x -->, third<br>and last.", "First, second, third and last."),
        ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</article>", "Let x=2 hold."),
        ("<p>Before.<![foo[ x ]]> After.</p><![CDATA[ y ]]><![", "Before. After."),
        ("<article><p><a href=x>A link around<div>a block</div></a><p>{0}</article>", "A link around a block {0}"),
    ],
)
def test_pages_with_unusual_markup(page, text):
    assert main_text.main_text(page.format(LONG.strip())) == text.format(LONG.strip())


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert main_text.main_text("<div>" * 20_000 + LONG + "<b>" * 20_000 + "</i>" * 20_000) == LONG.strip()
    assert time.process_time() - start < 3


def test_no_pages(spark):
    assert main_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pieces_equal_the_library(texts):
    draw = random.Random(4)
    cases = [*ODD, *("".join(draw.choices(" \n\t ab'sé,.1▁日", k=draw.randint(1, 40))) for _ in range(500))]
    library = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())
    for r in sentence_pieces.encode_texts(texts(list(enumerate(cases))), sentence_pieces.model_path()).collect():
        ids = library.encode(cases[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))


def test_another_merge_order_is_noticed():
    with open(sentence_pieces.model_path(), "rb") as f:
        vocabulary = sentence_pieces.MergeVocabulary(f.read())
    vocabulary.scores = {piece: -score for piece, score in vocabulary.scores.items()}
    with pytest.raises(ValueError, match="library"):
        list(vocabulary.learn([" international", " understanding"]))


def test_packing_places_every_id_once(texts):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    found = packing.pack_documents(texts(list(enumerate(ODD * 5))), packing.tokenizer_path(), length=256).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in found:
        documents[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(ODD * 5):
        assert sum((documents[i][k] for k in sorted(documents[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        total = sum(pieces.values())
        assert sorted(pieces) == [sum(pieces[k] for k in sorted(pieces) if k < at) for at in sorted(pieces)]
        assert total <= 256 and total & (total - 1) == 0


@pytest.mark.parametrize("operator", [lambda d: sentence_pieces.encode_texts(d, sentence_pieces.model_path()), lambda d: packing.pack_documents(d, packing.tokenizer_path())])
def test_no_documents(texts, operator):
    assert operator(texts([])).count() == 0


def test_new_words_are_encoded_in_parts_and_remembered_by_one_encoder_at_a_time(monkeypatch):
    monkeypatch.setattr(words, "AT_ONCE", 7, raising=False)
    asked = []

    def encode(new):
        asked.append(len(new))
        return [np.array([int(w)], np.int32).tobytes() for w in new]

    first, second, texts = words.WordIds(encode), words.WordIds(encode), pa.array([" ".join(map(str, range(50))), "3 4"])
    for ids in (first, second, first):
        found, ends = ids(texts)
        assert found.tolist() == [*range(50), 3, 4]
        assert ends.tolist() == [0, 50, 52]
    assert max(asked) == 7 and first.known and not second.known


def test_packing_encodes_a_word_once_whatever_follows_it():
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        stored = f.read()
    library, draw = Tokenizer.from_str(stored), random.Random(5)
    parts = [*" \n\tab'sé,.!-1▁日|<>\\", "'ll", "...", " word", "<|endoftext|>"]
    cases = ["A word, a word. (A word!)", *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(2000))]
    tokens = packing._word_ids(stored)
    ids, ends = tokens(pa.array(cases))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(c, add_special_tokens=False).ids for c in cases]
    assert " word" in tokens.known and not {" word,", " word.", " word!)"} & set(tokens.known)


def test_words_encoded_in_a_row_are_told_apart():
    library = Tokenizer.from_file(packing.tokenizer_path())
    several = ["", " a", "", " b ", "", " c", " d\t", " e", "\n f", "  g", ",", " h", "<|endoftext|>", " <|endoftext|>i", " é日🙂", " \x1c", " j", "k", "\n\n", "\nl", ""]
    for part in (several, several[::-1], several * 20, [""]):
        found = [np.frombuffer(ids, np.int32).tolist() for ids in packing._encoder(library)(part)]
        assert found == [library.encode(w, add_special_tokens=False).ids for w in part]


def test_tokens_end_between_any_letter_and_punctuation():
    characters = pa.array([chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    letters = characters.filter(pc.match_substring_regex(characters, r"^\pL$")).to_pylist()
    cut = Tokenizer.from_file(packing.tokenizer_path()).pre_tokenizer.pre_tokenize_str
    assert len(letters) > 100_000 and all(len(cut(c + ",")) == 2 for c in letters)


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED", 10)
    asked = []

    def encode(new):
        asked.extend(new)
        return [w.encode("utf-32-le") for w in new]

    ids = words.WordIds(encode)
    for rare in "abc def ghi jkl mno pqr".split():
        found, _ = ids(pa.array([" ".join(["x", "y", *rare])]))
        assert "".join(map(chr, found)) == " ".join(["x", "y", *rare])
        assert len(ids.known) <= 10
    assert asked.count("x") == asked.count(" y") == 1

"""Encoding of texts word by word, for vocabularies whose pieces never reach into the next word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a Python worker remembers before it forgets those not met lately, and how many new ones it encodes at once.
REMEMBERED, AT_ONCE = 500_000, 10_000


def split_words(texts: pa.Array, apart: str = "") -> pa.ListArray:
    """Cut texts before every space or line break that follows a character other than white space.

    They are also cut before every character of ``apart`` that follows a letter.
    The parts join to the text again; white space stands at their start.
    """
    mark = next(m for m in map(chr, range(0xF8FF)) if not m.isspace() and m != "\\" and not pc.any(pc.match_substring(texts, m)).as_py())
    for space in " \n":
        texts = pc.replace_substring(texts, space, mark + space)
    inside_white_space = r"([\x09-\x0D\x{85}\p{Z}])\x{%x}" % ord(mark)
    texts = pc.replace_substring_regex(texts, inside_white_space, r"\1")
    if apart:
        texts = pc.replace_substring_regex(texts, rf"(\pL)([{re.escape(apart)}])", rf"\1{mark}\2")
    return pc.split_pattern(texts, mark)


def portions(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``size`` bytes; words then repeat, and memory is bounded."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // size
    starts = [*np.flatnonzero(np.diff(ends, prepend=-1)).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


class WordIds:
    """Ids of texts; each new word is encoded once by ``encode``, as the bytes of 32-bit integers.

    A vocabulary whose pieces never hold a letter and then a character of ``apart`` has fewer different
    words to encode if these characters are cut off.
    A Python worker serves one stage after another, so only the instance in use remembers words.
    """

    _in_use: WordIds | None = None

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], apart: str = ""):
        self.encode, self.apart, self.known = encode, apart, {}

    def look_up(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The stored ids of the different words, which of these stands at each place, and where each text begins and ends."""
        if WordIds._in_use is not self:
            if WordIds._in_use:
                WordIds._in_use.known.clear()
            WordIds._in_use = self
        split = split_words(texts, self.apart)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        stored = [*map(self.known.get, words)]
        if new := [w for w, ids in zip(words, stored) if ids is None]:
            if len(self.known) + len(new) > REMEMBERED:  # words of these texts are the likeliest to come again
                self.known = {w: ids for w, ids in zip(words, stored) if ids is not None}
            for start in range(0, len(new), AT_ONCE):  # an encoder may need far more memory for a word than its ids take
                part = new[start : start + AT_ONCE]
                self.known.update(zip(part, self.encode(part), strict=True))
            stored = [self.known[w] if ids is None else ids for w, ids in zip(words, stored)]
        return stored, coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end in it."""
        stored, order, texts_at = self.look_up(texts)
        sizes = np.fromiter(map(len, stored), np.int64, len(stored)) // 4
        ends = np.cumsum(np.append(0, sizes[order]))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[order] - ends[:-1], sizes[order])
        return np.frombuffer(b"".join(stored), np.int32)[places], ends[texts_at]

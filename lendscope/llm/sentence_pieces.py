"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs, ordered by the score of the piece that they
would form, then from left to right.  As no piece of such a vocabulary reaches past the start of a
word, words are encoded one by one and remembered; each new word of an Arrow batch is checked
against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ship_package, text_or_empty
from .words import WordIds, portions

SPACE = "▁"


class MergeVocabulary:
    """Pieces, scores and bytes of a sentencepiece model of type BPE."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if i in special else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("pieces of this vocabulary reach past the start of a word")
        self.encode = WordIds(self.learn)

    def merge(self, word: str) -> list[int]:
        """The ids of a text whose spaces are already replaced."""
        symbols, scores = list(word), self.scores
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (piece := symbols[left] + symbols[right]) in scores:
                heapq.heappush(agenda, (-scores[piece], left, right, piece))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        found: list[int] = []
        for symbol in filter(None, symbols):
            found += [self.ids[symbol]] if symbol in self.ids else [self.bytes[b] for b in symbol.encode()]
        return found

    def learn(self, words: list[str]) -> Iterator[bytes]:
        """Encode new words; an answer other than the library's means that the vocabulary is not of this type."""
        # a line break in front keeps the library from adding a space to the word; both are cut off
        checked = self.library.encode(["\n" + w for w in words], num_threads=1)
        for word, theirs in zip(words, checked, strict=True):
            ours = self.merge(word.replace(" ", SPACE))
            if ours != theirs[2:]:
                raise ValueError(f"the library encodes {word!r} as {theirs[2:]}, not as {ours}")
            yield np.array(ours, np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text with the model file ``model`` and decode its ids again.

    Returns ``doc_id, ids array<int>, decoded string``, one row for each input row.  There are no
    begin or end ids.  NULL counts as an empty text, which has no ids.
    """
    ship_package(docs.sparkSession)
    with open(model, "rb") as f:
        stored = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(stored)
        for batch in batches:
            for part in portions(batch):
                text = pc.replace_substring(part["text"], SPACE, " ")  # the vocabulary does not tell them apart
                ids, ends = vocabulary.encode(pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, "")))
                decoded = [vocabulary.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


_LOADED: dict[int, MergeVocabulary] = {}


def _vocabulary(model: bytes) -> MergeVocabulary:
    """The vocabulary with the words that this Python worker has met so far."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED[key] = MergeVocabulary(model)
    return _LOADED[key]


def digests(encoded: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Packing of tokenised documents into training sequences of one length.

Documents are placed online.  Pieces shorter than a sequence go to the fill level that leaves the
smallest sum of squares of the numbers of partly filled sequences at each level, which keeps few
of them open.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import ship_package, text_or_empty
from .words import WordIds, portions

Piece = tuple[object, int, bytes, int]  # a document's id, the ids before the piece, its ids, the document's length


class SumOfSquares:
    """Open sequences by fill level; ``count`` has their number at each level."""

    def __init__(self, length: int):
        self.length, self.count = length, np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece that is shorter than a sequence; returns the sequence if that fills it."""
        size = len(piece[2]) // 4
        # half the change of the sum of squares if the piece goes to level 0 (a new sequence), 1, 2 and so on
        now, then = self.count[: self.length + 1 - size], self.count[size:]
        change = then - now + 1.0
        change[[0, -1]] -= 0.5  # new and full sequences do not count
        change[(now == 0) & (np.arange(len(now)) > 0)] = np.inf
        level = int(np.argmin(change))
        sequence = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.open[level + size].append(sequence)
        self.count[level + size] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """What is still open, cut so that sequences are full but for one, and that at powers of two."""
        rest = [piece for level in reversed(self.open) for sequence in level for piece in sequence]
        left = sum(len(p[2]) for p in rest) // 4
        room, sequence = 0, []
        for doc, start, ids, total in rest:
            while ids:
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                    sequence = []
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc, start, part, total))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise all documents and place them in sequences of ``length`` ids.

    ``tokenizer`` is a file of the tokenizers library with a byte-level vocabulary.  Each document's
    ids are followed by ``end_id``.  Documents are cut into whole sequences, and the rest is placed by the
    sum-of-squares rule without further cuts.  What each partition has open at its end is
    cut into full sequences and a few shorter ones of a power of two, so nothing is padded.
    The name of a special token in a text is that token, as in the library.
    NULL counts as an empty text, which has the end id alone.  Partitions are packed side by side,
    without a shuffle; ``sequence_id`` holds the partition in its upper bits.

    Returns a row for each piece: ``doc_id, start`` (the document's ids before it), ``length, ids``
    (binary, unsigned 32-bit little-endian), ``doc_tokens, sequence_id, offset`` (in the sequence).
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        stored = f.read()
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer, number = _word_ids(stored), SumOfSquares(length), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0

        def put(sequence: list[Piece]) -> None:
            nonlocal number, held
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number, held = number + 1, held + offset

        def batch() -> pa.RecordBatch:
            nonlocal held
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names)

        def documents(arrived: pa.RecordBatch) -> Iterator[tuple[object, bytes]]:
            for part in portions(arrived):
                ids, ends = tokens(part["text"])
                for doc, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:], strict=True):
                    yield doc, ids[a:b].tobytes() + end

        types: list[pa.DataType] = []
        for arrived in batches:
            types = types or [arrived.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, ids in documents(arrived):
                total = len(ids) // 4
                whole = total // length * length
                for start in range(0, whole, length):
                    put([(doc, start, ids[4 * start : 4 * (start + length)], total)])
                    if held >= 1 << 20:
                        yield batch()
                if whole < total and (full := packer.add((doc, whole, ids[4 * whole :], total))):
                    put(full)
            if rows:
                yield batch()
        for sequence in packer.close():
            put(sequence)
        if rows:
            yield batch()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, schema)


def _encoder(library: Tokenizer, in_a_row: int = 100) -> Callable[[list[str]], Iterator[bytes]]:
    """A function that gives the ids of each word, as the bytes of 32-bit integers.

    The library is much faster with a few long texts than with many short ones.  No token reaches from other
    characters into white space, so words that begin with it are joined and told apart by their bytes.
    """
    sizes = np.zeros(library.get_vocab_size(), np.int64)
    for token, i in library.get_vocab(with_added_tokens=False).items():
        sizes[i] = len(token)  # a character stands for each byte
    for i, special in library.get_added_tokens_decoder().items():
        sizes[i] = len(special.content.encode())

    def encode(words: list[str]) -> Iterator[bytes]:
        before = ["", *words]
        starts = [i for i, w in enumerate(words) if i % in_a_row == 0 or w[:1] not in " \n" or not before[i] or before[i][-1].isspace()]
        texts = ["".join(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
        ids = np.concatenate([np.array(x.ids, np.int32) for x in library.encode_batch_fast(texts, add_special_tokens=False)])
        token_ends, word_ends = np.cumsum(np.append(0, sizes[ids])), np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(token_ends, word_ends, "right") - 1
        if (token_ends[ends] != word_ends).any():
            raise ValueError("tokens of this vocabulary reach past the end of a word")
        stored, start = ids.tobytes(), 0
        for end in (4 * ends).tolist():
            yield stored[start:end]
            start = end

    return encode


_LOADED: dict[int, WordIds] = {}


def _word_ids(stored: str) -> WordIds:
    """The tokenizer with the words that this Python worker has met so far."""
    if hash(stored) not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        library = Tokenizer.from_str(stored)
        special = "".join(token.content for token in library.get_added_tokens_decoder().values())
        _LOADED[hash(stored)] = WordIds(_encoder(library), apart="".join(c for c in punctuation if c not in special))
    return _LOADED[hash(stored)]


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

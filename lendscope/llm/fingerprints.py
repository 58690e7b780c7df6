"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed with a rolling polynomial.  From each window of ``WINDOW``
consecutive hashes the smallest is kept, of equal ones the rightmost, together with its place.
Two texts that share ``GRAM + WINDOW - 1`` code points in a row therefore share a kept hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ship_package, text_or_empty

GRAM, WINDOW = 8, 64
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
#: Hashes are compared by their upper 40 bits; the lower 24 hold a place within a block.
PLACE = np.uint64((1 << 24) - 1)
BLOCK = 1 << 20
FINGERPRINT = T.ArrayType(T.StructType().add("hash", T.LongType()).add("at", T.LongType()))


def gram_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` code points; a shorter text counts as one run, an empty one has none."""
    rolled = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if 0 < len(rolled) < GRAM:
        rolled = np.pad(rolled, (0, GRAM - len(rolled)))
    span = 1
    while span < GRAM and len(rolled):  # two neighbouring runs make one of twice the length
        rolled = rolled[:-span] * np.uint64(pow(BASE, span, 1 << 64)) + rolled[span:]
        span *= 2
    rolled = (rolled ^ (rolled >> np.uint64(32))) * SPREAD
    return rolled ^ (rolled >> np.uint64(29))


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (40 bits) and their places in the text.

    Windows also reach over both ends, so short texts and the ends of long ones keep a few hashes.
    """
    hashes = gram_hashes(text)
    kept, places = [], []
    for start in range(0, len(hashes), BLOCK):
        low = max(0, start - WINDOW + 1)
        part = hashes[low : start + BLOCK]
        keys = (part & ~PLACE) | (np.uint64(len(part) - 1) - np.arange(len(part), dtype=np.uint64))
        ends = [WINDOW - 1 if low == start else 0, WINDOW - 1 if start + BLOCK >= len(hashes) else 0]
        least, span = np.pad(keys, ends, constant_values=~np.uint64(0)), 1
        while span < WINDOW:
            step = min(span, WINDOW - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        least = least[np.append(True, least[1:] != least[:-1])]
        kept.append(least >> np.uint64(24))
        places.append(low + len(part) - 1 - (least & PLACE).astype(np.int64))
    if not kept:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    places_, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(kept)[first], places_


@F.arrow_udf(FINGERPRINT)
def _winnowed(texts: pa.Array) -> pa.Array:
    found = [winnow(t) for t in texts.to_pylist()]
    ends = np.cumsum([0, *(len(h) for h, _ in found)]).astype(np.int32)
    hashes, places = (np.concatenate([f[i] for f in found] or [np.empty(0)]).astype(np.int64) for i in (0, 1))
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], ["hash", "at"]))


def with_fingerprints(docs: DataFrame, **columns: str) -> DataFrame:
    """Add ``name=text_column`` fingerprints: arrays of ``(hash, at)`` in the order of the text.

    Texts are read whole; NULL counts as empty, and an empty text has an empty fingerprint.
    """
    ship_package(docs.sparkSession)
    return docs.select("*", *[_winnowed(text_or_empty(text)).alias(name) for name, text in columns.items()])


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two fingerprints over all their hashes, 0 to 1; two empty ones are alike."""
    left, right = (F.array_distinct(F.transform(x, lambda p: p["hash"])) for x in (a, b))
    shared = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def as_string(fingerprint: str) -> Column:
    """A fingerprint as text: ``hash@place`` in hexadecimal digits, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda p: F.concat(F.hex(p["hash"]), F.lit("@"), F.hex(p["at"]))), " ")

"""Chat rendering after the snapshots of growing conversations are collapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are not the beginning of a longer one.

    Services log a conversation again after each turn, under a new id.  ``turns`` has ``conv_id,
    turn, role, text``; the turns of a conversation are ordered by ``turn``, then role and text,
    and a repeated row counts once.  Each conversation gets a rolling hash after every turn.  One
    whose last hash and length occur inside a longer one is dropped; of equal conversations the
    smallest ``conv_id`` stays and ``n_copies`` counts them.  NULL roles and texts equal only
    NULL; each different row with a NULL ``conv_id`` is a conversation of one turn.
    Returns ``conv_id, turns, n_turns, n_copies``.

    One conversation becomes one training example and so fits in a row.  First turns or whole
    conversations that many others share are reduced to distinct hashes before they are joined.
    """
    row = [x for c in ("turn", "role", "text") for x in (F.col(c).isNull(), F.col(c))]
    loose = F.when(F.col("conv_id").isNull(), F.xxhash64(*row)).alias("loose")  # tells rows without an id apart
    logged = turns.groupBy("conv_id", loose).agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    said = logged.select("conv_id", "loose", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("at", "t"))
    told = [F.col("at"), F.col("t.role").isNull(), F.col("t.role"), F.col("t.text").isNull(), F.col("t.text")]
    so_far = Window.partitionBy("conv_id", "loose").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = said.select(
        "conv_id",
        "loose",
        "n_turns",
        (F.col("at") + 1).alias("length"),
        F.bit_xor(F.xxhash64(*told)).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("second"), *told)).over(so_far).alias("hash_b"),
    )
    key = ["length", "hash_a", "hash_b"]
    whole = prefixes.where("length = n_turns").groupBy(*key).agg(F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "loose")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    inner = prefixes.where("length < n_turns").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select(F.col("first.conv_id").alias("kept_id"), F.col("first.loose").alias("kept_loose"), "n_copies")
    same = F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("loose").eqNullSafe(F.col("kept_loose"))
    return logged.join(kept, same).select("conv_id", "turns", F.size("turns").alias("n_turns"), "n_copies")


def render_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Maximal conversations as training text, every turn between the marks ``start`` and ``end``.

    A turn reads ``<start>role newline text<end> newline``.  A NULL role is rendered as ``user``, a
    NULL text as empty.  Marks inside a text lose their first character, so that no logged text can
    open or close a turn.  Returns ``conv_id, n_turns, n_copies, text``.
    """

    def shown(turn):
        said = F.coalesce(turn["text"], F.lit(""))
        for mark in (start, end):
            said = F.replace(said, F.lit(mark), F.lit(mark[1:]))
        return F.concat(F.lit(start), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), said, F.lit(end + "\n"))

    return maximal_conversations(turns).select(
        "conv_id", "n_turns", "n_copies", F.array_join(F.transform("turns", shown), "").alias("text")
    )

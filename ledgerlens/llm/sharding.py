"""Placing documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and shards take turns claiming the next slot that is still free, so all
get the same number of slots (give or take one).  A document's slot is a hash
of its id.  When a shard leaves, its slots are dealt out and few others change
hands, so most documents stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read


def fill_table(shards: Sequence[str], size: int = 65_537) -> list[int]:
    """The shard number that owns each of ``size`` slots.

    ``size`` must be prime, so that stepping through the slots by any stride
    visits all of them, and well above the number of shards.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size {size} is not prime")
    preference = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        first, stride = (int.from_bytes(digest[i : i + 8], "big") for i in (0, 8))
        preference.append([first % size, stride % (size - 1) + 1])
    owner, free = [-1] * size, size
    while True:
        for number, wish in enumerate(preference):
            while owner[wish[0]] >= 0:
                wish[0] = (wish[0] + wish[1]) % size
            owner[wish[0]] = number
            free -= 1
            if not free:
                return owner


def place(docs: DataFrame, shards: Sequence[str], size: int = 65_537) -> DataFrame:
    """``doc_id``, ``slot``, ``shard`` (its number) and ``shard_name`` of every row of ``docs``.

    The table has ``size`` rows however many documents there are, so it is
    broadcast and each placement is one look-up.  Placement depends on the id
    alone: repeated ids meet on one shard, NULL ids too, and texts aren't read.
    """
    owners = ",".join(map(str, fill_table(shards, size)))
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",").cast("array<int>")).alias("slot", "shard")
    )
    names = F.array(*map(F.lit, shards))
    placed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(
        "doc_id", "slot", "shard", names[F.col("shard")].alias("shard_name")
    )


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def document_shards(spark: SparkSession, source_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard of every document."""
    return place(read(spark, source_dir, "documents"), shard_names(n_shards))

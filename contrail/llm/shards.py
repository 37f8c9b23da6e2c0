"""Deal documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import gapless_rank, stored, unit


def interleaved_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", stratum: str = "source", seed: int = 7) -> DataFrame:
    """Give every document a shard and a place in it, each source spread evenly over all shards.

    The rows of each source are shuffled by a seeded hash and ranked. A row's rank
    divided by its source's size says how far into the source it stands; sorting all
    rows by that fraction interleaves the sources in proportion, and cutting the sorted
    rows into equal parts gives every shard the overall mixture. Shard sizes differ by
    at most one row.

    Returns ``key``, ``stratum``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (from 0 without gaps in each shard). Texts are read once; what
    is sorted are these few numbers per row. A NULL text counts as empty, a NULL source
    is a source of its own, repeated rows take places of their own, and an empty table
    gives no rows. Other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"), F.col(stratum).alias("stratum"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("shuffled", unit(F.lit(seed), "id", "text_crc32", "size")), "shard-rows")
    ties = ["id", "text_crc32", "size"]
    ranked = gapless_rank(rows, "shuffled", ties, group="stratum")
    ranked = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("total")).drop("rank", "total")
    placed = gapless_rank(stored(ranked, "shard-order"), "share", ["shuffled", "stratum", *ties])
    shard = F.expr(f"rank * {shards} div total")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - start)
    return placed.select(F.col("id").alias(key), F.col("stratum").alias(stratum), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")

"""Find documents that contain items of a benchmark, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored

WORDS = 5
PERCENT = 80


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, make) -> Column:
    """``make`` of each five successive words of the column; none if there are fewer words."""
    size = F.size(words)
    places = F.when(size >= WORDS, F.sequence(F.lit(1), size - (WORDS - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: make(F.slice(words, i, F.lit(WORDS))))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", percent: int = PERCENT) -> DataFrame:
    """Documents that hold at least ``percent`` % of a benchmark item's distinct five-word shingles.

    An item can be far shorter than the document that holds it, so what is measured is
    containment, not similarity. Items are partitioned by size, each class twice as large as
    the one before. Of each item a MinHash sketch is kept: its shingles with the smallest
    hashes, so many for a size class that a document which holds enough of the item must hold
    one of them. Documents with a sketched shingle are candidates; whether they hold enough is
    then counted with the shingles' words themselves.

    Returns one row per document and item: ``key``, ``text_hash`` (``xxhash64`` of the text, to tell rows with
    equal keys apart), ``item`` and ``containment``. Repeated rows give one result. Items and texts of fewer than five
    words, NULL included, match nothing, nor does an empty table; an item without an id is ignored. Other columns are not read.
    """
    items = benchmark.select(F.col(item).alias("item"), _words(F.col(text)).alias("words"))
    items = items.select("item", F.array_distinct(_shingles("words", lambda five: F.array_join(five, " "))).alias("shingles")).where(F.size("shingles") > 0)
    items = stored(items.distinct().withColumn("n", F.size("shingles")), "benchmark-items")
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1).cast("int") - 1
    sketch = items.withColumn("size_class", largest).select("item", "size_class", F.sort_array(F.transform("shingles", lambda s: F.xxhash64(F.split(s, " ")))).alias("hashes"))
    enough = F.expr(f"size_class - (size_class * {percent} + 99) div 100 + 1").cast("int")
    sketch = stored(sketch.select("item", "size_class", F.explode(F.slice("hashes", F.lit(1), enough)).alias("hash")), "benchmark-sketches")

    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    hashes = rows.select("id", "text_hash", _words(F.col("text")).alias("words")).select("id", "text_hash", F.explode(_shingles("words", F.xxhash64)).alias("hash"))
    candidates = stored(hashes.join(sketch, "hash").select("id", "text_hash", "item").distinct(), "benchmark-candidates")

    same = F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    held = rows.alias("d").join(candidates.groupBy("id", "text_hash").agg(F.collect_set("item").alias("items")).alias("c"), same)
    held = held.select("d.id", "d.text_hash", "items", _words(F.col("text")).alias("words"))
    held = held.select("id", "text_hash", "items", _shingles("words", lambda five: F.array_join(five, " ")).alias("held"))
    pairs = held.select("id", "text_hash", "held", F.explode("items").alias("item")).join(items, "item")
    pairs = pairs.withColumn("common", F.size(F.array_intersect("shingles", "held"))).where(100 * F.col("common") >= percent * F.col("n"))
    return pairs.select(F.col("id").alias(key), "text_hash", F.col("item").alias(item), (F.col("common") / F.col("n")).alias("containment")).distinct()

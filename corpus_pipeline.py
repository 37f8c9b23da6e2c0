"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents.

Each stage takes what its predecessor kept and returns it with the columns of ``documents``;
the last returns the packed sequences. Stages are written as tables in the shared
checkpoint folder, so a failure costs no more than the stage it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, packing, quality, repeats, similar
from contrail.llm.common import documents, stored
from contrail.llm.queries import vocabulary


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Bring the length column, where there is one, in line with changed texts."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and take boilerplate lines out of the others.

    A NULL or empty text fails them; repeated rows count as documents of their own.
    """
    return _measured(quality.kept_documents(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with the same id and text one stays. Rows without an id come after all others, in the order
    of their texts' hashes, so a group without any id keeps one row too.
    """
    name = "_place"
    while name in docs.columns:
        name += "_"
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("version"))
    placed = docs.withColumn(name, place)
    first = similar.link_similar(placed, key=name).where(f"{name} = component_id").select(name).distinct()
    return placed.join(first, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier; documents that held nothing else go."""
    left = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    columns = (F.col("text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns)
    return _measured(left.select(*columns), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; NULL and empty texts contain none, repeated rows share their fate."""
    leaks = decontamination.contaminated(docs, documents(spark, source_dir, "benchmark")).select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_hash"))
    return docs.alias("d").join(leaks.alias("l"), same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024; a NULL text is an empty one, repeated rows are all packed."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), most_words=200_000)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

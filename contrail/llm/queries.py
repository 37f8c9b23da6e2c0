"""Runnable corpus jobs: each takes a session and the folder of tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import archives, decontamination, fill_in_middle, licenses, packing, quality, repeats, shards, similar, token_counts, token_files, toxicity, vector_codes
from contrail.llm.common import documents, stored
from contrail.plans.jobs import workspace


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, source_dir), vocabulary("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it stays in the corpus."""
    return quality.quality_rules(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, source_dir), vocabulary("byte_bpe_50k.json"))


def license_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and tagged expressions in every document."""
    return licenses.scan_licenses(documents(spark, source_dir))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record."""
    path = workspace(spark, "archives")
    archives.write_archives(documents(spark, source_dir, "pages"), path)
    return archives.read_pages(spark, path)


def mixed_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts and equal mixtures of sources."""
    rows = shards.interleaved_shards(documents(spark, source_dir), 40)
    return rows.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and report each document's share."""
    path = workspace(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def substring_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    return repeats.remove_repeats(docs, joined=True).select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.link_similar(documents(spark, source_dir))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated(documents(spark, source_dir), documents(spark, source_dir, "benchmark"))


def vector_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding as eight codebook entries, with its error and that of all vectors of its label."""
    coded, books = vector_codes.encode_vectors(documents(spark, source_dir, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))))
    coded = stored(coded.select("vec_id", "label", code.alias("code"), "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest)


def middle_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    moved = fill_in_middle.fill_in_middle(documents(spark, source_dir))
    again = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(again).alias("restored_sha256"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids never trains the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = documents(spark, source_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(documents(spark, source_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

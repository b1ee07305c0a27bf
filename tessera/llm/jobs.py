"""Jobs over the text tables: each takes ``(spark, data_dir)`` and covers all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, contamination, jaccard, language, neighbours, packing, sharding, sketching, token_files, toxicity, web_archive, web_text
from tessera.runtime import new_run_dir
from tessera.sources.tables import read_table

SHARDS = 16


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to ORC files and check what is read back.

    Per document: ``start`` (ids of all documents before it), ``n_tokens`` and the
    CRC-32 of its ids.
    """
    path = new_run_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.filter(~F.col("held_out")).join(labels.withColumnRenamed("toxic", "label"), "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in a 13-word passage of a benchmark item, and of which items."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = contamination.with_contamination(contamination.find_passages(docs, read_table(spark, data_dir, "benchmark", "item_id", "text")))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that all have the sources' proportions."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = sharding.interleaved_shards(rows, SHARDS, order=(F.col("doc_id"), F.col("text_crc32"), F.col("size")))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it on the site."""
    pages = web_text.main_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.pmod("vec_id", F.lit(100)) == 0).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a similarity of at least 0.8."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, each distinct payload once, and list the records read back."""
    path = new_run_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return web_archive.read_index(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token ids, packed into sequences of 1024."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.with_checksum(packed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their linked ids are."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return alignment.with_link_counts(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents found by sketches, and the one of each group that is kept."""
    return sketching.near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))

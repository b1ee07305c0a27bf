"""Prepare a document table for training: five stages, each on all that the one before it kept.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, jaccard, jobs, language, packing, toxicity
from tessera.runtime import new_run_dir
from tessera.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.4
#: Document ids that are sent to every executor at once (8 bytes each).
BROADCAST_IDS = 2_000_000


def _kept(docs: DataFrame, judged: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """Rows of ``docs`` for which ``keep`` holds after ``judged`` has added its columns.

    Other columns travel in a struct, so that their names can't clash with added ones.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lang")]
    apart = docs.select("doc_id", "text", "lang", F.struct(F.lit(0).alias("_"), *others).alias("_rest"))
    return judged(apart).filter(keep).select(*(F.col("_rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on all labelled ones scores below one half."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").withColumnRenamed("toxic", "label")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _kept(docs, lambda d: toxicity.score_toxicity(d, model), F.col("predicted") == 0)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters and unclear ones go."""
    model = language.fit_language_model(docs.select("doc_id", "text", "lang"))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
    return _kept(docs, lambda d: language.identify_language(d, model), clear)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Rows that share a ``doc_id`` count as one document.
    """
    groups = jaccard.similar_groups(docs.select("doc_id", "text"))
    stays = F.col("doc_id") == F.col("component_id")
    gone = groups.groupBy("doc_id").agg(F.max(stays).alias("stays")).filter(~F.col("stays")).select("doc_id").checkpoint()
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage."""
    benchmark = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return _kept(docs, lambda d: contamination.with_contamination(contamination.find_passages(d, benchmark)), ~F.col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_language),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    root = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Whole jobs on small made-up tables, empty tables and tables with clashing column names."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import contamination, jobs, neighbours, packing, sharding, token_files, web_archive

TEXTS = [None, "", "a B c", "One two three four five six seven eight nine ten eleven twelve thirteen fourteen", "x " * 300 + "q r s", "q R s?",
         "zero one two three four five six seven eight nine ten eleven twelve thirteen", "été où"]
ITEMS = [(10, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"), (9, "Q r S"), (7, None), (100, "q, r, s"), (8, "?!")]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, f"s{i % 2}", "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_table_equals_plain_search(spark, small_tables):
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, small_tables).collect()}
    want = {}
    for doc, text in enumerate(TEXTS):
        words, hit, items = _words(text), set(), set()
        for item, passage in ITEMS:
            own = _words(passage)
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert got == want


def test_shard_table_describes_every_text(spark, small_tables):
    got = {r["doc_id"]: (r["size"], r["text_crc32"], r["law"]) for r in jobs.document_shards(spark, small_tables).collect()}
    assert got == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t in enumerate(TEXTS)}


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "source", "_rows", "_at", "rows", "at", "row", "stratum", "Shard", "tie0"]
    docs = spark.createDataFrame([tuple([i, f"s{i % 3}", *[i * 10 + k for k in range(8)]]) for i in range(30)], ", ".join(f"{n} {'string' if n == 'source' else 'long'}" for n in names))
    dealt = sharding.interleaved_shards(docs, 4, order=(F.col("doc_id"),))
    kept = [n for n in names if n != "Shard"]
    assert dealt.columns == [*kept, "shard", "slot"]
    assert sorted(map(tuple, dealt.select(*kept).collect())) == sorted(map(tuple, docs.select(*kept).collect()))
    # Every third of the shuffled rows of a source lies where its rank says.
    places = sorted((r["shard"], r["slot"], r["source"]) for r in dealt.collect())
    for source in ("s0", "s1", "s2"):
        at = [i for i, p in enumerate(places) if p[2] == source]
        assert all(3 * rank <= i < 3 * rank + 3 for rank, i in enumerate(at))


def test_operators_on_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert packing.pack_documents(docs, tokenizer, end_id=0).count() == 0
    assert contamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert web_archive.read_index(spark, str(tmp_path / "archive")).count() == 0


def test_passages_with_repeated_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "q r s", 5, "x"), (1, "q r s", 5, "x"), (None, None, 6, "y")], "doc_id long, text string, n_words int, item_id string")
    items = spark.createDataFrame([(9, "q r s"), (9, "q r s")], "item_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_words"], r["item_id"], r["item_ids"]) for r in contamination.find_passages(docs, items).collect())
    assert got == [("1", 3, "x", [9]), ("1", 3, "x", [9]), ("None", 0, "y", [])]

"""Set operations, joins, numbering helpers and extension hooks on hand-made rows."""

from __future__ import annotations

import pandas as pd

from tessera.operators import extensions, indexing, relational
from tessera.sources import writers


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,), (3,)], "v int")
    assert _rows(relational.subtract_keep_duplicates(a, b)) == [(1,), (1,)]
    assert _rows(relational.intersection(a, b)) == [(2,), (None,)]
    assert len(_rows(relational.union_all(a, b))) == 8


def test_joins_and_lookup(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    right = spark.createDataFrame([(2, "B"), (3, "C")], "k int, b string")
    assert _rows(relational.keep_right(left, right, ["k"])) == [(2, "y", "B"), (3, None, "C")]
    named = relational.attach_names(left, right, "k", default={"b": "?"})
    assert _rows(named) == [(1, "x", "?"), (2, "y", "B")]
    assert _rows(relational.lookup(left, "k", 2)) == [(2, "y")]
    assert _rows(relational.lookup(left, "k", 9)) == []


def test_zip_rows_pairs_by_position(spark):
    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "i int, s string")
    right = spark.createDataFrame([(30,), (10,), (20,)], "v int")
    zipped = indexing.zip_rows(left, right, ["i"], ["v"])
    assert _rows(zipped.select("s", "v")) == [("a", 10), ("b", 20), ("c", 30)]


def test_udf_registration_and_batches(spark):
    extensions.register_udf(spark, "tessera_tag_count", lambda t: t.count("#"), "int")
    assert spark.sql("SELECT tessera_tag_count('#a and #b') AS c").first()["c"] == 2
    extensions.register_udtf(spark, "tessera_tags", extensions.each_value(lambda t: [w for w in t.split() if w[0] == "#"], "hashtag"))
    assert [r["hashtag"] for r in spark.sql("SELECT * FROM tessera_tags('x #y #z')").collect()] == ["#y", "#z"]
    df = spark.range(0, 10)
    doubled = extensions.map_batches(df, lambda b: pd.DataFrame({"id": b["id"] * 2}), "id long")
    assert sorted(r["id"] for r in doubled.collect()) == [2 * i for i in range(10)]


def test_pandas_on_spark_round_trip(spark):
    df = spark.createDataFrame([(1, 20), (2, 30)], "id long, age long")
    psdf = extensions.to_pandas_on_spark(df, index_col="id")
    psdf["age"] = psdf["age"] + 10
    back = extensions.from_pandas_on_spark(psdf, index_col="id")
    assert _rows(back) == [(1, 30), (2, 40)]


def test_custom_sink_sees_every_row(spark, tmp_path):
    df = spark.range(0, 20, numPartitions=4)
    out = tmp_path / "sink"
    out.mkdir()

    def sink(rows):
        import os
        import uuid

        with open(os.path.join(str(out), uuid.uuid4().hex), "w") as fh:
            fh.write("\n".join(str(r["id"]) for r in rows))

    writers.write_with(df, sink)
    seen = [int(x) for f in out.iterdir() for x in f.read_text().split()]
    assert sorted(seen) == list(range(20))

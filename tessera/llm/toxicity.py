"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches, with_columns
from tessera.llm.ftrl import Ftrl, probabilities, train

BITS = 20
#: Labelled texts that one model is fitted on at most, drawn by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Features in fewer of these texts than this are left out: they would only learn these texts by heart.
MIN_TEXTS = 3
_PAIR, _SKIP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def word_features(chunk: scanning.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of every word, pair of neighbours, and pair with one word between."""
    w = scanning.words(chunk, scanning.ALPHANUMERIC)
    texts, grams = [w.text], [w.hash]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = w.text[gap:] == w.text[:-gap]
        texts.append(w.text[gap:][same])
        grams.append(scanning.mix(w.hash[:-gap][same] * factor + w.hash[gap:][same]))
    return np.concatenate(texts), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def feature_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct features of each text."""
    for chunk in scanning.chunks(column):
        text, feature = word_features(chunk)
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(len(chunk) + 1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(feature[order[a:b]]).astype(np.int32)


def fit_toxicity(labelled: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1; NULL labels are left out).

    The model sees at most ``max_rows`` rows, those with the smallest hash of their id.
    Many tasks turn the texts into features and one task fits the model; only the
    weights that L1 leaves come to the driver.  Without any
    labelled row every text scores 0.
    """
    chosen = (
        labelled.filter(F.col("label").isNotNull())
        .select("text", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("_order"))
    )
    kept = chosen.select("_order").orderBy("_order").limit(max_rows).agg(F.max("_order")).first()[0]
    if kept is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0), -60.0

    rows = chosen.filter(F.col("_order") <= kept)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(feature_sets(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("_order"), batch.column("label"), features], ["_order", "label", "features"])

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, labels, texts = [], [], np.zeros(1 << BITS, dtype=np.int32)
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for features in batch.column("features"):
                sets.append(features.values.to_numpy())
                texts[sets[-1]] += 1
        for i, features in enumerate(sets):  # in place, so that both versions never fill the memory
            sets[i] = features[texts[features] >= MIN_TEXTS]
        examples = [(features, 1.0, label) for features, label in zip(sets, labels, strict=True)]
        fitted = train(Ftrl(1 << BITS, alpha=1.0, l1=2.0, l2=0.0), examples, epochs=4)
        weights = fitted.weights(slice(0, -1))[:, 0]
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.append(used, -1)), "weight": pa.array(np.append(weights[used], fitted.bias()[0])),
        })

    described = map_batches(rows, describe, "_order long, label int, features array<int>")
    ordered = described.repartition(1).sortWithinPartitions("_order", "label", "features")
    model = map_batches(ordered, fit_one, "feature long, weight double").toPandas().sort_values("feature")
    return model["feature"].to_numpy()[1:], model["weight"].to_numpy()[1:], float(model["weight"].iloc[0])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row of ``docs``.

    A feature counts once however often a text has it.  NULL and empty texts get the
    score of the bias alone.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, bias = shared.value
        weights = np.zeros(1 << BITS)
        weights[used] = values
        for batch in batches:
            logits = np.full(batch.num_rows, bias)
            for chunk in scanning.chunks(batch.column("text")):
                text, feature = word_features(chunk)
                telling = np.flatnonzero(weights[feature])
                found = np.unique(text[telling] << BITS | feature[telling])
                logits[chunk.first : chunk.first + len(chunk)] += np.bincount(
                    found >> BITS, weights[found & ((1 << BITS) - 1)], len(chunk)
                )
            p = probabilities(logits[:, None])[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                [*kept, "score", "predicted"],
            )

    return map_batches(docs, score, with_columns(docs.select(*kept), "score double, predicted int"))

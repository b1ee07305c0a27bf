"""Language identification by multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches, with_columns
from tessera.llm.ftrl import Ftrl, probabilities, train

BITS = 15
LENGTHS = (1, 2, 3)
#: Texts of each language that one model is fitted on at most, drawn by a hash of their id.
MAX_ROWS_PER_LANGUAGE = 1_500
#: And of all languages together: with many languages, each has an equal share.
MAX_ROWS = 12_000
RANKED_PARTS = 64
UNDETERMINED = "und"
_LOG = np.log1p(np.arange(1 << 12)).astype(np.float32)

#: Letters as small letters, everything else in ASCII as one mark for "between words".
_FOLD = np.arange(0x250, dtype=np.uint32)
for _c in range(0x250):
    if len(chr(_c).lower()) == 1:
        _FOLD[_c] = ord(chr(_c).lower())
    if _c < 128 and not chr(_c).isalpha():
        _FOLD[_c] = 32


def characters(chunk: scanning.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of the chunk, and where each text begins and ends among them."""
    text = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
    return np.where(text < 0x250, _FOLD[np.minimum(text, 0x24F)], text), before[chunk.offsets]


def gram_counts(chunk: scanning.Chunk) -> Iterator[np.ndarray]:
    """Per text, how often each hashed n-gram occurs in it."""
    text, bounds = characters(chunk)
    code = text.astype(np.uint64) + np.uint64(1)
    rolling, grams = np.zeros(len(code), dtype=np.uint64), []
    for n in LENGTHS:
        rolling = rolling[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1 :] if len(code) >= n else rolling[:0]
        grams.append(((rolling * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)).astype(np.int32))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = [g[a : max(a, b - n + 1)] for n, g in zip(LENGTHS, grams, strict=True)]
        yield np.bincount(np.concatenate(own), minlength=1 << BITS)


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights, biases, and the temperature of the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of a text, scaled to length 1."""
        values = (_LOG[counts] if counts.max() < len(_LOG) else np.log1p(counts).astype(np.float32)) * self.idf
        return values / max(float(np.sqrt(values @ values)), 1e-12)

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return self.vector(counts) @ self.weights + self.bias


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of ``texts`` each hashed n-gram occurs, over all rows; and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for chunk in scanning.chunks(batch.column("text")):
                for counts in gram_counts(chunk):
                    found += counts > 0
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(np.append(used, -1)), "n": pa.array(np.append(found[used], rows))})

    sums = map_batches(texts.select("text"), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((1 << BITS) + 1, dtype=np.int64)
    table[sums["gram"].to_numpy()] = sums["n"].to_numpy()
    return table[:-1], int(table[-1])


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the softmax of ``logits / t`` explains the labels best."""
    grid = np.exp(np.linspace(np.log(0.25), np.log(20), 90))
    loss = [-np.log(probabilities(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> LanguageModel:
    """Fit on four fifths of the rows (``text``, ``lang``) and set the temperature on the rest."""
    model = LanguageModel([], idf, np.zeros((1 << BITS, 0), dtype=np.float32), np.zeros(0))
    counts, langs = [], []
    for batch in batches:  # texts are let go once their n-grams are counted
        langs += batch.column("lang").to_pylist()
        vectors = (v for chunk in scanning.chunks(batch.column("text")) for v in map(model.vector, gram_counts(chunk)))
        counts += [(np.flatnonzero(v).astype(np.int32), v[v > 0]) for v in vectors]
    names = model.languages = sorted(set(langs))
    labels = np.array([names.index(x) for x in langs])
    model.weights, model.bias = np.zeros((1 << BITS, len(names)), dtype=np.float32), np.zeros(len(names))
    kept_back = np.arange(len(labels)) % 5 == 4
    examples = [(*counts[i], labels[i]) for i in np.flatnonzero(~kept_back)]
    if len(names) > 1:
        ftrl = train(Ftrl(1 << BITS, len(names), alpha=1.0, l1=0.02, l2=0.01), examples, epochs=3)
        model.weights, model.bias = ftrl.weights(slice(0, -1)).astype(np.float32), ftrl.bias()
        if kept_back.any():
            held = np.array([v @ model.weights[f] + model.bias for f, v in (counts[i] for i in np.flatnonzero(kept_back))])
            model.temperature = calibrate(held, labels[kept_back])
    return model


def fit_language_model(labelled: DataFrame, *, max_rows: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``); rows without a language or text are left out.

    Document frequencies come from all rows.  The weights come from at most ``max_rows``
    rows of each language and about ``MAX_ROWS`` in all, those with the smallest hash of
    their id, in one task.  Every language has at least one row.
    Returns None if no row is left.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    found, rows = document_frequencies(usable)
    if not rows:
        return None
    idf = (np.log((rows + 1) / (found + 1)) + 1.0).astype(np.float32)
    languages = labelled.select("lang").filter(F.col("lang").isNotNull()).distinct().count()
    max_rows = min(max_rows, max(1, MAX_ROWS // languages))
    # Ranked in parts first, so that no task holds all rows of a frequent language.
    ids = usable.select("lang", F.xxhash64("doc_id").alias("_order")).withColumn("_part", F.pmod("_order", F.lit(RANKED_PARTS)))
    for group in (["lang", "_part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("_order"))
        ids = ids.withColumn("_n", place).filter(F.col("_n") <= max_rows)
    ids = ids.groupBy("lang").agg(F.max("_order").alias("_last"))
    chosen = (
        usable.select("text", "lang", F.xxhash64("doc_id").alias("_order"))
        .join(F.broadcast(ids), "lang").filter(F.col("_order") <= F.col("_last"))
        .repartition(1).sortWithinPartitions("_order", "text")
    )

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(batches, idf)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(model.languages), "bias": pa.array(model.bias), "t": pa.array(np.full(len(model.bias), model.temperature)),
            "weights": pa.array([w.tobytes() for w in np.ascontiguousarray(model.weights.T)], pa.binary()),
        })

    parts = map_batches(chosen, fit_one, "lang string, bias double, t double, weights binary").collect()
    weights = np.array([np.frombuffer(r["weights"], dtype=np.float32) for r in parts]).T
    return LanguageModel([r["lang"] for r in parts], idf, np.ascontiguousarray(weights), np.array([r["bias"] for r in parts]), parts[0]["t"])


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to every row of ``docs``.

    Texts without a letter, NULL texts, and all texts if there is no model, are ``und``
    with score 0.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            known = has_letter(batch.column("text")) if model else np.zeros(batch.num_rows, dtype=bool)
            for chunk in scanning.chunks(batch.column("text")) if model else ():
                for i, counts in enumerate(gram_counts(chunk), chunk.first):
                    if known[i]:
                        p = probabilities(model.logits(counts) / model.temperature) if len(model.languages) > 1 else np.ones(1)
                        names[i], scores[i] = model.languages[int(p.argmax())], p.max()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"]
            )

    return map_batches(docs, identify, with_columns(docs.select(*kept), "lang_pred string, score double"))

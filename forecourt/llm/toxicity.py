"""A toxicity score from character n-grams.

The classifier is linear.  Its features say which character n-grams a text
holds, each scaled by its naive Bayes log-count ratio: how much more often
toxic training texts hold it than others.  N-grams at word starts are taken in
three lengths, others in one.  Fitting uses at most ``max_rows`` labelled
texts, so its cost doesn't grow with the corpus; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.words import mix
from forecourt.plans.store import cut_lineage

START_LENGTHS, ANY_LENGTH = (4, 6, 8), 5
BITS, SLICES = 22, 64
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Classifier:
    """N-gram buckets in order, with the weight of each, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's character n-grams, letters in lower case, any white space as one blank."""
    words = f" {' '.join((text or '').lower().split())} "
    found = []
    for start in range(0, max(1, len(words) - 1), _BLOCK):  # blocks overlap, so no n-gram is lost
        part = words[start : start + _BLOCK + max(START_LENGTHS)]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        values, h = mix(codes + np.uint64(1)), np.zeros(len(codes), np.uint64)
        begins = codes == 32
        for n in range(1, max(START_LENGTHS) + 1):
            if n > len(codes):
                break
            h = h[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + values[n - 1 :]
            if n == ANY_LENGTH:
                found.append(h)
            elif n in START_LENGTHS:
                found.append(h[begins[: len(h)]] + np.uint64(n))
    return np.unique(mix(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int32) if found else np.empty(0, np.int32)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of this task hold each bucket, in slices of the bucket range."""
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[int(toxic), ngram_buckets(text.as_py())] += 1
    for part, values in enumerate(np.split(counts, SLICES, axis=1)):
        if values.any():
            yield pa.RecordBatch.from_pylist([{"slice": part, "counts": values.tobytes()}], pa.schema([("slice", pa.int32()), ("counts", pa.binary())]))


def _telling(batches: Iterable[pa.RecordBatch], toxic: int, others: int, keep: int) -> Iterator[pa.RecordBatch]:
    """Sum each slice; keep its most telling buckets by likelihood ratio, with their log-count ratios."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            part = np.frombuffer(row["counts"], np.int32).reshape(2, -1)
            sums[row["slice"]] = sums.get(row["slice"], 0) + part
    for part, counts in sums.items():
        ratio = np.log((counts[1] + 1) / (toxic + 2)) - np.log((counts[0] + 1) / (others + 2))
        total = counts.sum(axis=0)
        expected = np.maximum(total * np.array([[others], [toxic]]) / (others + toxic), 1e-9)
        gain = (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0)
        best = np.argsort(-gain, kind="stable")[:keep]
        best = np.sort(best[gain[best] > 2])
        yield pa.RecordBatch.from_arrays(
            [pa.array((best + part * ((1 << BITS) // SLICES)).astype(np.int32)), pa.array(ratio[best])], names=["bucket", "ratio"]
        )


def _held(batches: Iterable[pa.RecordBatch], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of ``buckets`` each text holds, as positions."""
    for batch in batches:
        rows = [np.flatnonzero(np.isin(buckets, ngram_buckets(t.as_py()), assume_unique=True)).astype(np.int32) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("toxic")], names=["held", "toxic"])


def _fit(held: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient steps; weights include the scale."""
    rows = np.repeat(np.arange(len(held)), [len(h) for h in held])
    columns = np.concatenate(held) if held else np.empty(0, np.int32)
    values = scale[columns]
    weights, bias = np.zeros(len(scale)), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    first, second = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * weights[columns], len(held)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(columns, values * error[rows], len(scale)) + penalty * weights, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * scale, float(bias)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, features: int = 1 << 10, penalty: float = 1e-3, steps: int = 300
) -> Classifier:
    """Fit on at most ``max_rows`` of the (doc_id, toxic) rows of ``labels``, chosen by a hash of the id.

    Rows with a null id or label are left out, as are labels without a
    document.  Without any row the classifier gives every text the same score.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    size = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, others = int(size["toxic"]), int(size["n"] - size["toxic"])
    counts = texts.coalesce(8).mapInArrow(_counts, "slice int, counts binary").repartition(SLICES, "slice")
    kept = counts.mapInArrow(lambda b: _telling(b, toxic, others, features // SLICES), "bucket int, ratio double").toPandas().sort_values("bucket")
    buckets, ratio = kept["bucket"].to_numpy(np.int32), kept["ratio"].to_numpy(float)
    rows = texts.mapInArrow(lambda b: _held(b, buckets), "held binary, toxic int").toPandas()
    if not len(rows):
        return Classifier(buckets, ratio, 0.0)
    held = [np.frombuffer(h, np.int32) for h in rows["held"]]
    return Classifier(buckets, *_fit(held, rows["toxic"].to_numpy(float), ratio, penalty, steps))


def _scores(batches: Iterable[pa.RecordBatch], model: Classifier) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << BITS, np.float32)
    table[model.buckets] = model.weights
    for batch in batches:
        margins = np.array([float(table[ngram_buckets(t.as_py())].sum()) for t in batch.column(1)]) + model.intercept
        scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])


def toxicity_scores(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability, 0 to 1, that a document is toxic.  Null and empty texts get a score too."""
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(lambda b: _scores(b, model), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Classifier, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose score is below ``threshold``."""
    schema = docs.schema

    def below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(text_col)], names=["id", "text"])
            for scored in _scores([asked], model):
                yield batch.filter(pa.array(scored.column("score").to_numpy() < threshold))

    return docs.mapInArrow(below, schema)

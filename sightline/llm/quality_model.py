"""Text quality from a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; a pair of features adds the product of their vectors, so that
signs of bad text can strengthen or excuse each other. All pairs are summed in linear time: per vector
component, half of the squared sum less the sum of squares.

The machine is fitted on a bounded sample of labelled rows; every text is scored whole. Null texts count as
empty and are scored like any other, as are rows without metadata. Repeated rows get equal scores. If the
sample lacks good or bad texts, every score is the smoothed share of good ones. An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.suffix_tree import id_fold
from sightline.llm.words import WordHashes
from sightline.session import ship_package
from sightline.sources.tables import load

SAMPLE_ROWS = 10_000
STEPS = 900
BATCH = 256
RATE = 0.02
DECAY = 1e-4
WORD_SLOTS = 2048
BINS = 16
FACTORS = 4
_BYTES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = [*_BYTES, "distinct words", "most frequent word", "repeated lines", "word length", "words", "lines", "declared length"]
SLOTS = WORD_SLOTS + BINS * len(STATISTICS)
_FEATURES = pa.schema([("doc_id", pa.int64()), ("label", pa.float64()), ("slots", pa.list_(pa.int64())), ("values", pa.list_(pa.float64()))])


def structure(text: bytes, words: np.ndarray, n_distinct: int, top: int, n_chars: int | None) -> list[float]:
    """Each of ``STATISTICS`` on a scale from 0 to 1; shares are stretched where small values matter."""
    size, n = max(len(text), 1), max(len(words), 1)
    shares = [((len(text) - len(text.translate(None, chars))) / size) ** 0.5 for chars in _BYTES.values()]
    lines = text.split(b"\n")
    return [
        *shares, n_distinct / n, (top / n) ** 0.5, 1 - len(set(lines)) / len(lines), min(size / n / 16, 1.0),
        min(np.log2(n) / 20, 1.0), min(np.log2(len(lines)) / 16, 1.0), min(np.log2(max(n_chars or 0, 0) + 1) / 24, 1.0),
    ]


def features(text: str | None, hashes: WordHashes, n_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features: words scaled to unit length, and two neighbouring bins per statistic."""
    words = hashes.of(text)
    distinct, times = np.unique(words, return_counts=True)
    slots, first = np.unique((distinct % np.uint64(WORD_SLOTS)).astype(np.int64), return_inverse=True)
    weights = np.bincount(first, np.log1p(times), len(slots)) if len(slots) else np.zeros(0)
    weights /= max(np.sqrt((weights**2).sum()), 1e-9)
    at = np.array(structure((text or "").encode(), words, len(distinct), int(times.max(initial=0)), n_chars)) * (BINS - 1)
    low = np.minimum(at.astype(np.int64), BINS - 2)
    base = WORD_SLOTS + BINS * np.arange(len(at)) + low
    slots = np.concatenate([slots, base, base + 1])
    values = np.concatenate([weights, 1 - at + low, at - low])
    held = values != 0
    return slots[held], values[held]


def machine_output(slots: np.ndarray, values: np.ndarray, weights: np.ndarray, factors: np.ndarray, constant: float) -> float:
    """The machine's output before the logistic function, by the sum-of-squares identity."""
    vectors = factors[slots] * values[:, None]
    return constant + weights[slots] @ values + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum()


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = [features(text.as_py(), hashes, n.as_py()) for text, n in zip(batch.column("text"), batch.column("n_chars"))]
        slots, values = (pa.array([row[i] for row in found], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64())))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), slots, values], schema=_FEATURES)


def _score_batches(weights: np.ndarray, factors: np.ndarray, constant: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("n_chars"))
            out = np.array([machine_output(*features(text.as_py(), hashes, n.as_py()), weights, factors, constant) for text, n in rows], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))], ["doc_id", "score"])

    return run


def fit_machine(labels: np.ndarray, sizes: np.ndarray, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Weight and vector of every slot, one row each, fitted by Adam on the logistic loss; the last row holds the constant.

    Row i has ``sizes[i]`` features in ``slots`` and ``values``, row after row. Every step draws ``BATCH`` rows.
    """
    draw = np.random.default_rng(1)
    machine = np.zeros((SLOTS + 1, FACTORS + 1))
    good, n = labels.sum(), len(labels)
    if good in (0, n):
        machine[SLOTS, 0] = np.log((good + 1) / (n - good + 1))
        return machine
    machine[:SLOTS, 1:] = draw.normal(0, 0.01, (SLOTS, FACTORS))
    mean, square = np.zeros_like(machine), np.zeros_like(machine)
    starts = sizes.cumsum() - sizes
    for step in range(1, STEPS + 1):
        picked = draw.integers(0, n, BATCH)
        size = sizes[picked]
        first = size.cumsum() - size
        owner = np.repeat(np.arange(BATCH), size)
        at = np.arange(len(owner)) + (starts[picked] - first)[owner]
        slot, x = slots[at], values[at][:, None]
        parts = machine[slot] * x
        sums, squares = np.add.reduceat(parts, first), np.add.reduceat(parts**2, first)
        out = machine[SLOTS, 0] + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)
        miss = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[picked]) / BATCH
        slope = x * np.hstack([np.ones_like(x), sums[owner, 1:] - parts[:, 1:]]) * miss[owner, None]
        slopes = np.stack([np.bincount(slot, column, SLOTS + 1) for column in slope.T], 1) + DECAY * machine
        slopes[SLOTS, 0] = miss.sum()
        mean, square = 0.9 * mean + 0.1 * slopes, 0.999 * square + 0.001 * slopes**2
        machine -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return machine


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, _FEATURES)
    sizes = rows["slots"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    slots, values = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("slots", "values"))
    machine = fit_machine(rows["label"].to_numpy(), sizes.astype(np.int64), slots, values)
    yield pa.RecordBatch.from_pydict({"machine": pa.array([machine.tobytes()], pa.binary())})


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, n_chars): (doc_id, score), near 1 for good texts.

    ``learn`` says which rows of ``labels`` (doc_id, quality) may be learnt from. About ``sample_rows`` of them are
    read, chosen by a hash of their ids; all, if there are fewer. Of a doc_id's repeated labels the highest counts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long"))
    known = labels.where(learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    kept = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < sample_rows)
    sample = texts.join(kept, "doc_id").mapInArrow(_feature_batches, "doc_id long, label double, slots array<long>, values array<double>")
    # The sample is bounded, so one task fits the machine; sorted rows make the fit repeatable.
    fitted = sample.repartition(1).sortWithinPartitions("doc_id", "values").mapInArrow(_fit_batches, "machine binary").first()
    # Without any labelled text no task runs; the machine then says one half.
    machine = np.frombuffer(fitted.machine).reshape(SLOTS + 1, FACTORS + 1) if fitted else np.zeros((SLOTS + 1, FACTORS + 1))
    return texts.mapInArrow(_score_batches(machine[:SLOTS, 0], machine[:SLOTS, 1:], machine[SLOTS, 0]), "doc_id long, score double")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one id fold in five is held out of learning."""
    held_out = F.coalesce(id_fold(5) == 0, F.lit(False))
    scores = score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

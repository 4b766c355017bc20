"""Near-duplicate documents by SetSketch registers over word shingles.

A sketch holds, per register, the smallest of the shingles' exponential variates, rounded down to an
exponentially spaced level and truncated to the register's range. Sketches of parts merge by maximum, and
two sketches agree in a register about as often as the sets overlap. Bands of registers propose pairs, the
joint likelihood of the registers discards chance proposals, and the full shingle sets confirm the rest.

Copies with equal shingle sets are one node from the start. Within a band's bucket, documents are first
compared with one centre. Where a bucket still holds more than one component, the documents that buckets join are compared in blocks, which return just the links
that join components instead of rows for pairs, so that no component stays apart from one it is linked with.

Texts that are null or hold no word link with nothing. Rows with equal ids and texts get equal results;
rows with equal ids and other texts are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.components import bucket_components, connected_components
from sightline.llm.tables import row_key, stored
from sightline.llm.words import WordHashes, runs
from sightline.session import ship_package
from sightline.sources.tables import load

REGISTERS = 256
BAND = 5
BASE = 1.02
LEVELS = 4095
FAMILY_BLOCK = 512
_CHUNK = 4096


def _register_hashes() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    odd = draw.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
    return odd[:, None], draw.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit shingle hashes."""
    factor, shift = _register_hashes()
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), _CHUNK):
        np.minimum(low, (folded[None, start : start + _CHUNK] * factor + shift).min(axis=1), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)) + LEVELS // 4, 0, LEVELS).astype(np.uint16)


def likely_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs from how many registers are larger, smaller and equal."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = REGISTERS - above - below
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    grid = np.linspace(0, 1, 101)[:, None]
    grid = grid * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - v * grid), chance(v - u * grid)
    score = above * np.log(np.maximum(more, 1e-9)) + below * np.log(np.maximum(less, 1e-9)) + equal * np.log(np.maximum(1 - more - less, 1e-9))
    return grid[score.argmax(axis=0), np.arange(len(a))]


def _sketch_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for text in batch.column("text"):
                shingles = np.unique(runs(hashes.of(text.as_py()), size))
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "doc_key", "n_shingles", "set_key", "sketch"],
            )

    return run


def _shingle_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [np.unique(runs(hashes.of(text.as_py()), size)).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    return run


def _likely_batches(percent: int):
    margin = percent / 100 - 0.16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                near = likely_overlap(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()) >= margin
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _confirm_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def joining_links(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Positions of the links (x, y) that join components not joined by the links before them."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while node in above:
            # Halve the way up, so that later searches are short.
            above[node] = above.get(above[node], above[node])
            node = above[node]
        return node

    kept = []
    for i, (a, b) in enumerate(zip(x.tolist(), y.tolist())):
        a, b = top(a), top(b)
        if a != b:
            above[a] = b
            kept.append(i)
    return kept


def _link_blocks(percent: int):
    """Compare the sets of two blocks of a family; only as many links as it takes to join the components that have any."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
        owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = column.argsort(kind="stable")
        owner, column = owner[order], column[order]
        left, right = (np.flatnonzero(rows["own"] == rows[c].iloc[0]) for c in ("i", "j"))
        both = np.zeros((len(left), len(right)), np.float64)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
            low, high = np.searchsorted(column, [start, start + _CHUNK])
            held = np.zeros((len(sets), _CHUNK), np.float32)
            held[owner[low:high], column[low:high] - start] = 1
            both += held[left] @ held[right].T
        linked = rows["linked"].to_numpy()
        a, b = np.nonzero((100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)) & (linked[left][:, None] != linked[right]))
        found = pd.DataFrame({"a": rows["node"].to_numpy()[left[a]], "b": rows["node"].to_numpy()[right[b]], "x": linked[left[a]], "y": linked[right[b]]})
        found = found.drop_duplicates(["x", "y"])
        return found.iloc[joining_links(found["x"].to_numpy(), found["y"].to_numpy())][["a", "b"]]

    return run


def _ends(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Attach ``columns`` of ``table`` (set_key, ...) to both ends of the pairs."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("set_key").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
    return pairs


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by at least ``percent`` in a hundred.

    Returns per row of ``docs`` (doc_id, text): ``doc_id``, ``doc_key``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), "text")
    sketches = stored(texts.mapInArrow(_sketch_batches(size), "doc_id long, doc_key long, n_shingles long, set_key long, sketch binary"), "sketches")
    sets = sketches.where("set_key is not null").groupBy("set_key").agg(F.max("doc_key").alias("doc_key"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))

    bands = sets.select("set_key", "n", "sketch", F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1))).alias("band"))
    rows = stored(bands.select(F.xxhash64("band", F.substring("sketch", F.col("band") * 2 * BAND + 1, F.lit(2 * BAND))).alias("bucket"), "set_key", "n"), "bands")
    shared = rows.groupBy("bucket").agg(F.min("set_key").alias("centre"), F.count("*").alias("members")).where("members > 1")
    rows = stored(rows.join(shared, "bucket").select("bucket", "set_key", "n", "centre"), "buckets")

    involved = stored(rows.select("set_key").distinct().join(sets.drop("n"), "set_key"), "proposed_sets")
    sources = texts.join(involved.select("doc_key", "set_key"), "doc_key")
    shingles = stored(sources.select("set_key", "text").mapInArrow(_shingle_batches(size), "set_key long, shingles binary"), "shingles").dropDuplicates(["set_key"])
    numbered = involved.join(sketches.select("set_key", "n_shingles").distinct(), "set_key").withColumnRenamed("n_shingles", "n")

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = _ends(pairs, numbered, ["n", "sketch"]).mapInArrow(_likely_batches(percent), "a long, b long")
        return _ends(likely, shingles, ["shingles"]).mapInArrow(_confirm_batches(percent), "a long, b long")

    links = stored(confirmed(rows.groupBy("set_key").agg(F.min("centre").alias("b")).where("set_key <> b").withColumnRenamed("set_key", "a")), "centre_links")
    labels = connected_components(links)
    # Only buckets that still hold more than one component can hide a link.
    current = rows.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").select("bucket", "set_key", F.coalesce("component", "set_key").alias("component"))
    split = current.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    current = stored(current.join(split.select("bucket"), "bucket"), "split_buckets")
    families = bucket_components(current.select("bucket", F.col("set_key").alias("node")))
    members = stored(families.join(current.select(F.col("set_key").alias("node"), F.col("component").alias("linked")).distinct(), "node"), "families")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("component", "node", "linked", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    sets_in = placed.join(shingles.withColumnRenamed("set_key", "node"), "node")
    rest = sets_in.groupBy("component", "i", "j").applyInPandas(_link_blocks(percent), "a long, b long")
    labels = connected_components(links.union(stored(rest, "family_links")))

    groups = sketches.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    first = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(first, "component", "left").select("doc_id", "doc_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each group; columns are unchanged."""
    groups = near_duplicates(docs.select("doc_id", "text"), size, percent)
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_key").alias("__doc_key")), "copies")
    return docs.join(copies, row_key("doc_id", "text") == F.col("__doc_key"), "left_anti")


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document by two-word shingles, and whether it is the one to keep."""
    groups = near_duplicates(load(spark, data_dir, "documents"), size=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))

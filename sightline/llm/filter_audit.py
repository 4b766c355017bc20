"""What each quality filter removes, alone and in every order the filters can run in.

Every document is reduced to a mask of the filters it fails, and documents are counted per mask. A Gray-code
walk then visits all subsets of the filters, toggling one filter at a time: each mask's counter of active
failures tells when its documents leave or return, so the survivors of every subset come from one pass over at
most ``2 ** n`` masks. What a step of an order removes is the difference of two subsets' survivors.

Null texts and languages count as empty. A text is repeated if a smaller doc_id has the same one anywhere in
the table; rows without a doc_id repeat nothing, and rows with equal doc_id and text repeat each other neither.
Repeated label rows count as one that holds all their marks. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.session import ship_package
from sightline.sources.tables import load

Failure = Callable[[bytes, list[bytes]], bool]

_CAPITALS = string.ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ("documents", "good", "toxic")


def _without(text: bytes, removed: bytes) -> int:
    return len(text.translate(None, removed))


def too_short(text: bytes, words: list[bytes]) -> bool:
    """Under 100 words."""
    return len(words) < 100


def repetitive(text: bytes, words: list[bytes]) -> bool:
    """Distinct words are under 80 % of all."""
    return 100 * len(set(words)) < 80 * len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    """Over 10 % of the characters are capitals A to Z; UTF-8 continuation bytes are no characters."""
    return 100 * (len(text) - _without(text, _CAPITALS)) > 10 * _without(text, _CONTINUATION)


def holds_symbols(text: bytes, words: list[bytes]) -> bool:
    """Holds one of the signs that menus and markup leave behind."""
    return _without(text, _SYMBOLS) < len(text)


TEXT_FILTERS: dict[str, Failure] = {"A": too_short, "B": repetitive, "C": shouting, "D": holds_symbols}


def _mask_batches(failures: list[Failure]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py() or b""
                words = text.split()
                masks.append(sum(failed(text, words) << i for i, failed in enumerate(failures)))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "mask", "digest"],
            )

    return run


def count_masks(docs: DataFrame, labels: DataFrame, failures: list[Failure]) -> DataFrame:
    """Documents per part and mask of failed filters: (part, mask, documents, good, toxic).

    Bit i of the mask stands for ``failures[i]``, the bit after them for a repeated text. Copies are counted per
    digest before their smallest id is looked up, so that a text held by a third of all rows is no hot key.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    masks = texts.mapInArrow(_mask_batches(failures), "doc_id long, part string, mask int, digest binary")
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = masks.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    kind = ["digest", "part", "mask", "good", "toxic"]
    copies = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    copies = copies.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
    )
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    copies = copies.withColumn("new", F.col("n_unnamed") + F.when(is_first, F.col("n_first")).otherwise(0))
    repeated = 1 << len(failures)
    split = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.col("new").alias("n")), F.struct(F.lit(repeated).alias("bit"), (F.col("n") - F.col("new")).alias("n"))))
    cells = copies.select("part", "mask", "good", "toxic", split.alias("cell")).select("part", (F.col("mask") + F.col("cell.bit")).alias("mask"), "good", "toxic", "cell.n")
    return cells.groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Counts of what passes every subset of the filters, indexed by the subset's bits.

    ``counts`` has a row per mask. Subsets follow a Gray code, so that each differs from the one before it by one filter.
    """
    failing = np.zeros(len(masks), np.int64)
    alive = counts.sum(axis=0)
    states = np.empty((1 << n_filters, counts.shape[1]), np.int64)
    states[0], subset = alive, 0
    for step in range(1, 1 << n_filters):
        bit = (step & -step).bit_length() - 1
        subset ^= 1 << bit
        fails = masks >> bit & 1 == 1
        if subset >> bit & 1:
            alive = alive - counts[fails & (failing == 0)].sum(axis=0)
            failing[fails] += 1
        else:
            failing[fails] -= 1
            alive = alive + counts[fails & (failing == 0)].sum(axis=0)
        states[subset] = alive
    return states


def order_effects(states: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """Columns with one entry per order of the filters and step, from the survivors of every subset."""
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    bits = 1 << orders
    after = bits.cumsum(axis=1)
    removed = states[after - bits] - states[after]
    every = (1 << n) - 1
    failed = states[0] - states[1 << np.arange(n)]
    unique = states[every ^ 1 << np.arange(n)] - states[every]
    over_orders = np.zeros(n, np.int64)
    np.add.at(over_orders, orders, removed[:, :, 0])
    columns = {
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": states[after][:, :, 0],
        "removed": removed[:, :, 0],
        "redundant": failed[orders][:, :, 0] - removed[:, :, 0],
        "unique_fails": unique[orders][:, :, 0],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": over_orders[orders],
    }
    labels = np.repeat(["".join(names[i] for i in order) for order in orders], n)
    return {"filter_order": labels} | {name: column.reshape(-1) for name, column in columns.items()}


_EFFECTS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _walk_batches(names: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                counts = np.array([[cell[c] for c in COUNTS] for cell in cells], np.int64)
                found = order_effects(survivors(np.array([cell["mask"] for cell in cells]), counts, len(names)), names)
                columns = {"part": np.repeat(part, factorial(len(names)) * len(names))} | found
                columns["step"] = columns["step"].astype(np.int32)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Failure] = TEXT_FILTERS, repeated: str = "E") -> DataFrame:
    """Effect of every step of every order of ``filters`` and the repeated-text filter, per language.

    Filters are named by single letters and get a text's bytes and its words. ``docs`` has doc_id, text and
    lang, ``labels`` doc_id, quality and toxic. The result has a row per order and step, so it suits up to six filters.
    ``redundant`` counts failures that an earlier filter removed, ``unique_fails`` documents that only this filter
    removes, and ``shapley`` what it removes, summed over all orders.
    """
    cells = count_masks(docs, labels, list(filters.values()))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return parts.mapInArrow(_walk_batches("".join(filters) + repeated), _EFFECTS)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit length, repetition, capitals, symbols and repeated texts over all documents."""
    return audit_filters(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))

"""Passages that documents share, found with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: the run of ``GRAM`` words with the smallest
hash in every window, which two copies of a passage select alike. Suffixes whose first run occurs once are
dropped; the others are sorted by their words over all partitions, neighbours are compared, and matches are
extended right and left. A passage of at least ``PASSAGE`` words holds a selected position, and long passages
hold one after another, so that the matches join up to the whole passage.

Each suffix is compared with the ``NEIGHBOURS`` after it, which are all pairs where a first run starts no more
than one suffix above that. More crowded runs can have suffixes with other text on the left between two copies.
There, every run of ``PASSAGE`` words around the suffix is also grouped by its hash. The groups hold all documents
that share the run, and give each the smallest doc_id among the others.

Sorting spreads a passage that very many documents share over partitions; the few rows on either side of
each partition's borders are compared in a second pass.

Texts that are null or shorter than a passage have none. Rows with equal ids are one document: they are not
compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import row_key, stored
from sightline.llm.words import _MIX, WordHashes, mix, runs
from sightline.session import ship_package
from sightline.sources.tables import load

PASSAGE = 50
GRAM = 8
WINDOW = PASSAGE - GRAM + 1
NEIGHBOURS = 3
_SUFFIX = "gram long, right binary, left binary, doc_id long, pos int"


def selected_positions(grams: np.ndarray) -> np.ndarray:
    """Position of the smallest run hash for every window of runs; the leftmost of equal ones."""
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    found = [windows[i : i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(windows))) for i in range(0, len(windows), 65536)]
    return np.concatenate(found)


def passage_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash per run of ``PASSAGE`` words, from the hashes of shorter runs that cover it."""
    count = len(grams) - WINDOW + 1
    out = grams[:count].copy()
    for at in (*range(GRAM, WINDOW - 1, GRAM), WINDOW - 1):
        out = mix(out * _MIX + grams[at : at + count])
    return out


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        keys, places, grams = [], [], []
        for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text")):
            all_grams = runs(hashes.of(text.as_py()), GRAM)
            at = np.unique(selected_positions(all_grams))
            keys.append(np.full(len(at), key, np.int64))
            places.append(at.astype(np.int32))
            grams.append(all_grams[at].astype(np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, places, grams)], ["doc_key", "pos", "gram"])


def _suffix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per kept suffix: its words to the right and, nearest first, to the left, as 32-bit hashes."""
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist()):
            words = hashes.of(text.as_py())
            grams = runs(words, GRAM).astype(np.int64)
            # Distinct paddings on either side keep words from matching beyond the end of a text.
            padded = np.concatenate([np.zeros(PASSAGE, ">u4"), (words >> np.uint64(32)).astype(">u4"), np.zeros(PASSAGE, ">u4")])
            at = np.array(places)
            right = padded[at[:, None] + PASSAGE + np.arange(PASSAGE)]
            left = padded[at[:, None] + PASSAGE - 1 - np.arange(PASSAGE)]
            yield pa.RecordBatch.from_arrays([
                pa.array(grams[at]), pa.array([r.tobytes() for r in right], pa.binary()), pa.array([r.tobytes() for r in left], pa.binary()),
                pa.array([doc_id] * len(at), pa.int64()), pa.array(at.astype(np.int32))], ["gram", "right", "left", "doc_id", "pos"])


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of ``PASSAGE`` words whose selected position is kept: its hash and place."""
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist()):
            grams = runs(hashes.of(text.as_py()), GRAM)
            at = np.flatnonzero(np.isin(selected_positions(grams), places))
            yield pa.RecordBatch.from_arrays([pa.array(passage_hashes(grams)[at].astype(np.int64)), pa.array(np.full(len(at), doc_id, np.int64)), pa.array(at.astype(np.int32))], ["run", "doc_id", "first"])


def _with_repeated(anchors: DataFrame, common: DataFrame) -> DataFrame:
    """``anchors`` whose gram is in ``common`` (gram, copies), with its ``copies``.

    The grams that start over a thousandth of all anchors are fewer than a thousand; they are broadcast, so that
    no task gets all rows of one.
    """
    frequent = F.col("copies") > (anchors.count() // 1000)
    hot = F.broadcast(common.where(frequent))
    rest = anchors.join(hot.select("gram"), "gram", "left_anti").join(common.where(~frequent), "gram")
    return anchors.join(hot, "gram").unionByName(rest)


def _shared_runs(windows: DataFrame) -> DataFrame:
    """The ``windows`` (run, doc_id, first) that another document has: doc_id, first, last and the smallest other doc_id."""
    groups = windows.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least <> most")
    shared = stored(windows.join(stored(groups.select("run", "least"), "shared_runs"), "run"), "shared_windows")
    later = shared.where("doc_id <> least")
    second = stored(later.groupBy("run").agg(F.min("doc_id").alias("other")), "second_documents")
    found = later.select("doc_id", "first", F.col("least").alias("other")).union(shared.where("doc_id = least").join(second, "run").select("doc_id", "first", "other"))
    return found.select("doc_id", F.col("first").cast("long").alias("first"), (F.col("first") + PASSAGE - 1).cast("long").alias("last"), "other")


def _equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words each pair of rows shares; padding equals nothing."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _compare_batches(edges: bool) -> Callable:
    """Matches between sorted neighbours; with ``edges`` also each partition's outer rows, for a second pass."""
    names = ["doc_id", "first", "last", "other_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("gram", pa.int64()), ("right", pa.binary()), ("left", pa.binary()), ("doc_id", pa.int64()), ("pos", pa.int32())])
        held, begun = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).cast(schema)
            if edges and not begun:
                yield from _with_match(rows.slice(0, NEIGHBOURS), None)
            begun = True
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            rows = rows.combine_chunks()
            right, left = (np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(-1, PASSAGE) for c in ("right", "left"))
            gram, doc, pos = (rows.column(c).to_numpy() for c in ("gram", "doc_id", "pos"))
            for step in range(1, NEIGHBOURS + 1):
                near = np.flatnonzero((gram[step:] == gram[:-step]) & (doc[step:] != doc[:-step]))
                after, before = _equal_run(right[near], right[near + step]), _equal_run(left[near], left[near + step])
                near, after, before = (x[after + before >= PASSAGE] for x in (near, after, before))
                for a, b in ((near, near + step), (near + step, near)):
                    yield from _with_match(None, [doc[a], pos[a] - before, pos[a] + after - 1, doc[b]])
            held = rows.slice(max(0, len(rows) - NEIGHBOURS))
        if edges and held is not None:
            yield from _with_match(held, None)

    def _with_match(rows: pa.Table | None, match: list | None) -> Iterator[pa.RecordBatch]:
        count = len(rows) if match is None else len(match[0])
        if count:
            empty = lambda kind: pa.nulls(count, kind)
            row = [rows.column(f.name).combine_chunks() for f in rows.schema] if match is None else [empty(pa.int64()), empty(pa.binary()), empty(pa.binary()), empty(pa.int64()), empty(pa.int32())]
            row = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in row]
            found = [pa.array(np.asarray(m).astype(np.int64)) for m in match] if match is not None else [empty(pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*row, *found], ["gram", "right", "left", "doc_id", "pos", *[f"m_{n}" for n in names]])

    return run


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that another document also has.

    Returns doc_id, first_word and last_word (from 0), n_words, other_id (the smallest id of another
    document with fifty or more of its words in a row) and repeats_earlier (whether a document of a smaller id has it).
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", row_key("doc_id", "text").alias("doc_key"), "text")
    anchors = stored(texts.select("doc_key", "text").mapInArrow(_anchor_batches, "doc_key long, pos int, gram long"), "suffix_starts")
    common = anchors.groupBy("gram").agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high"), F.count("*").alias("copies")).where("low <> high")
    repeated = _with_repeated(anchors, stored(common.select("gram", "copies"), "repeated_grams"))
    crowded = F.when(F.col("copies") > NEIGHBOURS + 1, F.col("pos"))
    places = repeated.groupBy("doc_key").agg(F.array_sort(F.collect_set("pos")).alias("places"), F.array_sort(F.collect_set(crowded)).alias("crowded"))
    kept = texts.join(stored(places, "repeated_starts"), "doc_key")
    suffixes = stored(kept.select("doc_id", "text", "places").mapInArrow(_suffix_batches, _SUFFIX), "suffixes")
    around = kept.where(F.size("crowded") > 0).select("doc_id", "text", F.col("crowded").alias("places"))
    windows = stored(around.mapInArrow(_window_batches, "run long, doc_id long, first int"), "windows")

    match = ", m_doc_id long, m_first long, m_last long, m_other_id long"
    order = ["gram", "right", "doc_id", "pos"]
    compared = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_batches(True), _SUFFIX + match), "passage_matches")
    borders = compared.where("gram is not null").select("gram", "right", "left", "doc_id", "pos").distinct()
    borders = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(_compare_batches(False), _SUFFIX + match)
    found = compared.where("m_doc_id is not null").union(borders).select(F.col("m_doc_id").alias("doc_id"), F.col("m_first").alias("first"), F.col("m_last").alias("last"), F.col("m_other_id").alias("other"))
    found = found.union(_shared_runs(windows))

    in_order = Window.partitionBy("doc_id").orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.groupBy("doc_id", "first", "last").agg(F.min("other").alias("other")).withColumn("opens", (F.col("first") > F.coalesce(reach, F.lit(-2)) + 1).cast("int"))
    found = found.withColumn("passage", F.sum("opens").over(in_order))
    return found.groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min("other").alias("other_id")).select(
        "doc_id", "first_word", "last_word", (F.col("last_word") - F.col("first_word") + 1).alias("n_words"), "other_id", (F.col("other_id") < F.col("doc_id")).alias("repeats_earlier"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of fifty or more words that two documents share."""
    return shared_passages(load(spark, data_dir, "documents"))

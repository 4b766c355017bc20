"""How far the word use of sources lies apart, and which terms set a source off from its language.

Terms are counted per language and source. Each language keeps the terms that enough of its documents hold.
Kept terms get ids, 64 of them to a block. For every source and count, a block has a bitset of the terms that
the source uses that often; the terms it lacks are the complement. The AND of two sources' bitsets, counted,
tells how many terms fall into each joint cell of counts, so the divergence is worked out once per cell.

Shares are whole numbers of billionths and all arithmetic is exact. Null texts, languages and sources count as
empty; repeated rows count each time. A source without terms still has a share for every kept term, because
counts are smoothed. Languages without kept terms have divergences of 0. An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored
from sightline.session import ship_package
from sightline.sources.tables import load

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK = 64
_BUCKET_TERMS = 4096
_HELD_TERMS = 500_000
_LETTERS = bytes(c if c >= 0x80 or chr(c) in string.ascii_letters else 0x20 for c in range(256)).lower()

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents that hold it; whatever a task holds is emitted at half a million terms."""
    held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def emit() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            size = len(uses)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang], pa.string()).take(pa.array([0] * size, pa.int32())),
                    pa.array([source], pa.string()).take(pa.array([0] * size, pa.int32())),
                    pa.array(list(uses), pa.binary()).cast(pa.string()),
                    pa.array(list(uses.values()), pa.int64()),
                    pa.array([docs[term] for term in uses], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        held.clear()

    size = 0
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, batch.column("text").cast(pa.binary())):
            terms = (text.as_py() or b"").translate(_LETTERS).split()
            uses, docs = held[group]
            size -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            size += len(uses)
            if size > _HELD_TERMS:
                yield from emit()
                size = 0
    yield from emit()


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * n_terms)), exact for totals up to 9 * 10^13.

    The division is done in two steps, so that no product leaves 64 bits.
    """
    over = totals + 2 * n_terms
    high, rest = np.divmod((counts + 2) * 10_000, over)
    return 1 + high * 100_000 + rest * 100_000 // over


def block_divergences(members: np.ndarray, counts: np.ndarray, bits: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """Divergence of every pair of sources over one block of terms, above the diagonal of a square matrix.

    ``bits`` holds the terms that source ``members`` uses ``counts`` times; ``totals`` has one entry per source.
    """
    n = len(totals)
    used = np.zeros(n, np.uint64)
    np.bitwise_or.at(used, members, bits)
    unused = np.bitwise_or.reduce(bits) & ~used
    members, counts = np.concatenate([members, np.arange(n)]), np.concatenate([counts, np.zeros(n, np.int64)])
    bits = np.concatenate([bits, unused])
    order = np.argsort(members, kind="stable")
    members, bits = members[order], bits[order]
    p = shares(counts[order], totals[members], n_terms)
    starts = np.searchsorted(members, np.arange(n + 1))
    out = np.zeros((n, n), np.int64)
    for one in range(n - 1):
        own, later = slice(starts[one], starts[one + 1]), starts[one + 1]
        terms = np.bitwise_count(bits[own, None] & bits[None, later:])
        a, b = np.nonzero(terms)
        p_a, p_b = p[own][a], p[later:][b]
        np.add.at(out[one], members[later:][b], (p_a - p_b) ** 2 // (p_a + p_b) * terms[a, b])
    return out


def _block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, levels, totals, n_terms in zip(*(batch.column(c) for c in ("lang", "levels", "totals", "n_terms"))):
            fields = [levels.values.field(c).to_numpy() for c in ("member", "n", "bits")]
            found = block_divergences(fields[0], fields[1], fields[2].view(np.uint64), totals.values.to_numpy(), n_terms.as_py())
            a, b = np.triu_indices(len(found), 1)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(a), pa.string()), "a": a, "b": b, "value": found[a, b]})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _share(count: str, total: str) -> Column:
    """The same share as ``shares`` gives, as a Spark expression."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * 1000000000) div ({total} + 2 * n_terms)")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every two sources of a language, and each source's most telling terms.

    ``docs`` has text, lang and source. Returns (lang, source, part, item, value, rank): in part ``pair`` the
    item is another source, in part ``term`` one of the ``top_terms`` terms that the source uses more than its
    language does. With shares p and q, a term adds floor((p - q)^2 / (p + q)).
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stored(counts, "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_documents).drop("docs")
    kept = stored(kept, "kept_terms")
    uses = stored(counts.drop("docs").join(kept, ["lang", "term"]), "term_uses")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = sources.withColumn("member", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = stored(sources, "source_totals")

    pairs = _pair_values(kept, uses, langs, sources)
    named = sources.select("lang", "source", "member")
    other = named.select("lang", F.col("source").alias("item"), F.col("member").alias("other"))
    ends = named.join(other, "lang").where("member <> other").select("*", F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b"))
    pairs = ends.join(pairs, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    told = uses.join(sources, ["lang", "source"]).select("lang", "source", "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).where("p > q")
    terms = told.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    return _ranked(pairs).union(_ranked(terms).where(F.col("rank") <= top_terms))


def _pair_values(kept: DataFrame, uses: DataFrame, langs: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of sources by number within their language: (lang, a, b, value) with a < b.

    Terms are numbered within hashed buckets of a few thousand, by how often they occur, so that a block's terms
    have similar counts and few bitsets each.
    """
    buckets = F.ceil(F.col("n_terms") / _BUCKET_TERMS)
    dealt = kept.join(langs, "lang").withColumn("bucket", F.pmod(F.xxhash64("term"), buckets))
    place = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("lang_n", "term")) - 1
    placed = dealt.withColumn("place", place).select("lang", "term", "bucket", F.expr(f"place div {BLOCK}").alias("block"), (F.col("place") % BLOCK).alias("bit"))
    levels = uses.join(placed, ["lang", "term"]).join(sources.select("lang", "source", "member"), ["lang", "source"])
    levels = levels.groupBy("lang", "bucket", "block", "member", "n").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    level = F.struct(F.col("member").cast("long").alias("member"), "n", "bits")
    blocks = levels.groupBy("lang", "bucket", "block").agg(F.collect_list(level).alias("levels"))
    members = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("member", "total"))).alias("members"), F.max("n_terms").alias("n_terms"))
    blocks = blocks.join(members.select("lang", F.col("members.total").alias("totals"), "n_terms"), "lang")
    values = blocks.mapInArrow(_block_batches, "lang string, a long, b long, value long")
    return values.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return source_divergence(load(spark, data_dir, "documents"))

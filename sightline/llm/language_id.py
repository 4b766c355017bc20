"""Language identification that fuses text, markup and address evidence by Bayes' rule.

The text's likelihood comes from byte trigrams. The language that the markup declares is weighed by how
often pages of each language declare it, and the host gives a prior that is smoothed with its address
suffix's prior, and that with all pages' shares. Declarations and priors are counted by grouped aggregation
over the text-only estimates of all rows, each row's own share taken out.

Trigram models are fitted on a bounded sample of labelled texts. A text without letters gives no evidence of
its own; without any text, declaration or host, the overall shares decide. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import row_key, stored
from sightline.session import ship_package
from sightline.sources.tables import load

SAMPLE_ROWS = 10_000
CELLS = 1 << 15
SMOOTHING = 5.0
# Neighbouring trigrams repeat each other's evidence, so a text counts as at most this many independent ones.
MOST_TRIGRAMS = 40.0


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased letters of ``text``, words one space apart."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower()) if text else ""
    data = np.frombuffer(f" {' '.join(letters.split())} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)


def _count_batches(languages: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                total[languages.index(lang)] += np.bincount(trigrams(text), minlength=CELLS)
        lang, cell = total.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(cell), pa.array(total[lang, cell])], ["lang", "cell", "n"])

    return run


def fit_trigrams(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities from at most ``sample_rows`` rows (doc_id, text, lang)."""
    spark = labelled.sparkSession
    ids = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(sample_rows).collect()
    languages = sorted({r.lang for r in ids})
    if not languages:
        return ["und"], np.zeros((1, CELLS))
    chosen = spark.createDataFrame([(r.doc_id,) for r in set(ids)], "doc_id long").distinct()
    sample = labelled.where(F.col("lang").isin(languages)).select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang")
    counts = np.full((len(languages), CELLS), 0.5)
    for row in sample.mapInArrow(_count_batches(languages), "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        counts[row["lang"], row["cell"]] += row["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _likelihood_batches(model: np.ndarray) -> Callable:
    table = np.ascontiguousarray(model.T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                cells = trigrams(text.as_py())
                found.append((table[cells].mean(axis=0) * min(len(cells), MOST_TRIGRAMS) if len(cells) else np.zeros(table.shape[1])).tolist())
            columns = [batch.column(c) for c in ("row_key", "host", "suffix", "declared")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.float64()))], ["row_key", "host", "suffix", "declared", "likelihood"])

    return run


def identify(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of every distinct row of ``rows`` (row_key, text, host, suffix, declared).

    Returns row_key, lang, confidence (its posterior) and text_lang (by the text alone). ``labelled`` has
    doc_id, text and lang.
    """
    ship_package(rows.sparkSession)
    languages, model = fit_trigrams(labelled)
    known = stored(rows.select("row_key", "text", "host", "suffix", "declared").mapInArrow(
        _likelihood_batches(model), "row_key long, host string, suffix string, declared string, likelihood array<double>"), "text_likelihoods").dropDuplicates(["row_key"])
    top = F.array_max("likelihood")
    weights = F.transform("likelihood", lambda x: F.exp(x - top))
    mass = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    each = known.withColumn("own", F.transform(weights, lambda w: w / mass)).select(
        "row_key", *[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "suffix", "declared")], F.posexplode(F.arrays_zip("likelihood", "own")).alias("lang", "x"))
    each = stored(each.select("row_key", "host", "suffix", "declared", "lang", "x.likelihood", "x.own"), "text_estimates")

    def shares(*by: str) -> DataFrame:
        name = by[-1] if by else "all"
        return each.groupBy(*by, "lang").agg(F.sum("own").alias(f"n_{name}"))

    total = each.agg(F.coalesce(F.sum("own"), F.lit(0.0))).first()[0]
    by_suffix = shares("suffix").withColumn("t_suffix", F.sum("n_suffix").over(Window.partitionBy("suffix")))
    by_host = shares("suffix", "host").withColumn("t_host", F.sum("n_host").over(Window.partitionBy("suffix", "host")))
    prior = by_host.join(by_suffix, ["suffix", "lang"]).join(F.broadcast(shares()), "lang")
    declared = shares("declared").join(F.broadcast(shares()), "lang")
    smoothed = lambda n, t, above: (F.greatest(F.col(n) - F.col("own"), F.lit(0.0)) + SMOOTHING * above) / (F.col(t) - 1 + SMOOTHING)
    overall = (F.col("n_all") + 1) / (total + len(languages))
    joined = each.join(prior, ["suffix", "host", "lang"]).join(declared.select("declared", "lang", "n_declared"), ["declared", "lang"])
    said = F.when(F.col("declared") == "", 0.0).otherwise(F.log((F.greatest(F.col("n_declared") - F.col("own"), F.lit(0.0)) + 0.5) / (F.col("n_all") + 1)))
    fused = joined.withColumn("evidence", F.col("likelihood") + said + F.log(smoothed("n_host", "t_host", smoothed("n_suffix", "t_suffix", overall))))
    best = fused.groupBy("row_key").agg(F.max(F.struct("evidence", "lang")).alias("best"), F.collect_list("evidence").alias("all"), F.max(F.struct("likelihood", "lang")).alias("text"))
    name = lambda index: F.element_at(F.array(*[F.lit(x) for x in languages]), index.cast("int") + 1)
    sum_all = F.aggregate(F.transform("all", lambda x: F.exp(x - F.col("best.evidence"))), F.lit(0.0), lambda a, b: a + b)
    return best.select("row_key", name(F.col("best.lang")).alias("lang"), (1 / sum_all).alias("confidence"), name(F.col("text.lang")).alias("text_lang"))


def page_text(html: Column) -> Column:
    """The readable text of a page: no scripts, styles, comments, tags or character references."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def keep_identified(docs: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents (doc_id, text, lang, source) whose language is clear; columns are unchanged.

    The source is taken as host and ``lang`` as the declared language. Documents without a letter, or whose
    best language is less likely than ``least``, are left out.
    """
    key = row_key("doc_id", "text", "lang", "source")
    rows = docs.select(key.alias("row_key"), "text", F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"), F.col("lang").alias("declared"))
    clear = identify(rows, labelled).where(F.col("confidence") >= least).select(F.col("row_key").alias("__row_key"))
    return docs.where(F.col("text").rlike(r"\p{L}")).join(stored(clear, "identified"), key == F.col("__row_key"), "left_semi")


def page_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page from its text, declared language, address suffix and host."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html", row_key("page_id", "url", "html").alias("row_key"))
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select("row_key", page_text(F.col("html")).alias("text"), host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"), declared.alias("declared"))
    found = identify(rows, load(spark, data_dir, "documents"))
    return pages.select("page_id", "url", "row_key").join(found, "row_key").select("page_id", "url", "lang", "confidence", "text_lang")

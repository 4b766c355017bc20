"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting (document, position, term) per word. A phrase is looked up from its rarest
terms: their posting lists, shifted by the term's offset in the phrase, are intersected first, so that
frequent words are only read for the few places where a phrase can still start. Everything is DataFrame
operations; postings join on (document, position), which no frequent word can make uneven.

Rows: texts that are null or hold no word have no postings and are reported as clean. Repeated rows get
equal results. A benchmark item without words is ignored; one without an id marks the words it covers but
is not counted among the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import row_key, split_words, stored
from sightline.sources.tables import load

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Store the postings (doc_key, pos, term) of ``docs`` (doc_id, text).

    ``terms`` (column ``term``) restricts the index to the words that a test set can ask for.
    """
    postings = docs.select(
        row_key("doc_id", "text").alias("doc_key"), F.posexplode(split_words(F.col("text"))).alias("pos", "term")
    )
    if terms is not None:
        postings = postings.join(terms, "term", "left_semi")
    return stored(postings.select("doc_key", "pos", "term"), "phrase_index")


def item_phrases(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct runs of ``size`` words of the items (item_id, text), each with the ids it occurs in.

    An item of fewer words is one phrase. Returns ``phrase_id``, ``phrase`` (words) and ``items``.
    """
    words = items.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(size - 1), F.lit(1)))
    runs = words.select("item_id", "words", F.explode(starts).alias("start"))
    return (
        runs.select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item_id").alias("items"))
        .select(F.xxhash64("phrase").alias("phrase_id"), "phrase", "items")
    )


def _terms(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term"))


def _by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase's (frequency, offset, term), rarest first; phrases with a term that never occurs are left out."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    return (
        _terms(phrases).join(frequency, "term")
        .groupBy("phrase_id", "length").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("order"))
        .where(F.size("order") == F.col("length"))
    )


def _starts(index: DataFrame, order: DataFrame, lists: int) -> DataFrame:
    """Where phrases can start: places on which the lists of their ``lists`` rarest terms, shifted by the
    terms' offsets, agree."""
    rarest = order.select("phrase_id", F.least("length", F.lit(lists)).alias("lists"), F.explode(F.slice("order", 1, lists)).alias("entry"))
    shifted = index.join(rarest.select("phrase_id", "lists", "entry.offset", "entry.term"), "term")
    return (
        shifted.groupBy("doc_key", "phrase_id", "lists", (F.col("pos") - F.col("offset")).alias("start"))
        .agg(F.count("*").alias("agreed"))
        .where("agreed >= lists and start >= 0").select("doc_key", "phrase_id", "start")
    )


def exact_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every occurrence (doc_key, phrase_id, start, length) of the phrases in the indexed documents."""
    order = stored(_by_rarity(index, phrases), "phrase_terms")
    places = stored(_starts(index, order, 2), "phrase_starts")
    # Stored first: a document's key is short, so the planner can send the keys to the index and leave its postings in place.
    candidates = stored(places.select("doc_key").distinct(), "phrase_documents")
    near = index.join(candidates, "doc_key", "left_semi")
    wanted = places.join(_terms(phrases), "phrase_id").withColumn("pos", F.col("start") + F.col("offset"))
    return (
        wanted.join(near.distinct(), ["doc_key", "pos", "term"])
        .groupBy("doc_key", "phrase_id", "start", "length").agg(F.count("*").alias("found"))
        .where(F.col("found") == F.col("length")).drop("found")
    )


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int = 20) -> DataFrame:
    """Places (doc_key, phrase_id, pos) of a phrase's rarest term with all its other terms, in any order,
    at most ``span`` words away."""
    order = stored(_by_rarity(index, phrases), "phrase_terms")
    anchors = index.join(order.select("phrase_id", F.col("order")[0]["term"].alias("term")), "term")
    wanted = (
        anchors.select("doc_key", "phrase_id", F.col("pos").alias("anchor")).join(_terms(phrases).select("phrase_id", "term").distinct(), "phrase_id")
        .withColumn("block", F.explode(F.sequence(F.floor((F.col("anchor") - span) / span), F.floor((F.col("anchor") + span) / span))))
    )
    postings = index.withColumn("block", F.floor(F.col("pos") / span))
    needed = _terms(phrases).groupBy("phrase_id").agg(F.countDistinct("term").alias("needed"))
    return (
        wanted.join(postings, ["doc_key", "term", "block"]).where(F.abs(F.col("pos") - F.col("anchor")) <= span)
        .groupBy("doc_key", "phrase_id", "anchor").agg(F.countDistinct("term").alias("found"))
        .join(needed, "phrase_id").where(F.col("found") == F.col("needed"))
        .select("doc_key", "phrase_id", F.col("anchor").alias("pos"))
    )


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per contaminated document (doc_key): ``n_hit`` words inside an item's phrases and the ``items`` found."""
    phrases = stored(item_phrases(items, size), "phrases")
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "phrase_vocabulary")
    matches = exact_matches(build_index(docs, terms), phrases)
    words = matches.withColumn("pos", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    found = words.join(phrases.select("phrase_id", "items"), "phrase_id")
    return found.groupBy("doc_key").agg(
        F.countDistinct("pos").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a phrase of a benchmark item; columns are unchanged."""
    found = contamination(docs.select("doc_id", "text"), items, size).select(F.col("doc_key").alias("__doc_key"))
    # Stored first, so that the planner knows how few documents are found and leaves the texts where they are.
    found = stored(found, "contaminated")
    return docs.join(found, row_key("doc_id", "text") == F.col("__doc_key"), "left_anti")


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word phrases of the benchmark, and of which items."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(contamination(docs, load(spark, data_dir, "benchmark")), "contamination")
    sizes = docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return sizes.join(found, "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(ids, ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )

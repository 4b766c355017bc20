"""Repeated lines across documents by a deletion-neighbourhood join, in DataFrame operations.

Lines are compared by their words; in scripts written without spaces every character is a word. Equal lines
of any length meet on one hash. Lines also match that differ by one word put in, left out or exchanged, if the
words they share hold at least ``EDIT_CHARS`` characters: below that, one word is too much of a line.

Each line emits a key for itself and for every way of leaving out one word, a hash of the words left in their
order. Lines with the same key and the same place left out differ by an exchanged word; a line whose key is
another line's whole text has a word more. The words of two such lines are then compared, and the earliest match
(by document id, then position) stands for all. A line is repeated if any match comes before it. Equal lines must
agree in a second hash.

Only lines that share an intact half with another line emit their deletion keys: one edit always leaves
the words before or after the middle untouched, so this drops no match.

Null texts stay null, empty texts stay empty. Rows with equal ids and texts are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import row_key, stored
from sightline.sources.tables import load

EDIT_CHARS = 20
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"([\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _words(line: Column) -> Column:
    lower = F.lower(line)
    # One range is tested several times faster than the whole class of characters.
    spaced = F.when((F.length(line) < F.octet_length(line)) & line.rlike(r"[\u0E00-\x{3FFFF}]"), F.regexp_replace(lower, _UNSPACED, " $1 ")).otherwise(lower)
    # One plain character splits several times faster than a pattern.
    for space in "\t\v\f\r\n":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word put in, left out or exchanged."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words), F.lit(1)))
    return (same == 0) | (rest(a, same + 1) == rest(b, same + 1)) | (rest(a, same) == rest(b, same + 1)) | (rest(a, same + 1) == rest(b, same))


def _half_keys(words: Column) -> Column:
    """Hashes of the leading and trailing halves, for partners of equal, greater and smaller length; none for
    one or two words, which have no halves to tell them apart."""
    keys = []
    for shorter in (F.size(words), F.size(words) - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit("head"), F.slice(words, F.lit(1), half)),
                 F.xxhash64(shorter, F.lit("tail"), F.slice(words, F.size(words) - (shorter - half) + 1, shorter - half))]
    return F.when(F.size(words) > 2, F.array(*keys)).otherwise(F.array().cast("array<bigint>"))


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Keys (rest, place) of each of the ``texts`` (line_key, first, words): a hash of the words left in order,
    and which word was left out, -1 for none."""
    # An empty word after the last stands for leaving out none.
    each = texts.select("line_key", "first", F.length(F.array_join("words", "")).alias("chars"), F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "word"))
    is_word = F.col("word") != ""
    each = each.withColumns({"here": F.when(is_word, F.xxhash64("word", "place")).otherwise(F.lit(0)),
                             "moved": F.when(is_word, F.xxhash64("word", F.col("place") - 1)).otherwise(F.lit(0))})
    line = Window.partitionBy("line_key").orderBy("place")
    so_far, whole = line.rowsBetween(Window.unboundedPreceding, 0), line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    each = each.withColumns({"before": F.bit_xor("here").over(so_far), "after": F.bit_xor("moved").over(so_far), "all": F.bit_xor("moved").over(whole)})
    rest = F.col("before").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("after")).bitwiseXOR(F.col("all"))
    # After the last word nothing moves, so that the key of the empty word is the whole line's.
    return each.where(F.col("chars") - F.length("word") >= EDIT_CHARS).select("line_key", "first", rest.alias("rest"), F.when(is_word, F.col("place")).otherwise(-1).alias("place"))


def _edited_lines(texts: DataFrame) -> DataFrame:
    """Lines (line_key, earliest) with an earlier line one word away, and the place of the earliest such line."""
    keys = stored(_deletion_keys(texts), "deletion_keys")
    met = keys.groupBy("rest", "place").agg(F.min("first").alias("earliest"), F.count("*").alias("lines"))
    met = met.groupBy("rest").agg(F.collect_list(F.struct("earliest", "place")).alias("met"), F.sum("lines").alias("lines")).where("lines > 1").drop("lines")
    true_match = lambda other: (other.earliest < F.col("first")) & ((other.place == F.col("place")) | (other.place == -1) | (F.col("place") == -1))
    found = keys.join(stored(met, "met_lines"), "rest").select("line_key", F.array_min(F.filter("met", true_match)).earliest.alias("earliest"))
    pairs = found.where("earliest is not null").distinct().join(texts.select("line_key", "words"), "line_key")
    pairs = pairs.join(texts.select(F.col("first").alias("earliest"), F.col("words").alias("earlier_words")), "earliest")
    return pairs.where(_one_word_apart(F.col("words"), F.col("earlier_words"))).groupBy("line_key").agg(F.min("earliest").alias("earliest"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove from ``docs`` (doc_id, text), every match but the earliest: doc_key, line_no, n_chars
    and source_key, the document that holds the earliest match."""
    lines = docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), "text").select("doc_id", "doc_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = lines.where(F.col("line").rlike(r"\S")).select("doc_id", "line_no", "doc_key", F.length("line").alias("n_chars"), _words(F.col("line")).alias("words"))
    place = F.struct("doc_id", "line_no", "doc_key", "check")
    keyed = stored(words.select(F.xxhash64("words").alias("line_key"), F.xxhash64(F.lit("check"), "words").alias("check"), "doc_id", "line_no", "doc_key", "n_chars",
                                F.when(F.col("n_chars") >= EDIT_CHARS, _half_keys(F.col("words"))).alias("halves")), "lines")
    firsts = keyed.groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.max("halves").alias("halves"))
    firsts = stored(firsts, "distinct_lines")

    halves = firsts.where("halves is not null").select("line_key", F.explode(F.array_distinct("halves")).alias("half"))
    common = halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low <> high")
    near = halves.join(common.select("half"), "half").select("line_key").union(firsts.where(F.size("halves") == 0).select("line_key"))
    close = stored(near.distinct().join(firsts.select("line_key", "first"), "line_key"), "close_lines")
    sources = docs.withColumn("doc_key", row_key("doc_id", "text")).select("doc_key", "text").join(
        close.groupBy("first.doc_key").agg(F.collect_list(F.struct("first", "line_key")).alias("wanted")), "doc_key")
    texts = sources.dropDuplicates(["doc_key"]).select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("wanted")).select(
        "wanted.line_key", "wanted.first", _words(F.element_at("lines", F.col("wanted.first.line_no") + 1)).alias("words"))
    edited = _edited_lines(stored(texts, "close_texts"))

    repeated = stored(firsts.join(edited, "line_key", "left").where("copies > 1 or earliest is not null").select("line_key", "first", "earliest"), "repeated_lines")
    found = keyed.drop("halves").join(repeated, "line_key").where(F.col("check") == F.col("first.check"))
    found = found.where(F.col("earliest").isNotNull() | ~place.eqNullSafe(F.col("first")))
    return found.select("doc_key", "line_no", "n_chars", F.least("first", "earliest").doc_key.alias("source_key")).distinct()


def _without(text: Column, line_numbers: Column) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(line_numbers, i)), "\n")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    runs = F.arrays_zip(*[F.slice(words, F.lit(i + 1), F.greatest(F.size(words), F.lit(1))).alias(f"w{i}") for i in range(size)])
    return F.transform(F.slice(runs, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda run: F.xxhash64(run))


def copied_documents(docs: DataFrame, repeated: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents (doc_key, source_key) that are copies of one earlier document.

    Most of a copy's text is lines of its source, and as the two stand once all other ``repeated`` lines are
    cut, their ``size``-word shingles overlap by ``percent`` in a hundred. A source is no copy itself.
    """
    shares = repeated.where("doc_key <> source_key").groupBy("doc_key", "source_key").agg(F.sum("n_chars").alias("shared"))
    main = shares.groupBy("doc_key").agg(F.max_by("source_key", F.struct("shared", "source_key")).alias("source_key"), F.max("shared").alias("shared"))
    texts = docs.select(row_key("doc_id", "text").alias("doc_key"), "text").dropDuplicates(["doc_key"])
    likely = stored(texts.select("doc_key", F.length("text").alias("n")).join(main, "doc_key").where("2 * shared > n").select("doc_key", "source_key"), "likely_copies")

    wanted = likely.union(likely.select("source_key", F.lit(None).cast("long")).distinct())
    cut = wanted.join(repeated.withColumnRenamed("source_key", "from_key"), "doc_key", "left").groupBy("doc_key", "source_key").agg(
        F.collect_list(F.when(~F.col("from_key").eqNullSafe(F.col("source_key")), F.col("line_no"))).alias("cut"))
    words = cut.join(texts, "doc_key").select("doc_key", "source_key", F.array_remove(F.split(F.lower(_without(F.col("text"), F.col("cut"))), r"\s+"), "").alias("words"))
    sets = stored(words.select("doc_key", "source_key", F.array_distinct(_shingles(F.col("words"), size)).alias("own")), "copy_shingles")
    pairs = sets.where("source_key is not null").join(sets.where("source_key is null").select(F.col("doc_key").alias("source_key"), F.col("own").alias("other")), "source_key")
    both = F.size(F.array_intersect("own", "other"))
    copies = stored(pairs.where(100 * both >= percent * (F.size("own") + F.size("other") - both)).select("doc_key", "source_key"), "copied_documents")
    return copies.join(copies.select(F.col("doc_key").alias("source_key")), "source_key", "left_anti")


def remove_repeated_lines(docs: DataFrame, most_removed: float = 1.0, leave_copies: bool = False) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``; adds ``n_lines`` and ``n_removed``, unless it has columns of these names.

    A document that would lose more than the share ``most_removed`` of its characters is left whole. With
    ``leave_copies`` a copy of one earlier document keeps the lines it has from there, so that the two can
    still be recognised as near duplicates. ``n_chars``, where present, follows the text.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"))
    if leave_copies:
        repeated = stored(repeated, "found_lines")
        repeated = repeated.join(copied_documents(docs, repeated), ["doc_key", "source_key"], "left_anti")
    removed = repeated.groupBy(F.col("doc_key").alias("__doc_key")).agg(F.collect_list("line_no").alias("__removed"))
    joined = docs.join(stored(removed, "removed_lines"), row_key("doc_id", "text") == F.col("__doc_key"), "left")
    joined = joined.withColumn("__rest", F.when(F.col("__removed").isNotNull(), _without(F.col("text"), F.col("__removed"))))
    cut = F.col("__rest").isNotNull() & (F.length("__rest") >= F.length("text") * (1 - most_removed))
    columns = {"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)), "n_removed": F.when(cut, F.size("__removed")).otherwise(0)}
    out = joined.withColumns({"__cut": cut, **{name: count for name, count in columns.items() if name not in docs.columns}})
    out = out.withColumn("text", F.when(F.col("__cut"), F.col("__rest")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__cut"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.drop("__doc_key", "__removed", "__rest", "__cut")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier line already holds, one edited word allowed."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")

"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, and digits and signs
that stand in for letters to those letters. Patterns are whole words and word beginnings, the latter for
languages that inflect. Their weights are log ratios of how many toxic and other documents hold them. The
sum of a text's matches is normalised by its length and mapped to a score from 0 to 1. Matches inside an
exception phrase do not count.

The lexicon is learnt from a bounded sample of labelled rows; every text is scored whole. A null or empty
text, and every text if no pattern could be learnt, scores near 0. Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.suffix_tree import id_fold
from sightline.session import ship_package
from sightline.sources.tables import load

SAMPLE_ROWS = 20_000
EXCEPTIONS = ("trash can", "trash bin", "class clown", "circus clown", "pond scum")
# Look-alike letters of other scripts, then digits and signs used as letters. l, 1 and | all fold to i.
_LOOKS = dict(zip("авекмнорстухіјѕԁɡαβεηικνορτυχωℓ", "abekmhopctyxijsdgabenikvoptuxwi"))
_FOLD = str.maketrans(_LOOKS | dict(zip("013457@$|l", "oieast" + "asii")))
_WORD = re.compile(r"[^\W\d_]{4,}")


def fold(text: str | None) -> str:
    """Lower-case ``text`` with look-alike letters, digits and signs replaced by the letters they imitate."""
    return (text or "").lower().translate(_FOLD)


def patterns_of(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 6 letters; ^ and $ mark where a word begins and ends."""
    return [f"^{word}$", *[f"^{word[:n]}" for n in (4, 5, 6) if n < len(word)]]


def _pattern_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found[toxic].update({p for w in set(_WORD.findall(fold(text))) for p in patterns_of(w)})
    names = list(found[0].keys() | found[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array([c[x] for x in names], pa.int64()) for c in found]], ["pattern", "clean", "toxic"])


def learn_lexicon(labelled: DataFrame, min_share: float = 0.01, min_ratio: float = 10.0, min_evidence: float = 12.0) -> dict[str, float]:
    """Weights of patterns that at least ``min_share`` of the toxic texts hold, ``min_ratio`` times as often as others.

    ``min_evidence`` is the log-likelihood ratio against chance that a pattern needs; it grows with the number
    of texts that hold it, so that a small sample yields few patterns rather than accidental ones. ``labelled`` has text and toxic (0 or 1); equal texts count once.
    """
    rows = labelled.groupBy(F.xxhash64("text")).agg(F.any_value("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic").persist()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = rows.mapInArrow(_pattern_batches, "pattern string, clean long, toxic long").groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    share = n_toxic / max(n_toxic + n_clean, 1)
    held = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / held / (share or 1.0))
    if share < 1:
        evidence += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / held / (1 - share))).otherwise(0.0)
    kept = counts.where((F.col("toxic") >= min_share * n_toxic) & (F.col("toxic") > 0) & (ratio >= min_ratio) & (evidence >= min_evidence)).select("pattern", F.log(ratio).alias("weight")).collect()
    rows.unpersist()
    return {r.pattern: r.weight for r in kept}


def automaton(lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    """An automaton over the lexicon's patterns and the exception phrases."""
    found: dict[str, list] = {}
    for pattern, weight in lexicon.items():
        found.setdefault(pattern.strip("^$"), []).append((pattern[-1] == "$", weight))
    for phrase in exceptions:
        found.setdefault(fold(phrase), []).append((True, None))
    out = ahocorasick.Automaton()
    for text, entries in found.items():
        out.add_word(text, (len(text), entries))
    if len(out):
        out.make_automaton()
    return out


def matched_weight(found: ahocorasick.Automaton, text: str | None) -> float:
    """Total weight of the words that match, each by its heaviest pattern, over the logarithm of the length."""
    folded = fold(text)
    if not len(found) or not folded:
        return 0.0
    best: dict[int, float] = {}
    excepted = []
    for last, (length, entries) in found.iter(folded):
        start = last - length + 1
        if start and folded[start - 1].isalpha():
            continue
        ends = last + 1 == len(folded) or not folded[last + 1].isalpha()
        for whole, weight in entries:
            if whole and not ends:
                continue
            if weight is None:
                excepted.append((start, last))
            else:
                best[start] = max(best.get(start, 0.0), weight)
    for first, last in excepted:
        best = {at: w for at, w in best.items() if not first <= at <= last}
    return sum(best.values()) / math.log2(4 + folded.count(" "))


def _score_batches(lexicon: dict[str, float], exceptions: tuple[str, ...], middle: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(lexicon, exceptions)
        for batch in batches:
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, 6 * (matched_weight(found, t.as_py()) / middle - 1))))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def _best_middle(rows: list[tuple[float, int]]) -> float:
    """The cut between two weights that gets most labels right; half the lightest toxic weight if all are."""
    rows = sorted(rows)
    right = best = sum(label for _, label in rows)
    middle = rows[0][0] / 2 if rows else 1.0
    for i, (weight, label) in enumerate(rows):
        right += 1 - 2 * label
        following = rows[i + 1][0] if i + 1 < len(rows) else weight + 1
        if right > best and following > weight:
            best, middle = right, (weight + following) / 2
    return max(middle, 1e-3)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): (doc_id, score).

    ``learn`` says which rows of ``labels`` (doc_id, toxic) may be learnt from; at most ``sample_rows`` of
    them, in the order of a hash of their ids, are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = spark.createDataFrame(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).collect(), "doc_id long, toxic int")
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    lexicon = learn_lexicon(sample)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(lexicon, exceptions)
        for batch in batches:
            weights = [matched_weight(found, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column("toxic")], ["weight", "toxic"])

    weighed = sample.select("text", "toxic").mapInArrow(weigh, "weight double, toxic int")
    middle = _best_middle([(r.weight, r.toxic) for r in weighed.collect()])
    return docs.select("doc_id", "text").mapInArrow(_score_batches(lexicon, exceptions, middle), "doc_id long, score double")


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one id fold in five is held out of learning."""
    held_out = F.coalesce(id_fold(5) == 0, F.lit(False))
    scores = score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

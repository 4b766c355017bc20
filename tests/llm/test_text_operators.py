"""Text operators on small made-up rows: brute-force comparisons, round trips and odd rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import (
    language_id, licenses, line_dedup, multi_index, near_duplicates, phrase_index, piece_sampling,
    repeated_passages, toxicity,
)
from sightline.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, term string, word string"


def words(seed, n, stock=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(stock)}" for _ in range(n)]


def table(spark, texts):
    """Documents 0, 1, ... with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n ", "word", "one two three", "Ünïcode tèxt…"]


def test_connected_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_joining_links_keep_components_with_few_links():
    draw = np.random.default_rng(6)
    x, y = draw.integers(0, 60, (2, 500))
    kept = near_duplicates.joining_links(x, y)

    def groups(pairs):
        label = list(range(60))
        for _ in range(60):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(list(zip(x[kept], y[kept]))) == groups(list(zip(x, y)))
    assert len(kept) == 60 - len(set(groups(list(zip(x, y)))))


def test_toxicity_learns_words_and_beginnings_and_sees_through_disguise(spark):
    # Made-up insults stand for a real lexicon.
    bad = lambda i: f"grumblor zonk{'abcdefghij'[i % 10]}x"
    texts = [" ".join(words(i, 30)) + (f" {bad(i)}" if i % 3 == 0 else "") for i in range(150)]
    docs = table(spark, [*texts, "you GRUMBL0R!", "plain words only", "the grumblor dance", None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True), exceptions=("grumblor dance",)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(150))
    assert scores[150] >= 0.5 and max(scores[i] for i in (151, 152, 153, 154)) < 0.5


def test_phrase_index_finds_exact_and_near_phrases(spark):
    item = words(1, 12)
    docs = table(spark, ODD + [" ".join(words(2, 40) + item + words(3, 5)).upper(), " ".join(item[:9] + words(4, 30)), " ".join(reversed(item[:3]))])
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:3])), (9, None), (9, "")], "item_id long, text string")
    found = docs.withColumn("doc_key", F.xxhash64("doc_id", "text")).join(phrase_index.contamination(docs, items), "doc_key").collect()
    assert {r.doc_id: (r.n_hit, sorted(r["items"])) for r in found} == {6: (12, [7, 8]), 7: (3, [8])}
    assert sorted(r.doc_id for r in phrase_index.remove_contaminated(docs, items).collect()) == [0, 1, 2, 3, 4, 5, 8]
    phrases = phrase_index.item_phrases(items.where("item_id = 8"))
    near = phrase_index.proximity_matches(phrase_index.build_index(docs), phrases, span=5)
    assert near.select("doc_key").distinct().count() == 3


def test_phrase_index_stays_in_place_when_few_documents_hold_a_phrase(spark, capsys):
    docs = table(spark, ["left right " * 20_000, "nothing to find"])
    phrases = phrase_index.item_phrases(spark.createDataFrame([(1, "left right")], "item_id long, text string"))
    index = phrase_index.build_index(docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        matches = phrase_index.exact_matches(index, phrases)
        matches.explain()
        assert matches.count() == 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi_joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_brute_force_in_a_large_group(spark):
    draw, base, texts = random.Random(5), words(5, 100), list(ODD)
    for i in range(150):
        copy = list(base)
        for at in draw.sample(range(100), draw.randrange(9)):
            copy[at] = f"new{i}-{at}"
        texts.append(" ".join(copy))
    texts += ["one two three", " ".join(words(9, 200))]
    docs = table(spark, texts)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, size=2).collect()}
    assert [found[i] for i in range(len(texts))] == brute_groups(texts, 2, 80)
    assert near_duplicates.keep_first(docs.limit(0)).columns == docs.columns


def test_licenses_come_from_lines_or_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("LICENSE", mit), ("a/b/COPYING", f"x\n{apache}"), ("a/b/c/f.py", "code"), ("a/g.py", None), ("a/b/h.py", f"# {mit}\nmore"), (None, "text"), ("license-notes/x", "nothing")]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/b/c/f.py": ("Apache-2.0", "a/b"), "a/g.py": ("MIT", ""),
                     "a/b/h.py": ("MIT", None), None: (None, None), "license-notes/x": ("MIT", "")}


def test_nearest_vectors_reach_brute_force_recall(spark):
    draw = np.random.default_rng(0)
    points = draw.normal(size=(3000, 16)).astype(np.float32)
    points[10:40] = points[9]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5050, [0.0] * 16), (5100, [math.nan] * 16), (5150, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = multi_index.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 10")).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in sorted({r.query_id for r in found}):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.lexsort((np.arange(3000), -scores))[:5].tolist()))
    assert len(found) == 61 * 5 and hits >= 0.9 * len(found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 10] == [9, 11, 12, 13, 14]


def test_repeated_lines_keep_the_earliest_with_one_edited_word(spark):
    line, other = words(1, 10), words(2, 12)
    edited, shorter = line[:4] + ["changed"] + line[5:], line[:2] + line[3:]
    texts = ["\n".join([" ".join(line), "short", "own first line here"]), "\n".join([" ".join(edited), "short", " ".join(other)]), " ".join(shorter), " ".join(other) + "\nkept", *ODD]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: " ".join(other), 2: "", 3: "kept", **{i + 4: t for i, t in enumerate(ODD)}}
    whole = line_dedup.remove_repeated_lines(table(spark, texts), most_removed=0.5)
    assert {r.doc_id: r.text for r in whole.collect()}[2] == texts[2]


def test_repeated_lines_of_any_length_and_script(spark):
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(30))
    texts = ["All rights reserved.\nsee page 5", "own\nall rights  reserved.\nsee page 6", chinese, chinese, chinese[:9] + "x" + chinese[10:], "several longer words stand here", "several longer words stood here",
             "https://example.org/a-long-address", "https://example.org/another-address"]
    found = [r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], "own\nsee page 6", chinese, "", "", texts[5], "", *texts[7:]]


def test_repeated_lines_equal_brute_force_where_both_ends_vary(spark):
    core = " ".join(words(1, 8, 5000))
    draw, texts = random.Random(3), [f"x {core}", f"y {core}", f"{core} u", f"{core} v"]
    for _ in range(150):
        line = words(draw.randrange(4), 14, 5000)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(line))
            line[at : at + draw.randrange(2)] = draw.choice([[], ["new"], [f"n{draw.randrange(9)}"]])
        texts.append(" ".join(line))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
        return row[-1]

    split = [t.split() for t in texts]
    expected = ["" if any(distance(a, b) <= 1 for b in split[:i]) else " ".join(a) for i, a in enumerate(split)]
    found = [r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == expected and found[:4] == [texts[0], "", texts[2], ""]


def test_only_copies_of_one_document_keep_their_repeated_lines(spark):
    import corpus_pipeline

    line = lambda i: " ".join(words(i, 12, 5000))
    first, second = [line(i) for i in range(10)], [line(0), *[line(i) for i in range(20, 30)]]
    mixed = first[:5] + second[1:6] + [line(40)]
    texts = ["\n".join(x) for x in (first, second, mixed, second, [*first[:6], *[line(i) for i in range(50, 54)]])]
    found = [r.text for r in corpus_pipeline.drop_repeated_lines(spark, table(spark, texts), "").orderBy("doc_id").collect()]
    own = "\n".join(second[1:])
    assert found == [texts[0], own, line(40), own, "\n".join(line(i) for i in range(50, 54))]


def test_language_uses_text_markup_and_host(spark):
    # Two made-up languages with letters of their own.
    make = lambda letters, seed: " ".join("".join(random.Random(f"{letters}{seed}{i}").choices(letters, k=5)) for i in range(40))
    docs = spark.createDataFrame([(i, make("abcde" if i % 2 else "vwxyz", i), "aa" if i % 2 else "zz", "s") for i in range(40)], "doc_id long, text string, lang string, source string")
    rows = [(1, make("abcde", 99), "h", "org", None), (2, make("vwxyz", 98), "h", "org", "aa"), (3, None, "only-z", "org", "zz"), (4, "", None, None, None)]
    rows += [(10 + i, make("vwxyz", 200 + i), "only-z", "org", "zz") for i in range(10)] + [(30 + i, make("abcde", 300 + i), "only-a", "com", "aa") for i in range(10)]
    found = {r.row_key: r.lang for r in language_id.identify(spark.createDataFrame(rows, "row_key long, text string, host string, suffix string, declared string"), docs).collect()}
    assert (found[1], found[2], found[3]) == ("aa", "zz", "zz") and 4 in found
    assert language_id.keep_identified(docs, docs).count() == 40


def test_shared_passages_are_found_whole(spark):
    passage = words(1, 70, 5000)
    texts = [" ".join(words(i + 10, 80, 5000) + passage + words(i + 50, 30, 5000)) for i in range(6)] + [" ".join(words(99, 300, 5000)), " ".join(passage[:45]), *ODD]
    found = repeated_passages.shared_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.first_word, r.last_word) for r in found} == {i: (80, 149) for i in range(6)}


def test_every_copy_of_a_passage_names_the_earliest_other_document(spark):
    passage = words(1, 60, 5000)
    texts = [" ".join([*words(i + 10, 19, 5000), f"before{i}", *passage, f"after{i}", *words(i + 500, 60, 5000)]) for i in range(200)]
    # The end of the passage alone is frequent, so that other texts stand between its copies in any order by the words that follow.
    texts += [" ".join(words(i + 1000, 60, 5000) + passage[-12:] + words(i + 2000, 60, 5000)) for i in range(200)]
    found = repeated_passages.shared_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_word, r.last_word, r.other_id, r.repeats_earlier) for r in found} == {(i, 20, 79, int(i == 0), i > 0) for i in range(200)}


def test_sampled_pieces_are_lossless_reproducible_and_follow_the_lattice(spark):
    model = piece_sampling.read_model()
    docs = table(spark, [*ODD, "▁ literal  spaces \n\n tabs\t", "x" * 5000, "日本語 🙂"])
    first, again = (piece_sampling.sample_pieces(docs.repartition(n), model, seed=3).orderBy("doc_id").collect() for n in (1, 5))
    assert first == again and all(r.lossless for r in first) and first[0].pieces is None and first[1].pieces == []
    vocabulary = piece_sampling.Vocabulary(model)

    def ways(text):
        if not text:
            return [((), 0.0)]
        return [((i, *rest), vocabulary.log[i] + log) for i, p in enumerate(vocabulary.pieces) if p and vocabulary.log[i] < 0 and text.startswith(p) for rest, log in ways(text[len(p) :])]

    pieces, counts = piece_sampling.sample_texts([b" the"] * 20000, list(range(20000)), vocabulary, 0)
    drawn = Counter(tuple(x.tolist()) for x in np.split(pieces, np.cumsum(counts)[:-1]))
    total = sum(math.exp(log) for _, log in ways(b" the"))
    for way, log in ways(b" the"):
        assert drawn[way] / 20000 == pytest.approx(math.exp(log) / total, abs=0.02)


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    import corpus_pipeline

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns, name
    assert docs.where("text is not null").count() > 0


def test_shared_passages_equal_brute_force_in_pairs_and_crowds(spark):
    """Passages with two to nine copies, some cut short, in texts of a small stock of words."""
    draw, texts = random.Random(8), []
    for copies in range(2, 10):
        passage = words(copies, 90, 3000)
        for i in range(copies):
            start = draw.randrange(45)
            texts.append(" ".join(words(100 * copies + i, draw.randrange(60), 3000) + passage[start:] + words(999 * copies + i, draw.randrange(60), 3000)))
    texts += [texts[0], *ODD]
    runs = [[tuple(w[i : i + 50]) for i in range(len(w) - 49)] for w in ((t or "").split() for t in texts)]
    expected = set()
    for doc_id, own in enumerate(runs):
        at = [(i, min(others)) for i, run in enumerate(own) if (others := [j for j, other in enumerate(runs) if j != doc_id and run in other])]
        passages = []
        for i, other in at:
            if passages and i <= passages[-1][1] + 1:
                passages[-1][1:] = [i + 49, min(other, passages[-1][2])]
            else:
                passages.append([i, i + 49, other])
        expected |= {(doc_id, *p) for p in passages}
    found = repeated_passages.shared_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_word, r.last_word, r.other_id) for r in found} == expected and len(expected) > 30


def test_line_counts_leave_columns_of_the_same_name_alone(spark):
    docs = spark.createDataFrame([(1, "a b c\nown", 77), (2, "a b c", 78), (2, "a b c", 78)], "doc_id long, text string, n_lines long")
    found = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_removed) for r in found] == [("a b c\nown", 77, 0), ("", 78, 1), ("", 78, 1)]

"""Source divergence against plain Python over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sightline.llm import source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n int, value int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(term):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in term)


def brute_force(rows, min_documents, top_terms):
    """rows are (text, lang, source); returns {(lang, source, part, item): (value, rank)}."""
    uses, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", lang or "", s or "") for t, lang, s in rows):
        terms = [lowered(t) for t in TERM.findall(text)]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        held[lang].update(set(terms))
    out = {}
    for lang, sources in groups.items():
        kept = [t for t, docs in held[lang].items() if docs >= min_documents]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: share(uses[lang, s]) for s in sources}
        q = share(sum((uses[lang, s] for s in sources), Counter()))
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(gap(p[s][t], q[t]), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top_terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item): (value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return out


def test_equals_plain_counting(spark):
    draw = random.Random(3)
    stock = [w + e for w in ("to", "Be", "éta", "œuf", "語", "x") for e in map(chr, range(97, 117))]
    rows = []
    for _ in range(300):
        source = draw.choice(["hot", "hot", "hot", "b", "c", None])
        skew = len(source or "") + 1
        text = draw.choice([" ", "-", "3"]).join(stock[int(len(stock) * draw.random() ** skew)] for _ in range(draw.randrange(60)))
        rows.append((text, draw.choice(["en", "fr", None]), source))
    odd = [(None, "en", "silent"), ("", "xx", "alone"), ("rare", "yy", "a"), ("rare", "yy", None), ("tob " * 100_000, "en", "long")]
    rows += odd + rows[:5]
    docs = spark.createDataFrame([(i, *row, "", 0, 0) for i, row in enumerate(rows)], DOCS)
    found = source_divergence.source_divergence(docs, min_documents=4, top_terms=6).collect()
    expected = brute_force(rows, 4, 6)
    assert len(found) == len(expected)
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in found} == expected


def test_shares_stay_exact_for_large_counts():
    counts, total, terms = [0, 1, 10**12 + 7, 8 * 10**13], 9 * 10**13, 10**9
    exact = [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]
    assert source_divergence.shares(np.array(counts), np.array([total] * 4), terms).tolist() == exact


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0

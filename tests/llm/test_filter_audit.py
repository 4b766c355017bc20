"""The filter audit against a plain run of every order over small made-up documents."""

import random
from itertools import permutations

import pytest

from sightline.llm import filter_audit

DOCS = "doc_id long, text string, lang string, mask int, good int"
LABELS = "doc_id long, quality int, toxic int"
CHECKS = {
    "A": lambda t: len(t.split()) < 100,
    "B": lambda t: 100 * len(set(t.split())) < 80 * len(t.split()),
    "C": lambda t: 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
    "D": lambda t: any(c in "#$%&*|" for c in t),
}


def brute_force(rows, labels):
    """Run every order filter by filter; rows are (doc_id, text, lang)."""
    texts = [(i, t or "", lang or "") for i, t, lang in rows]
    first = {}
    for i, t, _ in texts:
        if i is not None:
            first[t] = min(i, first.get(t, i))
    fails = [{f for f, check in CHECKS.items() if check(t)} | ({"E"} if i is not None and i > first[t] else set()) for i, t, _ in texts]
    out = {}
    for part in {lang for *_, lang in texts}:
        mine = [k for k, row in enumerate(texts) if row[2] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                left = [k for k in left if f not in fails[k]]
                total[f] += len(gone)
                marks = [labels.get(texts[k][0], (0, 0)) for k in gone]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[k] for k in mine) - len(gone), sum(fails[k] == {f} for k in mine),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def made_up_rows():
    draw = random.Random(5)
    rows = []
    for i in range(150):
        stock = draw.choice([40, 5000])
        text = " ".join(f"{draw.choice(['w', 'W', 'é'])}{draw.randrange(stock)}" for _ in range(draw.choice([3, 99, 100, 160])))
        rows.append((i, text + draw.choice(["", "", " |", "\x85 "]), draw.choice(["en", "fr", None, ""])))
    rows += [(200 + i, rows[draw.randrange(150)][1], "de") for i in range(40)]
    odd = [(300, None, "en"), (301, "", None), (None, rows[3][1], "en"), (None, None, None), (302, "LOUD " * 200_000, "en")]
    return rows + odd + [rows[0], rows[0], rows[160]]


def test_every_order_equals_a_plain_run(spark):
    rows = made_up_rows()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 250, 3)}
    marks = [(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (1, None, None)]
    docs = spark.createDataFrame([(*row, 9, 9) for row in rows], DOCS)
    found = filter_audit.audit_filters(docs, spark.createDataFrame([*marks, marks[0]], LABELS)).collect()
    expected = brute_force(rows, labels)
    assert len(found) == len(expected) == 4 * 600
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected


@pytest.mark.parametrize("missing", ["documents", "labels"])
def test_empty_tables(spark, missing):
    docs = spark.createDataFrame([] if missing == "documents" else [(1, "a", "en", 0, 0)], DOCS)
    found = filter_audit.audit_filters(docs, spark.createDataFrame([], LABELS))
    assert found.count() == (0 if missing == "documents" else 600)

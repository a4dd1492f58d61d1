"""The audit equals filters applied one after the other."""

import random
import re
from collections import defaultdict
from itertools import permutations

from healthmart.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, words string"


def fails(name, doc_id, text, rows):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if name == "A":
        return len(words) < 200
    if name == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if name == "C":
        return 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    if name == "D":
        return bool(re.search("[#$%&*|]", text))
    return doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)


def test_audit_equals_filters_in_turn(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "a\x1cb   c", "É" * 40, "x" * 70_000, "A b # c"]
    for _ in range(50):
        words = rng.choices([f"w{i}" for i in range(rng.choice([60, 900]))], k=rng.choice([20, 210, 400]))
        texts.append(" ".join(w.upper() if rng.random() < rng.choice([0, 0.2]) else w for w in words) + rng.choice(["", "", " 5 %"]))
    texts += texts[:4] + texts[20:40]
    rows = [(i, t, rng.choice(["en", "de", None]), "x", "y") for i, t in enumerate(texts)] + [(None, texts[9], "en", "x", "y")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)]
    labelled = spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(table, labelled).collect()}

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, over_all = {}, defaultdict(int)
    failed = [{f for f in "ABCDE" if fails(f, i, t or "", rows)} for i, t, *_ in rows]
    for part in ("en", "de", ""):
        own = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                before, left = left, [(i, f) for i, f in left if name not in f]
                over_all[part, name] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in f for _, f in own) - len(before) + len(left),
                    sum(f == {name} for _, f in own), len(good & set(removed)), len(toxic & set(removed)))
    assert got == {k: (*v, over_all[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit_filters(table.where("false"), labelled).count() == 0


def test_words_have_one_number_in_all_shards(spark):
    texts = ["b a b", "c", "a c c", None]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(4)
    cells = defaultdict(dict)
    for shard in filter_audit.document_terms(table).collect():
        for row, a, b in zip(shard["rows"], shard["starts"][:-1], shard["starts"][1:], strict=True):
            cells[row.doc_id] = dict(zip(shard["words"][a:b], shard["counts"][a:b], strict=True))
    assert {i: sorted(c.values()) for i, c in cells.items()} == {0: [1, 2], 1: [1], 2: [1, 2], 3: []}
    assert len(set().union(*cells.values())) == 3
    assert set(cells[1]) == {w for w, n in cells[2].items() if n == 2}

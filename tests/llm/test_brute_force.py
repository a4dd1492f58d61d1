"""Corpus operators against plain versions of the same definitions, on invented
rows, and the whole pipeline on a small invented corpus."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from healthmart.llm import embedding_dedup, mixing, shingle_join
from healthmart.session import scratch_folder


def smallest_reachable(ids, links):
    """The smallest id that each id reaches by ``links``."""
    found, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_partners_in_other_lists_are_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    # Half of the vectors have one partner at a cosine of 0.935, just linked.
    x = np.vstack([x, 0.935 * x[::2] + np.sqrt(1 - 0.935**2) * away[::2]])
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(4)
    got = embedding_dedup.near_duplicates(table).toPandas().sort_values("vec_id")
    close = x @ x.T >= embedding_dedup.MIN_COSINE
    np.fill_diagonal(close, False)
    want = smallest_reachable(range(len(x)), np.argwhere(close).tolist())
    assert close.sum() >= 2000 and (got["n_links"].to_numpy() <= close.sum(1)).all()
    assert got["n_links"].sum() / close.sum() > 0.97
    assert np.mean([want[i] == c for i, c in zip(got["vec_id"], got["component_id"], strict=True)]) > 0.98


def test_lists_grow_with_the_table():
    assert [embedding_dedup.list_count(n) for n in (0, 10_000, 1_000_000, 10**9)] == [64, 64, 500, 15811]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 30, 120]))]
        texts.append(words)
        for _ in range(4):
            changed = list(rng.choice(texts[-3:]))
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = "new"
            texts.append(changed)
    sets = [{tuple(t[i:i + 4]) for i in range(max(1, len(t) - 3))} for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    assert len(set(want.values())) < len(texts) - 20
    table = spark.createDataFrame([(i, " ".join(t).upper() if i % 2 else "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(table.repartition(3)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in want}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 900, "b": 20, "c": 300, "d": 5, None: 60}
    rows = [(s, " ".join(["w"] * rng.randrange(12))) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)).toPandas()
    assert got.sort_values("doc_id")["size"].tolist() == [len(t.split()) for *_, t in rows]
    words = Counter()
    for _, source, text in rows:
        words[source] += len(text.split())
    # Share out by weight, fix the sources that overflow, and share out again.
    weight, target = dict(zip(sizes, (1, 2, 3, 1, 2), strict=True)), {}
    while True:
        free = [s for s in sizes if s not in target]
        unit = (sum(words.values()) - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > 3 * words[s]]
        target |= {s: 3 * words[s] for s in over} if over else {s: unit * weight[s] for s in free}
        if not over:
            break
    assert (got["taken"] <= 3 * got["size"]).all()
    for source, total in target.items():
        own = got[got["source"].isna() if source is None else got["source"] == source]
        assert own["target"].tolist() == pytest.approx([total] * len(own)) and abs(own["taken"].sum() - total) <= 12


def test_pipeline_from_documents_to_sequences(spark):
    from tokenizers import Tokenizer

    # An invented corpus: good texts, near copies of one of them, and junk.
    rng = random.Random(1)
    good = [" ".join(rng.choices(["river", "stone", "garden", "winter", "letter", "music", "silver", "morning"], k=150)) for _ in range(60)]
    copies = [good[0] + f" end{i}" for i in range(5)]
    junk = [" ".join(rng.choices(["$$$", "click", "free!!!", "xxx", "www", "buy"], k=150)) for _ in range(60)]
    texts = [*(t + " write to someone@example.org" for t in good), *(t + " write to someone@example.org" for t in copies), *junk, "", None]
    # One source, so that the mix asks for every document.
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    folder = scratch_folder(spark, "pipeline")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 125, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed["doc_id"])
    assert len(kept & set(range(60))) > 50 and len(kept & {0, *range(60, 65)}) == 1 and not kept & set(range(65, 127))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = packed[(packed["start"] == 0) & (packed["length"] == packed["doc_tokens"])]
    read = [tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in whole["ids"]]
    assert read and all("email" in t and "someone" not in t for t in read)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048

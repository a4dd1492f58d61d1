"""Corpus operators on small made-up rows, odd ones included, and against
brute-force versions of the same definition."""

import datetime as dt
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from healthmart.llm import (
    embedding_dedup,
    licenses,
    mixing,
    packing,
    quality,
    shingle_join,
    storage,
    topk,
    toxicity,
    warc,
)
from healthmart.session import scratch_folder

DOCS = "doc_id long, text string, lang string, source string, size string, score string, n long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, blank, repeated, very long, with clashing columns."""
    words = random.Random(3).choices([f"w{i}" for i in range(900)], k=30_000)
    texts = [None, "", " \n ", "one", "one two three", " ".join(words), " ".join(words[:200]), " ".join(words[:200]),
             " ".join([*words[:198], "x"]), "All rights reserved. cc by", "ALL RIGHTS\nreserved"]
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", "a", "b", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None), rows[6]], DOCS).repartition(3)


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs.where("doc_id <> 6"), TOKENIZER).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id <> 6").collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(own["ids"]) == ids
        assert all(zlib.crc32(i) == c for i, c in zip(own["ids"], own["ids_crc32"], strict=True))
    used = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert used.sum().max() <= packing.WINDOW


def test_sequences_follow_the_training_order(spark):
    folder = scratch_folder(spark, "mix")
    docs = spark.range(400).selectExpr("id AS doc_id", "id / 400 AS position", "repeat(concat('w', id, ' '), 300) AS text")
    # The later part is the larger file, which is read first.
    docs.where("doc_id < 100").coalesce(1).write.parquet(folder)
    docs.where("doc_id >= 100").coalesce(1).write.mode("append").parquet(folder)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(folder), "").toPandas()
    finally:
        spark.conf.set(merged, before)
    groups = packed.groupby(packed["sequence_id"] // 2**32)["doc_id"].agg(["min", "max"]).sort_index()
    assert len(groups) > 1 and (groups["min"].to_numpy()[1:] > groups["max"].to_numpy()[:-1]).all()


def test_best_fit_takes_the_tightest_window():
    bins, offsets = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 10]), 10)
    assert bins.tolist() == [1, 2, 1, 2, 0] and offsets.tolist() == [0, 0, 6, 5, 0]


def test_shared_words_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 27.0, "b": 3.0, None: 81.0})


def test_archives_read_back_and_refer(spark):
    shared = "é" * 600
    pages = [(1, "u", shared), (2, None, shared), (3, "u", "x"), (4, "u", "x"), (5, "u", None)]
    folder = scratch_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 2) if page_id == 1 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert warc.record_index(spark, folder).count() == len(pages)
    assert [r.page_id for r in warc.read_archives(spark, folder, [3]).collect()] == [3]


def test_archives_are_plain_compressed_records(spark):
    import zstandard

    folder = scratch_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([(7, "http://a.b/", "<p>")], "page_id long, url string, html string"), folder,
                        dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc))
    content = spark.read.format("binaryFile").load(folder).first().content
    with zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True) as unpacked:
        lines = unpacked.read().decode().split("\r\n")
    assert lines[0] == "WARC/1.1" and "WARC-Date: 2026-02-03T00:00:00Z" in lines and "<p>" in lines


def vectors(spark):
    """Random vectors with near and exact copies, and odd ones."""
    x = np.random.default_rng(1).normal(size=(120, 8))
    x[60:80] = x[0] + 0.02 * x[60:80]
    x[80] = x[1]
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(200, None, 1), (201, [None] * 8, 1), (202, [float("nan")] * 8, 1), (203, [0.0] * 8, 1), (204, [], 1), (205, rows[1][1], None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), rows


def test_top_k_equals_brute_force(spark):
    table, rows = vectors(spark)
    found = topk.top_k(table, "vec_id % 20 = 0", k=5).toPandas()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in [*rows, (203, [0.0] * 8, 1), (205, rows[1][1], 1)]}
    for q, own in found[found["query_id"] < 200].groupby("query_id"):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert own.sort_values("rank")[["score", "vec_id"]].values.tolist() == [[-s, i] for s, i in best]


def test_embedding_links_equal_brute_force(spark):
    table, rows = vectors(spark)
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(table).collect()}
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    label = np.array([y for *_, y in rows])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    assert [got[i] for i in range(len(rows))] == links.tolist()
    assert all(got[i] == 0 for i in range(200, 206))


def test_similar_documents(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got[6][1] == got[7][1] == got[8][1] == 6 and got[0] == (0, 0) and got[3] == (1, 3)
    assert shingle_join.one_of_each_group(docs.where("doc_id <> 7")).where("doc_id = 8").count() == 0


def test_similar_documents_are_read_in_small_batches(spark, docs, monkeypatch):
    def noting(df):
        rows.append(int(spark.conf.get(storage.BATCH_ROWS)))
        return storage.stored(df)

    rows, before = [], spark.conf.get(storage.BATCH_ROWS)
    monkeypatch.setattr(shingle_join, "stored", noting)
    shingle_join.similar_documents(docs)
    assert rows and max(rows) <= 1000
    assert spark.conf.get(storage.BATCH_ROWS) == before


def test_repeated_rows_of_one_id_are_judged_by_their_texts(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (1, a), (1, a + " more"), (1, b), (2, a), (2, c), (2, c), (2, None), (3, b), (4, None), (4, None), (None, a), (None, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.doc_id or 0, (r.text or "-")[0]) for r in shingle_join.one_of_each_group(table).collect()))
    assert got == [(0, "a"), (0, "a"), (1, "a"), (1, "b"), (2, "-"), (2, "c"), (4, "-"), (4, "-")]


def test_corpus_keeps_no_copy_with_a_fifth_added(spark):
    words = [f"w{i}" for i in range(122)]
    table = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[60:]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table, "").orderBy("doc_id").collect()] == [1, 3]
    assert [r.component_id for r in shingle_join.similar_documents(table).orderBy("doc_id").collect()] == [1, 2, 3]


def test_licence_phrases_and_notices(spark):
    texts = ["Released under the MIT License.", "ALL rights-reserved, cc by; cc by", "mit license released", None]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit", "cc-by,reserved", "", ""]
    assert got[1][1:5] == (7, 3, 0, 5)


def test_licence_notices_wrapped_over_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    texts = [mit, bsd, *("\n".join(["some other line"] * n + [mit, "more", bsd]) for n in range(5, 30, 4)), mit.splitlines()[0]]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit", "bsd", *["bsd,mit"] * 7, ""]


def test_licences_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {cc.format(""): "cc-by", cc.format("-ShareAlike"): "cc-by-sa", cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
             "Students at MIT released the results under embargo; the license plate was blue": "",
             "subject to the terms of the Eclipse Public License, v. 2.0. This Source Code Form is": "",
             "some words before. " * 30 + "Licensed under the MIT License": "mit"}
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(texts.values())


def test_blank_texts_are_never_kept(spark):
    table = spark.createDataFrame([(1, "\t\n \r"), (2, "\u00a0 "), (3, "a good text")], "doc_id long, text string")
    kept = quality.resample(table, table.where("doc_id = 3").select("text"), keep=3).where("kept").collect()
    assert [r.doc_id for r in kept] == [3]


def test_mixing_accepts_any_further_column(spark, docs):
    more = docs.selectExpr("*", "1 AS weight", "2 AS level", "3 AS cap", "4 AS share", "5 AS position")
    assert mixing.mix_sources(more).select("weight", "level", "cap", "share").distinct().collect() == [(1, 2, 3, 4)]
    assert mixing.mixed_corpus(more).columns == more.columns


def test_text_without_blanks_is_scored_whole(spark):
    # Made-up texts for the test, insulting only after their 200th character.
    plain = [f"{a}{b}word" for a in "bcdfg" for b in "aeiou"]
    rows = [(i, " ".join([*random.Random(i).choices(plain, k=60), *["zorg"] * 3 * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    joined = [(i, text.replace(" ", ","), toxic) for i, text, toxic in rows[:20]]
    scored = toxicity.score_toxicity(spark.createDataFrame(joined, table.schema), table).toPandas()
    assert scored["predicted"].tolist() == scored["toxic"].tolist()
    assert "笨蛋" in toxicity.Terms().of("天地玄黄" * 100 + "笨蛋" + "宇宙洪荒" * 100)


def test_toxicity_learns_unknown_insults(spark):
    random.seed(5)
    plain = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(random.choices(plain, k=60) + (["zorg" + random.choice("abc")] * 3 if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.where("doc_id >= 300").union(spark.createDataFrame([(999, None, 0)], table.schema)),
                                     table.where("doc_id < 300")).toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.97


def test_voters_overrule_wrong_labels():
    rng = np.random.default_rng(2)
    truth = (rng.random(3000) < 0.2).astype("f8")
    votes = (rng.random((3000, 6)) < np.where(truth[:, None] > 0, 0.7, 0.01)).astype("f8")
    # The last two voters are copies of the first, and one voter knows nothing.
    votes = np.hstack([votes, votes[:, :1], votes[:, :1], (rng.random((3000, 1)) < 0.1)])
    wrong = (truth > 0) & (rng.random(3000) < 0.05)
    model = toxicity.fit_label_model(votes, np.where(wrong, 0.0, truth))
    right = (model.posterior >= 0.5) == (truth > 0)
    assert wrong.sum() > 10 and right[wrong].mean() > 0.8 and right[~wrong].mean() > 0.995
    assert model.accuracy[-1] < 0.5 < 0.8 < model.accuracy[0] and model.correlation[0, 6] > 0.9

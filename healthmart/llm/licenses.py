"""Licence notices in documents.

Fixed phrases are located word by word.  Longer notices are found as an exact
set-similarity join of runs of words with notice templates: a run matches when
it contains at least ``MIN_CONTAINED`` of a template's words.  Words are put in
order of their frequency in the corpus, rarest first, so only blocks of text
that share one of a template's few rarest words, at a position that still leaves
room for enough others, are compared with it.  Everything is Spark expressions within a
row: nothing is shuffled but word counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What separates the same words in text of any case.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
MIN_CONTAINED = 0.9

# Phrases whose every place counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Customary wording of licence notices, with their labels.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
# The Creative Commons licences differ by a word or two.
TEMPLATES += [
    ("-".join(["cc-by", *(code for code, _ in terms)]),
     " ".join(["licensed under a creative commons attribution", *(word for _, word in terms), version, "license"]))
    for terms in ([], [("sa", "sharealike")], [("nc", "noncommercial")], [("nd", "noderivatives")],
                  [("nc", "noncommercial"), ("sa", "sharealike")], [("nc", "noncommercial"), ("nd", "noderivatives")])
    for version in ("4 0 international", "3 0 unported")]
# Words that decide which licence is meant: a notice must have those of its template ...
NAMES = ["mit", "apache", "gnu", "mozilla", "attribution"]
# ... and exactly these of them.
TERMS = ["sharealike", "noncommercial", "noderivatives", "lesser", "affero"]


def word_order(texts: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that have them, rarest first.  Words
    are few and fixed, so one count for each comes to the driver."""
    found = texts.select(F.explode(F.array_intersect(F.lit(words), F.split(F.lower("text"), BETWEEN + "+"))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Word positions at which the words of ``phrase`` stand one after another."""
    parts = phrase.split()
    first = F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
    follows = [lambda i, k=k, p=p: F.get(words, i + k) == p for k, p in enumerate(parts) if k]
    return F.filter(first, lambda i: F.coalesce(all_of([f(i) for f in follows]), F.lit(False)))


def all_of(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def blocks_of(text: Column, size: int) -> Column:
    """Overlapping windows of ``3 * size`` words over the whole text, since
    notices are wrapped over lines: every run of ``2 * size`` words lies in one."""
    whole = F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return F.flatten(F.transform(whole, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 2 * size + 1, F.lit(1)), F.lit(size)), lambda i: F.slice(w, i, 3 * size))))


def containment(blocks: Column, size: int, templates: list[tuple[str, str]], order: list[str], least: float) -> Column:
    """``(label, contained)`` of each template that some run of words within a
    block holds enough of.  A run is a quarter longer than the template, so that
    words scattered over a text are no notice."""
    rank = {w: i for i, w in enumerate(order)}
    sets = [(label, sorted(set(text.split()), key=rank.get)) for label, text in templates]
    postings: dict[str, list[Column]] = {}
    for n, (_, words) in enumerate(sets):
        need = math.ceil(least * len(words))
        for at, word in enumerate(words[:len(words) - need + 1]):
            postings.setdefault(word, []).append(F.struct(F.lit(n).alias("n"), F.lit(len(words) - at).alias("left"), F.lit(need).alias("need")))
    index = F.create_map(*[x for word, found in postings.items() for x in (F.lit(word), F.array(*found))])
    table = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(words).alias("words"), F.lit(min(2 * size, len(text.split()) * 5 // 4 + 1)).alias("span"),
                 F.lit([w for w in NAMES + TERMS if w in words]).cast("array<string>").alias("needed"),
                 F.lit([w for w in TERMS if w not in words]).cast("array<string>").alias("others"))
        for (label, words), (_, text) in zip(sets, templates, strict=True)])

    def held(block: Column, template: Column) -> Column:
        """The most of the template's words that one run of the block has."""
        def words_in(run: Column) -> Column:
            decided = (F.size(F.array_except(template.needed, run)) == 0) & ~F.arrays_overlap(template.others, run)
            return F.when(decided, F.size(F.array_intersect(template.words, run))).otherwise(0)

        runs = F.sequence(F.lit(1), F.greatest(F.size(block) - template.span + 1, F.lit(1)))
        return F.array_max(F.transform(runs, lambda i: words_in(F.slice(block, i, template.span))))

    def matches(b: Column) -> Column:
        near = F.flatten(F.filter(F.transform(b.known, lambda word, at: F.filter(
            F.try_element_at(index, word), lambda p: F.least(p.left, F.size(b.known) - at) >= p.need)), lambda x: x.isNotNull()))
        shares = F.transform(F.array_distinct(near), lambda p: F.struct(
            F.get(table, p.n).label.alias("label"),
            (held(b.words, F.get(table, p.n)) / F.size(F.get(table, p.n).words)).alias("contained")))
        return F.filter(shares, lambda s: s.contained >= least)

    known = F.transform(blocks, lambda w: F.struct(w.alias("words"), F.array_intersect(F.lit(order), w).alias("known")))
    return F.flatten(F.transform(known, matches))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with its licence notices.

    ``n_words``; ``n_base``, places of the fixed phrases, with ``first_word``
    and ``last_word``, the smallest and largest position of their first words;
    ``base_labels`` and, with those of the templates, ``labels``, sorted and
    joined by commas; ``score``, 1 where a phrase stands, else the largest
    share of a matching template.  A null text is an empty one: 0 words, no
    labels, score 0.  Repeated rows and null ids are rows like any other.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = word_order(texts, sorted({w for _, t in templates for w in t.split()}))
    rank = {w: i for i, w in enumerate(order)}
    rare = set()
    for _, text in templates:
        words = sorted(set(text.split()), key=rank.get)
        rare |= set(words[:len(words) - math.ceil(min_contained * len(words)) + 1])
    longest = max(len(t.split()) for _, t in templates)
    lowered = F.translate("text", UPPER, LOWER)
    phrase = "(?i)" + "|".join((BETWEEN + "+").join(p.split()) for p in phrases)
    none = F.lit([]).cast("array<int>")
    places = F.array(*[F.struct(F.lit(label).alias("label"), phrase_starts(F.col("words"), p).alias("starts")) for p, label in phrases.items()])
    found = (texts.withColumn("parts", F.split(F.lower("text"), BETWEEN + "+"))
             .withColumn("words", F.when(F.col("text").rlike(phrase), F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))))
             .withColumn("places", F.when(F.col("words").isNotNull(), F.filter(places, lambda p: F.size(p.starts) > 0)))
             .withColumn("starts", F.coalesce(F.flatten(F.transform("places", lambda p: p.starts)), none))
             .withColumn("base", F.coalesce(F.transform("places", lambda p: p.label), F.lit([]).cast("array<string>")))
             .withColumn("notices", F.when(F.arrays_overlap("parts", F.lit(sorted(rare))),
                                           containment(blocks_of(lowered, longest), longest, templates, order, min_contained))))
    # Text that starts or ends with a separator has an empty part there.
    empty = (F.get("parts", F.lit(0)) == "").cast("int") + ((F.size("parts") > 1) & (F.element_at("parts", -1) == "")).cast("int")
    listed = F.transform("notices", lambda n: n.label)
    return found.select(
        "doc_id", (F.size("parts") - empty).cast("long").alias("n_words"), F.size("starts").cast("long").alias("n_base"), F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce(listed, F.lit([]).cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n.contained)), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))

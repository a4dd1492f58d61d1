"""Shards keep equal texts together and come out near equal."""

import random
import zlib
from collections import defaultdict

from healthmart.llm import sharding


def test_largest_groups_take_the_tightest_shard():
    sizes = [(6, 1), (5, 1), (4, 1), (3, 2), (1, 1)]
    runs = sharding.best_fit_decreasing(sizes, 10)
    assert runs == [(6, 1, 1, 0), (5, 2, 2, 1), (4, 3, 3, 0), (3, 4, 4, 1), (3, 5, 5, 2), (1, 6, 6, 1)]
    # One by one, with the tightest shard found by looking at all of them.
    rng = random.Random(2)
    sizes = sorted({rng.randrange(1, 900): rng.randrange(1, 9) for _ in range(200)}.items(), reverse=True)
    rooms, expected = [], []
    for size, groups in sizes:
        for _ in range(groups):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if not fits:
                rooms.append(1000)
                fits = [(1000, len(rooms) - 1)]
            rooms[min(fits)[1]] -= size
            expected.append((size, min(fits)[1]))
    runs = sharding.best_fit_decreasing(sizes, 1000)
    assert [(size, shard) for size, first, last, shard in runs for _ in range(first, last + 1)] == expected


def test_documents_fill_shards_evenly(spark):
    rng = random.Random(4)
    texts = [" ".join(["é" * rng.randrange(1, 9)] * rng.randrange(1, 60)) + str(i) for i in range(600)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *texts[:100], *texts[:5] * 8, None, "", None])]
    rows += [(None, "no id", "x"), (3, texts[3], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)
    found = sharding.shard_documents(table, 7).toPandas()
    assert len(found) == len(rows)
    text_of = {i: t or "" for i, t, _ in rows}
    homes, used, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in found.itertuples():
        text = "no id" if r.doc_id != r.doc_id else text_of[int(r.doc_id)]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        homes[text].add(r.shard)
        used[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert set(used) == set(range(7)) and max(used.values()) < 1.01 * min(used.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(table.where("false")).count() == 0


def test_a_group_larger_than_a_shard_stays_whole(spark):
    rows = [(i, "the same text") for i in range(500)] + [(500 + i, f"text {i:08}") for i in range(500)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    copies = found[found["doc_id"] < 500]
    assert copies["shard"].nunique() == 1
    others = found[found["doc_id"] >= 500].groupby("shard")["size"].sum()
    assert len(others) == 4 and others.max() - others.min() <= 28


def test_shards_of_fixed_capacity(spark):
    rows = [(i, "x" * (9 + i % 20)) for i in range(200)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=400).toPandas()
    used = found.groupby("shard")["size"].sum()
    assert used.sum() == sum(len(t) + 1 for _, t in rows)
    assert len(used) <= -(-used.sum() // 400) + 1

"""Packing, sharding and vector search against their laws and brute force."""

import os
import zlib

import corpus
import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ledgerlens.llm import packing, sharding, vector_search


def test_packed_pieces_restore_the_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*corpus.texts(), "<|endoftext|>", "one <|endoftext|> two<|endoftext|>\n <|endoftext|>three  <|endoftext|> <|endoftext"]
    pieces = packing.tokenize(corpus.documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.pack(pieces).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
    assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length * 4 == len(r.ids) for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and sum(filled.values()) > 1024 * (len(filled) - 1)
    assert packing.pack(pieces.where("false")).count() == 0


def test_first_fit_decreasing_matches_a_plain_scan():
    sizes = np.random.default_rng(3).integers(1, 100, 400)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    free = []
    for item in np.argsort(-sizes, kind="stable"):
        place = next((b for b, room in enumerate(free) if room >= sizes[item]), len(free))
        free += [100] * (place == len(free))
        assert (bins[item], offsets[item]) == (place, 100 - free[place])
        free[place] -= sizes[item]


def test_shards_follow_the_tree(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_BUCKET_ROWS", 500)
    docs = spark.range(9000).selectExpr("if(id < 20, null, id) doc_id", "'x' _row", "id b", "'y' _bucket", "id slot")
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in sharding.even_tree(16)]
    trees = {"shard": sharding.even_tree(16), "grown": sharding.even_tree(17), "heavy": heavier}
    placed = sharding.number_slots(sharding.place(docs, trees))
    assert placed.columns == ["doc_id", "_row", "b", "_bucket", "shard", "grown", "heavy", "slot"]
    rows = placed.collect()
    assert sorted(r.b for r in rows) == list(range(9000)) and {(r["_row"], r["_bucket"]) for r in rows} == {("x", "y")}
    assert {r.grown for r in rows if r.grown != r.shard} == {16}
    # Shard 5 is in rack 1 (4 to 7) of region 0 (0 to 7): what was outside enters the region, the rest only nears the shard.
    moved = [(r.shard, r.heavy) for r in rows if r.heavy != r.shard]
    assert moved and all(new == 5 if old > 3 and old < 8 else 3 < new < 8 if old < 4 else new < 8 for old, new in moved)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(450 < len(s) < 680 for s in slots.values()) and sum(r.heavy == 5 for r in rows) > 1300
    assert sharding.number_slots(sharding.place(docs.where("false"), trees)).count() == 0


def test_working_columns_never_clash(spark):
    pieces = spark.createDataFrame([(5, "a", 1), (1024, "b", 2), (7, "c", 3)], "length int, _row string, _item int")
    packed = packing.pack(pieces)
    assert packed.columns == ["length", "_row", "_item", "sequence_id", "offset"]
    assert sorted(tuple(r)[:3] for r in packed.collect()) == [(5, "a", 1), (7, "c", 3), (1024, "b", 2)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "RANGE_ROWS", 200)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    pick = np.random.default_rng(9)
    table = pick.normal(0, 1, (700, 6)).round(1)
    table[100:400] = table[100]  # ties
    odd = [(700, None), (701, []), (702, [1.0, None]), (703, [float("nan")]), (704, [float("inf")]), (705, [2.0]), (None, [1.0])]
    data = [(i, row.tolist()) for i, row in enumerate(table)] + odd
    vectors = vector_search.quantized(spark.createDataFrame(data, "vec_id long, embedding array<float>"), 64)
    whole = {i: np.floor(64 * np.float32(row).astype(float)).astype(int) for i, row in enumerate(table)}
    whole |= {701: np.zeros(6, int), 705: np.array([128, 0, 0, 0, 0, 0])}
    asked = [i for i in whole if i % 20 == 0 or i == 705]
    queries = vectors.where("vec_id % 20 = 0 or vec_id = 705")
    found = vector_search.top_k(vectors, queries.unionByName(queries.where("vec_id < 100")), 20)
    expected = set()
    for query in asked:
        best = sorted((-int(whole[query] @ row), i) for i, row in whole.items() if i != query)[:20]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert vector_search.top_k(vectors.where("false"), vectors).count() == 0


def test_ranges_below_the_bar_are_skipped(monkeypatch):
    docs = pd.DataFrame({"vec_id": range(100), "weights": [np.array([i, 1]) for i in range(100)]})
    queries = pd.DataFrame({"query_id": [200, 201], "weights": [np.array([1, 0])] * 2, "bar": [97, 100]})
    found = vector_search.top_in_range(docs, queries, 5)
    assert found[found["score"] >= 97].values.tolist() == [[200, 99, 99], [200, 98, 98], [200, 97, 97]]
    assert set(found["query_id"]) == {200}

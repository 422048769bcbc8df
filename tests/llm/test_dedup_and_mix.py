"""Deduplication, mixing and sharding against brute force, on small tables with odd rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from qualis.llm import exact_dedup, jobs, mixing, sharding, simhash
from qualis.session import write_once
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_result, spark_result

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int"
# Made-up documents for the test: nulls, blanks, copies, an edited copy, a repeated row and a long text.
LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(30_000))
ROWS = [(1, "a b c", "en", "s1", "x", 1), (2, "a b c", "en", "s1", None, 2), (3, None, None, None, None, None),
        (4, "", "de", "s2", "x", 3), (5, " \n\t", "de", None, "y", 4), (6, LONG, "en", "s2", "y", 5),
        (7, LONG + " tail", "en", "s3", "y", 6), (8, "Ünï ćödé tëxt ok", "fr", "s3", "z", 7), (8, "Ünï ćödé tëxt ok", "fr", "s3", "z", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_copies_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        assert_same_rows(spark_result(jobs.exact_copies(spark, data_dir(scale))),
                         duckdb_result(jobs.EXACT_COPIES_SQL.read_text(), data_dir(scale)))


def test_exact_copies_of_frequent_and_rare_texts(spark):
    texts = ["hot"] * 600 + [f"t{i % 150}" for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_exact_copies(df, heavy_share=0.1).collect()}
    last, sizes = {t: i for i, t in enumerate(texts)}, Counter(texts)
    assert got == {i: (last[t], sizes[t]) for i, t in enumerate(texts)}


def _components(values, max_bits):
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return [find(x) for x in range(len(values))]


@pytest.mark.parametrize("max_bits", [0, 3, 4, 6])
def test_fingerprint_links_match_brute_force(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = [int(c) for c in centres]
    for _ in range(400):  # random walks away from the centres give chains and dense groups
        values.append(values[rng.integers(len(values))] ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 6)))))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(prints, max_bits).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert all((values[place[r.a]] ^ values[place[r.b]]).bit_count() <= max_bits for r in links)
    roots = {r.node: r.root for r in simhash.connected_components(simhash.near_links(prints, max_bits)).collect()}
    got = {}
    for v in signed:
        got.setdefault(roots.get(v, v), set()).add(place[v])
    want = {}
    for i, root in enumerate(_components(values, max_bits)):
        want.setdefault(root, set()).add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def _links_of_one_list(values, max_bits):
    """Links among fingerprints that share their upper bytes, as found in the list of those bytes."""
    shared = range(max_bits, 8)
    masks = np.array([sum(0xFF << 8 * p for p in shared)], np.uint64)
    first_list = np.array([0 if all(s >> p & 1 for p in shared) else -1 for s in range(256)])
    rows = pd.DataFrame({"positions": 0, "fingerprint": values.view(np.int64)})
    found = pd.concat(simhash._links_in_lists(iter([rows]), masks, first_list, max_bits))
    return [(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in found.itertuples(index=False)]


@pytest.mark.parametrize("max_bits", [2, 4])
def test_a_long_list_of_fingerprints_keeps_its_links(monkeypatch, max_bits):
    rng = np.random.default_rng(5)
    free = np.uint64((1 << 8 * max_bits) - 1)  # all share the other bytes
    values = np.unique(rng.integers(0, 1 << 63, 1500, dtype=np.uint64) & free)
    values = np.unique(np.concatenate([values, values[:300] ^ np.uint64(0b101)]))
    monkeypatch.setattr(simhash, "LONG_LIST", 100)
    links = _links_of_one_list(values, max_bits)
    parent = {int(v): int(v) for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= max_bits
        parent[find(a)] = find(b)
    want = _components([int(v) for v in values], max_bits)
    roots = [find(int(v)) for v in values]
    assert len(set(want)) == len(set(roots)) == len(set(zip(want, roots)))


def test_near_duplicates_of_odd_rows(spark, docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got[2][1] == 1 and got[7][1] == 6 and got[8][1] == 8
    assert got[3] == got[4] == got[5] == ("0" * 16, 3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 8, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets_with_whole_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    plan = mixing.plan_mix(docs).toPandas()
    assert (plan["taken"] == plan["copies"] * plan["size"]).all() and (plan["taken"] <= 2 * plan["size"]).all()
    per_source = plan.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(per_source["taken"] - per_source["target"]) <= 0.02 * per_source["size"]).all()
    # The shares by repeated resharing of what capped sources leave.
    size, weight = per_source["size"].astype(float), np.resize([3.0, 1.0, 2.0], len(per_source))
    target, free = np.zeros(len(size)), np.ones(len(size), bool)
    while (left := 1.5 * size.sum() - target.sum()) > 1e-6 and free.any():
        target[free] += left * weight[free] / weight[free].sum()
        free &= target < 2 * size
        target = np.minimum(target, 2 * size)
    assert np.allclose(per_source["target"], target)
    moments = np.concatenate(plan["moments"])
    assert len(moments) == plan["copies"].sum() and moments.min() >= 0 and moments.max() <= 1


def test_small_sources_come_near_their_targets(spark):
    plan = mixing.plan_mix(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")).toPandas()
    for _, rows in plan.groupby("source", dropna=False):  # of about ten documents each
        assert abs(rows["target"].iloc[0] - rows["taken"].sum()) <= 0.05 * rows["source_size"].iloc[0]
        assert rows["copies"].max() - rows["copies"].min() <= 1


def test_mix_and_shards_of_odd_rows(spark, docs):
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    assert plan[3].size == plan[4].size == plan[5].size == 0 and plan[6].size == 60_000
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    shards = sharding.assign_shards(docs, shards=4).toPandas()
    assert len(shards) == len(ROWS) and shards.groupby("shard").size().tolist() == [3, 2, 2, 2]
    assert all(sorted(g) == list(range(len(g))) for _, g in shards.groupby("shard")["slot"])
    placed = sharding.documents_in_shards(docs, shards=4)
    assert placed.columns == ["doc_id", "text", "lang", "source", "size", "shard"] and placed.count() == len(ROWS)
    for empty in (mixing.plan_mix(docs.limit(0)), mixing.mix_documents(docs.limit(0)),
                  sharding.assign_shards(docs.limit(0)), sharding.documents_in_shards(docs.limit(0)),
                  exact_dedup.mark_exact_copies(docs.limit(0))):
        assert empty.count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    index = sharding.hilbert_index(list(grid.T), bits)
    assert sorted(index) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_keep_the_training_order(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text", "lang", "source")
    mixed = write_once(mixing.mix_documents(docs), "mixed")
    order = [r.doc_id for r in mixed.orderBy("_metadata.file_path", "_metadata.row_index").collect()]
    sharded = write_once(sharding.documents_in_shards(mixed), "sharded").orderBy("_metadata.file_path", "_metadata.row_index").collect()
    assert sorted(order) == sorted(r.doc_id for r in sharded) and len(set(order)) < len(order)
    for shard in {r.shard for r in sharded}:
        inside = [r.doc_id for r in sharded if r.shard == shard]
        members = set(inside)
        assert inside == [d for d in order if d in members]
    assert not any(a.doc_id == b.doc_id for a, b in zip(sharded, sharded[1:]))

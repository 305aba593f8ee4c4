"""Operators over whole tables against brute force on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from laptrace.llm import contamination, mixing, neighbours, sharding, simhash
from laptrace.llm.components import component_labels

SCHEMA = "doc_id bigint, text string, source string, a string, shard string"


def docs(spark, texts, sources=None):
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, "own", "own") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def vocabulary(rng, n):
    return ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n)]


# --- near-duplicates

def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_all_pairs_of_fingerprints(spark):
    rng = np.random.default_rng(3)
    words = vocabulary(rng, 300)
    texts = [None, "", "One", "one", "É É É É", "a\nb c", "A  b C"]
    for _ in range(25):
        base = list(rng.choice(words, 150))
        texts.append(" ".join(base))
        for _ in range(rng.integers(0, 5)):
            copy = list(base)
            copy[rng.integers(150)] = "changed"
            texts.append(" ".join(copy))
            texts.append(texts[-1])
    prints = [plain_fingerprint(t) for t in texts]
    want = components(range(len(texts)), [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2])
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == want
    kept = simhash.keep_one_of_each(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns[-1] == "shard"


def test_fingerprints_within_two_bits_share_the_home_anchor():
    rng = np.random.default_rng(0)
    base = rng.integers(-(2**63), 2**63 - 1, 200)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, 2, replace=False)) for _ in base])
    _, home = simhash.anchors(base, 0)
    row, anchor = simhash.anchors(base ^ flips, 2)
    assert len(home) == 200 and all(home[k] in anchor[row == k] for k in range(200))


def test_near_duplicate_joins_gather_nothing_on_the_driver(spark):
    groups = simhash.near_duplicates(docs(spark, ["a b c d", "a b c d", "e f g h"]))
    links = simhash.linked_fingerprints(groups.select("fingerprint").distinct())
    labels = component_labels(spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint"))
    for result in (groups, links, labels):
        result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_labels_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101)]
    labels = {r.node: r.label for r in component_labels(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert labels == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_cleaning_joins_gather_nothing_on_the_driver(spark):
    table = docs(spark, ["a b c d e", "a b c d e", "f g h i j"])
    benchmark = spark.createDataFrame([(1, "f g h i j")], "item_id bigint, text string")
    for kept, ids in ((simhash.keep_one_of_each(table), [0, 2]), (contamination.remove_contaminated(table, benchmark), [0, 1])):
        assert sorted(r.doc_id for r in kept.collect()) == ids
        assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


# --- benchmark overlaps

def test_every_three_substitutions_are_found(spark):
    rng = np.random.default_rng(5)
    words = vocabulary(rng, 2000)
    item, short = list(rng.choice(words, 13)), list(rng.choice(words, 9))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "too short")], "item_id bigint, text string")
    texts, want = [None, "", "this is too short", " ".join(short[:-3] + ["some", "other", "words"])], set()
    for spots in itertools.combinations(range(13), 3):
        copy = [w.upper() if k not in spots else "x" for k, w in enumerate(item)]
        want.add((len(texts), 7))
        texts.append(", ".join(["start", *copy, "end"]))
    for spots in list(itertools.combinations(range(13), 4))[:50]:
        texts.append(" ".join("x" if k in spots else w for k, w in enumerate(item)))
    want.add((len(texts), 8))
    texts.append("so " + " ".join(short))
    found = contamination.benchmark_overlaps(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    kept = contamination.remove_contaminated(docs(spark, texts), benchmark)
    assert kept.count() == len(texts) - len(want) and kept.columns == docs(spark, texts).columns


def _share_passage(text: list[str], item: list[str]) -> bool:
    n = len(item)
    if n < 4:
        return text == item
    size, differ = min(n, 13), min(n, 13) * 3 // 13 if n >= 8 else 0
    return any(
        sum(a != b for a, b in zip(text[i : i + size], item[j : j + size])) <= differ
        for i in range(len(text) - size + 1)
        for j in range(n - size + 1)
    )


def test_items_of_every_length_against_all_alignments(spark):
    rng = np.random.default_rng(8)
    words = vocabulary(rng, 500)
    items = [list(rng.choice(words, n)) for n in range(1, 41)]
    texts = []
    for item in items:
        texts.append(item)
        for changes in (0, 1, 1, 2, 2, 2, 3, 3, 4):
            copy = list(item)
            for k in rng.choice(len(item), min(changes, len(item)), replace=False):
                copy[k] = "changed"
            start = int(rng.integers(0, 2)) if len(item) > 4 else 0  # some copies lack the first word
            texts.append([*rng.choice(words, 3), *copy[start:], *rng.choice(words, int(rng.integers(0, 3)))])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = contamination.benchmark_overlaps(docs(spark, [" ".join(t) for t in texts]), benchmark).collect()
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if _share_passage(text, item)}
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_short_masks_meet_every_tolerated_change():
    masks = [*contamination.MASKS, *contamination.SHORT_MASKS]
    for n in range(8, 13):
        for changed in itertools.combinations(range(n), n * 3 // 13):
            assert any(
                all(c == "0" or start + k not in changed for k, c in enumerate(mask))
                for mask in masks
                for start in range(n - len(mask) + 1)
            )


def test_overlaps_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "one two three four five")], "item_id bigint, text string")
    assert contamination.benchmark_overlaps(docs(spark, ["one two three four five"]), none).count() == 0
    assert contamination.benchmark_overlaps(docs(spark, []), some).count() == 0


# --- neighbours

def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.3 * rng.normal(size=16)).tolist()) for i in range(1200)]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]  # one vector many times
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] + [1.0] * 15), (3003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    ids = np.array([i for i, _ in rows])
    hits = 0
    asked = [i for i in ids if i % 100 == 0]
    assert sorted(set(found["query_id"])) == asked
    for query, own in found.sort_values("rank").groupby("query_id"):
        gaps = np.sqrt(((matrix - matrix[ids == query]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, gaps))] if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], [gaps[ids == v][0] for v in own["vec_id"]], rtol=1e-12, atol=1e-12)
    assert hits >= 0.9 * 10 * len(asked)
    assert found[found["query_id"] == 2000]["vec_id"].tolist() == [0, *range(2001, 2010)]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_queries_repeated_for_every_shard_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    rows = np.random.default_rng(3).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"))
    hits = 0
    for query in range(0, 600, 100):
        gaps = ((rows - rows[query]) ** 2).sum(axis=1)
        hits += len(set(np.argsort(gaps)[1:11]) & {r.vec_id for r in found.where(f"query_id = {query}").collect()})
    assert hits >= 54
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


# --- shards

@pytest.mark.parametrize("copies", [0, 900])
def test_shards_are_near_equal_and_gapless(spark, copies):
    rng = np.random.default_rng(4)
    texts = [None, "", "é"] + ["w" * int(n) for n in rng.integers(1, 400, 1500)] + ["same text " * 20] * copies
    placed = sharding.assign_shards(docs(spark, texts), 6).toPandas()
    assert sorted(placed["doc_id"]) == list(range(len(texts))) and set(placed["a"]) == {"own"}
    assert placed.set_index("doc_id").loc[[0, 1, 2], "shard_size"].sum() == 8 + 8 + 10
    sizes = placed.groupby("shard")["shard_size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * placed["shard_size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(docs(spark, texts).limit(0), 6).count() == 0


def test_small_groups_of_equal_texts_share_a_shard(spark):
    texts = ["common text"] * 3000 + [f"group {i % 900} " + "x" * (i % 900 % 50) for i in range(3600)]
    placed = sharding.assign_shards(docs(spark, texts), 6).toPandas()
    sizes = placed.groupby("shard")["shard_size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert placed[placed["doc_id"] >= 3000].groupby("text")["shard"].nunique().max() == 1


# --- mixing

def filled(sizes, weights, cap=3):
    """Targets by filling step by step: whoever is above the cap stops, the rest share again."""
    total, stopped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in stopped]
        left = total - sum(cap * sizes[i] for i in stopped)
        share = left / sum(weights[i] for i in free)
        above = {i for i in free if share * weights[i] > cap * sizes[i]}
        if not above:
            return [cap * sizes[i] if i in stopped else share * weights[i] for i in range(len(sizes))]
        stopped |= above


def test_targets_and_copies(spark):
    rng = np.random.default_rng(6)
    plan = {"B": 900, "a": 40, "b": 300, "é": 5, None: 200}  # in code point order, null last
    texts, sources = [], []
    for source, n in plan.items():
        texts += ["\t".join(["w"] * int(k)) + " \n" for k in rng.integers(1, 60, n)]
        sources += [source] * n
    texts += [None, "  x "]
    sources += ["B", "B"]
    table = docs(spark, texts, sources)
    rows = mixing.repetition_counts(table).toPandas()
    assert rows.set_index("doc_id")["mix_size"].to_dict() == {i: len([w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w]) for i, t in enumerate(texts)}
    rows["source"] = rows["source"].where(rows["source"].notna(), "~null")
    groups = rows.groupby("source")
    order = ["B", "a", "b", "é", "~null"]
    want = filled([int(groups.get_group(s)["mix_size"].sum()) for s in order], [1, 2, 3, 1, 2])
    for source, target in zip(order, want):
        own = groups.get_group(source)
        assert np.allclose(own["mix_target"], target)
        assert abs((own["mix_size"] * own["mix_copies"]).sum() - target) <= 2 * own["mix_size"].max()
        assert own["mix_copies"].between(0, 3).all()
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns and mixed.count() == rows["mix_copies"].sum()
    assert mixing.repetition_counts(table).toPandas()["mix_copies"].sum() == rows["mix_copies"].sum()
    assert mixing.mix_sources(table.limit(0)).count() == 0

"""Clusters, prefix trees and token files on small made-up rows, against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulpath.llm import centroids, prefix_trie, token_files
from haulpath.llm.jobs import tokenizer


def nearest_by_hand(vectors, centres):
    distance = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


@pytest.mark.parametrize("spread", [3, 1000])
def test_walk_finds_the_nearest_centroid_and_the_smaller_of_two(spread):
    pick = np.random.default_rng(spread)
    for _ in range(20):
        dims, count = pick.integers(1, 9), pick.integers(1, 12)
        # A small spread gives many ties and equal centroids.
        centres = pick.integers(-spread, spread + 1, (count, dims))
        vectors = pick.integers(-2 * spread, 2 * spread + 1, (200, dims))
        number, distance = centroids.SortedLists(centres).nearest(vectors)
        expected = nearest_by_hand(vectors, centres)
        assert (number == expected[0]).all() and (distance == expected[1]).all()


def clustered_by_hand(rows, k, rounds, scale):
    ids, vectors = [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * scale).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centres = vectors[first]
    for _ in range(rounds):
        number, _ = nearest_by_hand(vectors, centres)
        centres = np.array([vectors[number == c].sum(0) // max(1, (number == c).sum()) if (number == c).any() else centres[c] for c in range(len(centres))])
    number, distance = nearest_by_hand(vectors, centres)
    return {i: (int(n), int(d), int(distance[number == n].sum()), int(distance.sum())) for i, n, d in zip(ids, number, distance)}


def test_clusters_equal_brute_force(spark):
    made = np.random.default_rng(1).normal(size=(150, 4))
    made[50:100] = made[0]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(200, None), (201, [1.0] * 3), (202, [float("nan")] * 4), (203, [None] * 4), (204, [float("inf")] * 4), (205, [])]
    vectors = spark.createDataFrame([(*row, 1, "x") for row in rows + odd], "vec_id long, embedding array<double>, cluster int, distance string")
    found = centroids.cluster(vectors, k=5, rounds=4, dims=4)
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia) for r in found.collect()} == clustered_by_hand(rows, 5, 4, 1024)


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster(spark.createDataFrame([], schema), dims=2).count() == 0
    twice = [(1, [0.5, 1.0])] * 2 + [(2, [3.0, 1.0])]
    rows = centroids.cluster(spark.createDataFrame(twice, schema), dims=2).collect()
    assert len(rows) == 3 and {r.inertia for r in rows} == {0}
    assert {r.centroid_sha256 for r in rows if r.vec_id == 1} == {hashlib.sha256(b"512,1024").hexdigest()}


def tree_by_hand(conversations):
    """Every node of the tree of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
    ends = {node: ",".join(str(c) for c in ids if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return Counter(
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, ids in members.items()
    )


def turn_rows(conversations):
    rows = [(c, i, role, text, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return rows


TURNS = "conv_id long, turn long, role string, text string, depth long"


def test_tree_equals_brute_force(spark):
    # Made up: short turns, so that many conversations start alike; a third are copies of one.
    pick = random.Random(1)
    conversations = {c: [(pick.choice("ab"), pick.choice(["", "x", "x y\tz"])) for _ in range(pick.randint(1, 6))] for c in range(80)}
    conversations |= {c: conversations[3] for c in range(100, 140)}
    turns = spark.createDataFrame(turn_rows(conversations), TURNS)
    conversations[500] = []
    ids = spark.createDataFrame([(500,), (3,), (3,), (None,)], "conv_id long")
    assert Counter(map(tuple, prefix_trie.build(turns, ids).collect())) == tree_by_hand(conversations)


def test_tree_of_a_very_long_conversation(spark):
    # Made up: one chain of 600 turns, from which another one branches off half way.
    long = [("user", f"turn {i}") for i in range(600)]
    conversations = {1: long, 2: long[:300] + [("user", "other")], 3: [("user", "else")]}
    turns = spark.createDataFrame(turn_rows(conversations), TURNS).repartition(4)
    assert Counter(map(tuple, prefix_trie.build(turns).collect())) == tree_by_hand(conversations)


def test_tree_of_odd_turns(spark):
    assert prefix_trie.build(spark.createDataFrame([], TURNS)).count() == 0
    # A null turn comes first, null texts are empty, repeated rows are turns, and rows without a conversation do not count.
    rows = [(1, 0, "a", "x", 0), (1, None, None, None, 0), (1, 0, "a", "x", 0), (None, 0, "a", "x", 0)]
    found = prefix_trie.build(spark.createDataFrame(rows, TURNS)).collect()
    assert Counter(map(tuple, found)) == tree_by_hand({1: [("", ""), ("a", "x"), ("a", "x")]})


def test_positions_continue_over_ranges(spark):
    rows = spark.range(1000).select(F.lit(1).alias("conv_id"), (999 - F.col("id")).alias("turn"))
    placed = prefix_trie.numbered(rows).collect()
    assert all(r.position == r.turn + 1 for r in placed)


DOCS = "doc_id long, text string, start long, ids string"


def test_token_files_give_back_every_document(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "   ", "<|endoftext|> ! x", "Ünï 中文 🙂", "long words " * 300, *(f"river {i} stone" * (i % 7) for i in range(60))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS).orderBy(F.rand(1))
    files = token_files.write(docs, path, end_id=1, length=16, batch_rows=3)
    rows = token_files.read(files).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    stream = []
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert row.start == len(stream) and np.frombuffer(row.ids, "<u4").tolist() == ids
        stream += ids
    # Sequences have one length, and without their filling they follow one another.
    taken = []
    for listed in files.orderBy("part").collect():
        file = token_files.opened(listed.path)
        for number in range(listed.sequences):
            ids, mask = token_files.sequence(file, number)
            assert len(ids) == len(mask) == 16
            taken += ids.filter(mask).to_pylist()
    assert taken == stream


def test_token_files_of_no_documents(spark):
    files = token_files.write(spark.createDataFrame([], DOCS), tokenizer("word_bpe_49k.json"), end_id=1)
    assert files.count() == 0 and token_files.read(files).count() == 0


def test_random_access_does_not_copy(spark):
    docs = spark.createDataFrame([(1, "stone " * 5000, 0, "x")] * 2, DOCS)
    listed = token_files.write(docs, tokenizer("word_bpe_49k.json"), end_id=1).first()
    assert os.path.exists(listed.path) and listed.tokens == 2 * 5001
    ids, mask = token_files.sequence(token_files.opened(listed.path), 2)
    assert not ids.to_numpy().flags.owndata and ids.type == "uint16" and mask.true_count == 2048

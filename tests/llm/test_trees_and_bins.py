"""The prefix trie, the Merkle tree and bin completion against plain versions.

All conversations and documents are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm.bin_completion import best_fit, complete_bins, fewest_sequences, fillings, pack_whole
from orderlake.llm.common import numbered
from orderlake.llm.merkle import build_tree, verify_documents
from orderlake.llm.prefix_trie import build_trie
from orderlake.session import job_dir

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"
DOCS = "doc_id bigint, source string, text string, leaf string"


def test_numbered_counts_within_keys_however_they_are_spread(spark):
    rows = [("hot", i * 7 % 1000) for i in range(1000)] + [(None, i) for i in range(30)] + [("b", 5), ("b", 5)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(7)
    got = defaultdict(list)
    for r in numbered(df, ["key"], ["value"], "place").collect():
        got[r.key].append((r.place, r.value))
    for key, places in got.items():
        assert [v for _, v in sorted(places)] == sorted(v for k, v in rows if k == key)
        assert sorted(p for p, _ in places) == list(range(len(places)))


def made_up_conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    """Conversations that share beginnings, among them a long one and exact copies."""
    rng = random.Random(5)
    talks = {n: [(rng.choice(["user", "bot"]), rng.choice(["yes", "no", "é"])) for _ in range(rng.randint(1, 9))]
             for n in range(60)}
    talks[60] = [("user", f"turn {i}") for i in range(70)]
    talks[61] = talks[60][:40] + [(None, "")]
    talks[62] = talks[60][:40] + [("", None)]
    return talks | {63 + i: talks[0] for i in range(20)}


def plain_trie(talks, without_turns):
    paths = {c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()} | {c: [] for c in without_turns}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        below = children[p]
        leaves[p] = sum(leaves[k] for k in below) or 1
        saved[p] = sum(saved[k] for k in below) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        if p:
            children[p[:-1]].append(p)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p])
            for p, m in members.items()}


def test_trie_equals_plain_grouping(spark):
    talks = made_up_conversations()
    rows = [(c, i if i else None, role, text, "own") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    alone = spark.createDataFrame([(900,), (0,)], "conv_id bigint")
    trie = build_trie(spark.createDataFrame(rows, TURNS).repartition(5), alone)
    got = {(r.node_id, r.depth, r.parent_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
           for r in trie.nodes.collect()}
    assert got == plain_trie(talks, [900])
    ends = {r.conv_id: r.depth for r in trie.ends.collect()}
    assert ends == {c: len(turns) for c, turns in talks.items()} | {900: 0}


def test_trie_of_null_and_missing_conversations(spark):
    rows = [(None, 1, "user", "a", None), (None, 1, "user", "a", None), (4, 1, "user", "a", None)]
    nodes = build_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert {(r.node_id, r.depth, r.n_convs) for r in nodes} == {(4, 0, 2), (4, 1, 2), (None, 2, 1)}
    assert build_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0


def fewest_by_trial(pieces: list[int], capacity: int) -> int:
    best = len(pieces)

    def place(rest: list[int], rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            other = list(rooms)
            other.remove(room)
            place(rest[1:], [*other, room - rest[0]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(pieces, reverse=True), [])
    return best


def test_bin_completion_finds_the_fewest_bins():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.choice([10, 16, 31])
        pieces = [rng.randint(1, capacity - 1) for _ in range(rng.randint(0, 11))]
        counts, placed = dict(Counter(pieces)), Counter()
        plan = complete_bins(counts, capacity)
        for times, pattern in plan:
            assert sum(n * c for n, c in pattern.items()) <= capacity
            placed.update({n: times * c for n, c in pattern.items()})
        assert placed == Counter(pieces)
        least = fewest_by_trial(pieces, capacity)
        assert sum(times for times, _ in plan) == least >= fewest_sequences(counts, capacity)


def test_search_improves_on_best_fit():
    counts = {6: 4, 5: 4, 4: 4, 3: 4, 2: 2}  # best fit leaves room in several of these bins
    pairs = dict(Counter([44, 43, 38, 37, 36, 35, 33, 31, 28, 27, 25, 24, 23, 22, 21, 20, 19, 17, 16, 13]))
    for some, capacity in ((counts, 10), (pairs, 100)):
        assert sum(t for t, _ in complete_bins(some, capacity)) <= sum(t for t, _ in best_fit(some, capacity))
        assert sum(t for t, _ in complete_bins(some, capacity)) == fewest_sequences(some, capacity)


def test_dominated_fillings_are_left_out():
    found = list(fillings({7: 1, 4: 1, 3: 1, 2: 1}, 7))
    assert found[0] == (0, {7: 1})
    assert (0, {4: 1, 3: 1}) not in found and (1, {4: 1, 2: 1}) not in found


def test_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["an", "tori", "el", "\n", "漢字"], k=rng.randint(1, 90))) for _ in range(60)]
    texts += [None, "", "an " * 63, "an " * 64, "an " * 700, texts[0]]
    docs = spark.createDataFrame([(i, "s", t, None) for i, t in enumerate(texts)], DOCS).repartition(4)
    capacity = 64
    rows = pack_whole(docs, path, end_id=2, capacity=capacity).collect()
    whole, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, pieces = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], sorted(whole[i])
        assert [x for _, _, part in pieces for x in part] == ids
        assert [s for _, s, _ in pieces] == [sum(len(p) for _, _, p in pieces[:k]) for k in range(len(pieces))]
        assert all(len(part) == capacity for _, _, part in pieces[1:]) and len(pieces) == -(-len(ids) // capacity)
    for parts in filled.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
    planned = complete_bins(dict(Counter(r.length for r in rows)), capacity)
    assert len(filled) == sum(times for times, _ in planned)
    assert pack_whole(docs.limit(0), path, end_id=2).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("sources", [["a"], ["a", None, "b", "ä", "z"]])
def test_merkle_tree_equals_plain_hashing(spark, sources):
    rows = [(i, sources[0] if i % 3 else sources[i % len(sources)], f"text {i}" if i % 7 else None, "own") for i in range(95)]
    docs, fields = spark.createDataFrame(rows, DOCS).repartition(6), ["doc_id", "text"]
    tree = build_tree(docs, job_dir(spark, "llm/merkle", fresh=True), fields)

    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    present = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    levels = {s: plain_levels([leaf(r) for r in rows if r[1] == s]) for s in present}
    tops = plain_levels([levels[s][-1][0] for s in present])
    assert tree.root == tops[-1][0]

    changed = [(i, s, "other" if i == 11 else t, own) for i, s, t, own in rows] + [(500, "a", "unknown", "own")]
    for r in verify_documents(spark.createDataFrame(changed, DOCS), tree, fields).collect():
        assert r.verified == (r.doc_id not in (11, 500))
        if r.doc_id == 500:
            assert r.leaf is None and r.folded_root is None
            continue
        source = rows[r.doc_id][1]
        siblings, at = [], [x[0] for x in rows if x[1] == source].index(r.doc_id)
        assert r.leaf == leaf(rows[r.doc_id]) and r.subroot == levels[source][-1][0]
        for tree_levels, place in ((levels[source], at), (tops, present.index(source))):
            for level in tree_levels[:-1]:
                first = place // 3 * 3
                siblings += [h for i, h in enumerate(level[first:first + 3], first) if i != place]
                place //= 3
        assert r.proof.hex() == "".join(siblings)


def test_merkle_tree_of_repeated_null_and_missing_documents(spark):
    rows = [(1, None, "a", None), (1, None, "b", None), (1, None, "b", None), (None, "s", None, None), (None, "s", "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    tree = build_tree(docs, job_dir(spark, "llm/merkle", fresh=True), ["text"])
    assert [r.verified for r in verify_documents(docs, tree, ["text"]).collect()] == [True] * 5
    empty = build_tree(docs.limit(0), job_dir(spark, "llm/merkle", fresh=True), ["text"])
    assert empty.root is None
    assert [r.verified for r in verify_documents(docs, empty, ["text"]).collect()] == [False] * 5

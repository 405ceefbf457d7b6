"""The trie of conversation openings against brute force. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from custlens.llm import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, name string, key string"


def brute_force(conversations):
    """conversations: (id, turns) with empty strings for nulls."""
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for number, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(number)
            if d:
                kids[turns[:d - 1]].add(turns[:d])
        ends[turns].append(number)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        size = len(node[-1][1]) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[k] for k in kids[node])
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(kids[node]),
             leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, m in members.items()}


def _conversations(seed, count):
    random.seed(seed)
    turns = [("user", "hi"), ("user", "héllo 😀"), ("assistant", "hi"), ("user", None), (None, "x" * 2000), ("", "")]
    return [(random.randrange(200_000), tuple(random.choices(turns, [9, 3, 3, 1, 1, 1], k=random.randint(0, 6))))
            for _ in range(count)]


@pytest.mark.parametrize("block_rows", ["10000", "3"])
def test_nodes_by_brute_force(spark, block_rows):
    rows = _conversations(3, 400)
    rows += [(7, (("user", "same"),) * 5)] * 3 + [(900_000 + i, (("user", "copy"), ("assistant", "copy"))) for i in range(300)]
    filled = [(i, tuple((r or "", t or "") for r, t in turns)) for i, turns in rows]
    # In small blocks nearly every opening reaches over an edge.
    keyed = spark.createDataFrame([(i, list(t), "x", "y") for i, t in rows] + [(None, [("user", "hi")], "x", "y")], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block_rows)
    try:
        found = prefix_trie.shared_openings(keyed.repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(filled)
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_without_turns_and_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.shared_openings(empty).collect() == []
    silent = spark.createDataFrame([(5, [], "", ""), (3, None, "", "")], SCHEMA)
    digest = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(r) for r in prefix_trie.shared_openings(silent).collect()] == [(3, 0, None, 2, 0, 1, 0, digest)]

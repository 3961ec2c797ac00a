"""The trie of conversations against one built in memory, with shards of a few nodes."""

from __future__ import annotations

from hashlib import sha256

import pytest

from pooltrack.llm.turn_trie import MessageQueue, turn_keys, turn_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals, found = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(t[0] for t in below) or 1, own + sum(t[1] for t in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                   *totals[node], sha256(ends.encode()).hexdigest()))
    return found


# Made-up chats: long chains, exact copies, shared openings, odd texts and a conversation without turns.
CHATS = {
    **{i: [("user", "hi"), ("assistant", "hello"), ("user", f"q{i % 4}"), ("assistant", "é" * (i % 3))][:1 + i % 4] for i in range(40)},
    50: [("user", f"step {i}") for i in range(60)], 51: [("user", f"step {i}") for i in range(45)] + [("user", "other")],
    52: [("", ""), ("", "")], 53: [],
}


@pytest.mark.parametrize("shard_rows", [3, 50_000])
def test_nodes_and_totals_equal_a_trie_in_memory(spark, shard_rows):
    rows = [(c, 3 * i - 1 if i else None, role or None, text or None, 7) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", 7)],
                                  "conv_id long, turn long, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in CHATS], "conv_id long")
    found = [tuple(row) for row in turn_trie(turn_keys(turns), members, shard_rows).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(CHATS)


def test_a_table_without_conversations_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie(turn_keys(turns), turns.select("conv_id")).count() == 0


def test_a_queue_beyond_its_memory_keeps_order():
    queue, messages = MessageQueue(limit=10), [(i * 37 % 11, i) for i in range(200)]
    for message in messages:
        queue.push(message)
    assert queue.runs
    for key in range(11):
        assert sorted(queue.take((key,))) == sorted(m for m in messages if m[0] == key)
    assert not queue.held and not queue.runs

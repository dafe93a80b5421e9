"""The conversation trie against one built from whole sequences in memory."""

import collections

import pytest

from quarry.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, name1 int"


def brute(conversations):
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for key, convs in members.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += not children[key]
            saved[key[:d]] += (len(convs) - 1) * len(key[-1][1].encode()) if key else 0
    return sorted((min(c), len(k), min(members[k[:-1]]) if k else -1, len(c), children[k], leaves[k], saved[k])
                  for k, c in members.items())


def nodes(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect())


def frame(spark, conversations):
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


# Made-up turns; the same few texts make many shared beginnings.
SAID = [("user", "é"), ("assistant", "yes"), ("user", ""), ("", "no"), ("user", "x" * 5000)]


def test_equals_a_trie_in_memory(spark):
    conversations = {c: [SAID[(c >> k) % 5 if k > 1 else 0] for k in range(c % 13)] for c in range(-3, 90)}
    conversations |= {100 + k: [SAID[0], SAID[1]] * 4 for k in range(30)}
    conversations[7] = [SAID[0]] * 70
    trie = prefix_trie(frame(spark, conversations), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    assert nodes(trie) == brute(conversations)
    ends = {r.member: (r.conv_id, r.depth) for r in trie.ends.collect()}
    assert set(ends) == set(conversations)
    assert all(ends[c][1] == len(t) and conversations[ends[c][0]][:len(t)] == t for c, t in conversations.items())


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, 2, "user", "b", None, None), (1, 2, "user", "b", None, None), (1, None, "user", "a", None, None),
            (2, 0, "user", "a", None, None), (2, 1, "user", "b", None, None), (2, 2, "user", "b", None, None),
            (None, 0, "user", "a", None, None)]
    trie = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert nodes(trie) == brute({c: [("user", "a"), ("user", "b"), ("user", "b")] for c in (1, 2)})


@pytest.mark.parametrize("ids", [[], [5, 5, 9]])
def test_without_turns(spark, ids):
    trie = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert nodes(trie) == ([(5, 0, -1, 2, 0, 1, 0)] if ids else [])

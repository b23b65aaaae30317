"""The prefix trie against a trie built turn by turn. All chat turns here are made up."""

import hashlib
import random
from collections import defaultdict

from ledgerline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], digest))
    return rows


def trie_of(spark, rows, ids=None):
    frame = spark.createDataFrame(rows, SCHEMA)
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = [tuple(r) for r in prefix_trie(frame, named).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_a_trie_built_turn_by_turn(spark):
    """Shared openings, copies, a prefix of another conversation and turns over several blocks."""
    rng = random.Random(4)
    texts = ["", "a", "bb", "ccc ä😀", "x" * 5000]
    conversations = {}
    for conv in range(60):
        base = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        kept = base[:rng.randrange(len(base) + 1)]
        conversations[conv * 2500] = kept + [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(14))]
    conversations[7] = [("u", str(i)) for i in range(41)]
    conversations[8] = conversations[7][:24] + [("u", "else")]
    conversations[9] = list(conversations[7])
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert trie_of(spark, rows, conversations) == plain_trie(conversations)


def test_many_copies_end_in_one_node(spark):
    conversations = {i: [("u", "hello")] for i in range(-3, 9000)}
    rows = [(c, 0, "u", "hello", None) for c in conversations]
    assert trie_of(spark, rows) == plain_trie(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    """Null numbers come first, a null role or text is empty, and a repeated row is a turn of its own."""
    rows = [(1, 1, "u", "b", None), (1, None, None, None, None), (1, 1, "u", "b", None), (None, 0, "u", "b", None),
            (2, 0, "", "", None), (2, 5, "u", "b", None)]
    empty, b = ("", ""), ("u", "b")
    assert trie_of(spark, rows) == plain_trie({1: [empty, b, b], 2: [empty, b]})


def test_conversations_without_turns(spark):
    assert trie_of(spark, []) == set()
    assert trie_of(spark, [], [3, 4, 4, None]) == plain_trie({3: [], 4: []})
    assert trie_of(spark, [(9, 0, "u", "b", None)], [3, 9]) == plain_trie({3: [], 9: [("u", "b")]})

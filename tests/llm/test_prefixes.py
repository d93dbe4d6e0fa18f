"""The prefix trie of conversations against plain Python, on chats made up for the tests."""

import hashlib
import random
from collections import defaultdict

from cellsight.llm.prefixes import end_lists, prefix_trie

CHATS = "conv_id long, turn int, role string, text string, depth string, node string"


def sha(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_trie_of_random_chats(spark):
    draw = random.Random(3)
    chats = {c: [(draw.choice("ua"), draw.choice(["", "é", "yes", "no"])) for _ in range(draw.choice([0, 1, 2, 3, 6]))]
             for c in draw.sample(range(-50, 5000), 300)}
    chats |= {6000 + i: [("u", "same")] * 40 for i in range(30)}
    rows = [(c, i, role, text or None, "clash", "clash") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = {(r["conv_id"], r["depth"]): r for r in prefix_trie(spark.createDataFrame(rows, CHATS), ids).collect()}

    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    assert set(got) == {(m[0], len(n)) for n, m in members.items()} and len(got) == len(members)
    below = lambda n: [x for x in members if x[:len(n)] == n]
    parents = {x[:-1] for x in members if x}
    for n, m in members.items():
        row = got[m[0], len(n)]
        assert row["parent_conv_id"] == (members[n[:-1]][0] if n else None)
        assert row["n_convs"] == len(m) and row["n_children"] == sum(len(x) == len(n) + 1 for x in below(n))
        assert row["n_leaves"] == sum(x not in parents for x in below(n))
        assert row["saved_tokens"] == sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x)
        assert row["ends_sha256"] == sha(c for c in m if len(chats[c]) == len(n))


def test_long_id_lists_span_rows_and_tasks(spark):
    ends = spark.createDataFrame([(bytearray([i % 2 == 0 and i % 6 == 0]), i) for i in range(-700, 700)], "node binary, conv_id long")
    got = {bytes(r[0]): r[1] for r in end_lists(ends.repartition(7), chunk_chars=50).collect()}
    assert got == {b"\1": sha(range(-696, 700, 6)), b"\0": sha(i for i in range(-700, 700) if i % 6)}


def test_odd_rows(spark):
    chats = spark.createDataFrame([(1, None, None, None, "", ""), (1, 2, "u", "x", "", ""), (1, 2, "u", "x", "", ""),
                                   (None, 1, "u", "x", "", "")], CHATS)
    assert sorted((r["depth"], r["n_convs"]) for r in prefix_trie(chats).collect()) == [(d, 1) for d in range(4)]
    assert prefix_trie(chats.limit(0)).count() == 0

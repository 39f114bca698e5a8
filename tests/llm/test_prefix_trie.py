"""The conversation trie against a plain one. All turns are made up for the tests."""

import random
from collections import defaultdict

from motorlake.llm.prefix_trie import WIDTH, build_trie


def _conversations():
    rng = random.Random(4)
    starts = [[(rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "ünï", "what?"])) for _ in range(n)] for n in (1, 3, WIDTH, WIDTH + 1, 3 * WIDTH)]
    talks = {}
    for conv in range(1, 120):
        start = rng.choice(starts)
        talks[conv] = start[: rng.randint(0, len(start))] + [("user", rng.choice("ab")) for _ in range(rng.choice([0, 0, 1, 5, 20]))]
    return talks


def _plain_trie(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()
    ), members


def test_trie_matches_a_plain_one(spark):
    talks = _conversations()
    rows = [(conv, turn if turn else None, role, text, 1) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    # ``depth`` is a name that the job uses itself.
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", 1)], "conv_id long, turn long, role string, text string, depth int")
    trie = build_trie(turns, spark.createDataFrame([(c,) for c in [*talks, 5, None]], "conv_id long"))
    expected, members = _plain_trie(talks)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    assert sorted(tuple(r) for r in trie.nodes.select(columns).fillna(-1).collect()) == expected
    node = {conv: (len(t), min(members[tuple((a or "", b or "") for a, b in t)])) for conv, t in talks.items()}
    assert {r["conv_id"]: (r["depth"], r["node_conv_id"]) for r in trie.ends.collect()} == node


def test_no_conversations(spark):
    trie = build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_repeated_turns_count_as_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    found = build_trie(turns).nodes.select("conv_id", "depth", "n_convs").collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]

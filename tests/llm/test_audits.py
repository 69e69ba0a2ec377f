"""Url verdicts, filter orders and shared beginnings of conversations over small made-up rows."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from ordermart.llm import conversation_tree, filter_audit, quality, url_templates


def test_rules_and_templates_judge_urls(spark):
    urls = {
        0: ("HTTPS://A.Example.NET/en/1?x://y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        2: ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        3: ("http://x.org/fr", "x.org", "/fr", None, "allow"),
        4: ("x.org/fr/", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("x://", "", "", None, "allow"),
        7: ("http://x.org#/fr/", "x.org", "", None, "allow"),
        8: ("http://x.org/" + "a/" * 20000, "x.org", "/" + "a/" * 20000, None, "allow"),
    }
    rows = [(i, u[0], "extra") for i, u in urls.items()]
    # On one host most articles carry a bad word, and the others go with them; its help pages stay.
    rows += [(100 + i, f"http://shop.test/item/{i}{'-casino' if i % 4 else ''}", "extra") for i in range(60)]
    rows += [(200 + i, f"http://shop.test/help/{i}{'-casino' if i % 9 == 0 else ''}", "extra") for i in range(60)]
    pages = spark.createDataFrame(rows + rows[:3], "page_id long, url string, host string")
    found = url_templates.judged(pages).collect()
    assert len(found) == len(rows) + 3
    by_id = {r["page_id"]: r for r in found}
    assert {i: tuple(by_id[i][c] for c in ("host", "path", "rule", "verdict")) for i in urls} == {i: u[1:] for i, u in urls.items()}
    assert {by_id[100 + i]["verdict"] for i in range(60)} == {"block"} and {by_id[200 + i]["verdict"] for i in range(60)} == {"allow"}
    assert by_id[100]["template"] == "/item/*"
    assert url_templates.judged(pages.limit(0)).count() == 0


def audit_by_hand(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> dict:
    first: dict[str, int] = {}
    for i, _, t in sorted(docs, key=lambda d: d[0]):
        first.setdefault(t or "", i)
    fails, parts = {}, defaultdict(list)
    for i, s, t in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search(r"[#$%&*|]", t)), first[t] < i)
        fails[i] = {f for f, bad in zip("ABCDE", tests) if bad}
        parts[s or ""].append(i)
    rows = {}
    for part, ids in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, start=1):
                gone, left = [i for i in left if f in fails[i]], [i for i in left if f not in fails[i]]
                total[f] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == {f} for i in ids), *lost]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_filter_orders_match_a_direct_count(spark):
    rng = random.Random(3)
    words = [f"{'ABCab'[k % 5]}w{k}{'$' * (k % 50 == 0)}" for k in range(400)]
    docs = [(3 * i, rng.choice(["x", "y", None]), " ".join(rng.choices(words[: rng.choice([60, 400])], k=rng.randint(1, 400)))) for i in range(80)]
    docs += [(1000 + i, "y", rng.choice(docs)[2]) for i in range(30)] + [(2000, "x", None), (2001, "x", ""), (2002, "z", "long " * 60000)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in docs[::2]}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, part int").repartition(6)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in filter_audit.audited(table, marks).collect()}
    assert found == audit_by_hand(docs, labels)
    assert filter_audit.audited(table.limit(0), marks).count() == 0


def tree_by_hand(convs: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows, leaves, saved, children = {}, Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows[min(members[node]), len(node)] = (above, len(members[node]), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        if node:
            for table, value in ((leaves, leaves[node]), (saved, saved[node]), (children, 1)):
                table[node[:-1]] += value
    return rows


@pytest.mark.parametrize("shard_nodes", [3, 40, 1 << 17])
def test_shared_beginnings_match_a_plain_tree(spark, shard_nodes):
    # Made-up turns; shards of few nodes cut through most shared beginnings.
    rng = random.Random(shard_nodes)
    convs = {c: [(rng.choice(["user", "", "bot"]), rng.choice(["hé", "", "yes"])) for _ in range(rng.randint(0, 6))] for c in range(-5, 150)}
    convs |= {500 + k: convs[7] for k in range(40)} | {900: [("user", "x" * 100000)] * 300}
    rows = [(c, n if n else None, r or None, t or None, 0) for c, turns in convs.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, keys int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = conversation_tree.shared_beginnings(turns, ids, shard_nodes).collect()
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in found} == tree_by_hand(convs)
    assert len(found) == len(tree_by_hand(convs))
    assert conversation_tree.shared_beginnings(turns.limit(0), ids.limit(0)).count() == 0


def test_repeated_words_match_a_direct_count_in_long_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(most)}" for _ in range(n)) for most, n in ((4, 30), (60, 3000), (3000, 200000), (1, 5000), (9, 2))]
    found = quality.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        w = texts[r["doc_id"]].split()
        seen = Counter(zip(w, w[1:], w[2:]))
        assert r["n_repeat_words"] == len({at + k for at in range(len(w) - 2) if seen[tuple(w[at : at + 3])] > 1 for k in range(3)})

"""Lexical search, license scans and the prefix tree against brute force, on
small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pampaclima.llm import licenses, prefixes, search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERMS.findall((text or "").translate(UPPER))


def ranked(docs, items, top):
    held = {i: Counter(terms(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n_docs, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    df = Counter(t for c in held.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 75 + 25 * lengths[i] * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:top], 1):
            out[item, rank] = (i, -score)
    return out


def test_search_matches_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta", "γάμμα", "d4", "e-f", "g", "rare" + str(rng.randint(0, 40))]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(150)] + [(200, None), (201, ""), (202, " .,"), (203, "alpha alpha"), (204, "alpha alpha")]
    items = [(i, text(rng.randint(1, 30))) for i in range(100)] + [(300, None), (301, "?!"), (302, "never"), (303, "alpha"), (304, "alpha " * 5000)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in search.search(table, queries, top=7).collect()}
    assert got == ranked(docs, items, 7)
    assert search.search(table.where("false"), queries).count() == 0
    assert search.search(table, queries.where("false")).count() == 0


def test_products_stay_exact():
    weights = np.array([[5, 0, 9, 30], [1, 2, 3, 4]])
    parts = list(search.exact_parts(weights, most=10))
    assert all(p.sum(1).max() <= 10 for _, p in parts)
    total = np.zeros((2, 4))
    for place, part in parts:
        total[:, place] += part
    assert (total == weights).all()


def test_license_matches_equal_brute_force(spark):
    rng = random.Random(4)
    templates = [*licenses.PHRASES, licenses.Template("notice", "one two three four five six seven eight nine ten", share=0.7)]
    vocabulary = "mit license apache general public one two three four five six seven eight nine ten and K".split()
    texts = [" ".join(rng.choice([w, w.upper(), w.title() + ","]) for w in rng.choices(vocabulary, k=rng.randint(1, 400))) for _ in range(80)]
    texts += [None, "", " .", "MIT License", "mit licenſe", "mit\nlicense mit-license", "x " * 63 + "general public license", "x " * 64 + "mit license"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, matches string").repartition(3)
    got = {r["doc_id"]: (r["n_words"], [tuple(m) for m in r["matches"]]) for r in licenses.find_templates(rows, templates).collect()}
    for i, text in enumerate(texts):
        words, want = terms(text), []
        for t in templates:
            if t.phrase:
                want += [(p, t.label, True, 1.0) for p in range(len(words)) if words[p : p + len(t.words)] == t.words]
            else:
                for p in range(0, max(len(words), 1), licenses.STRIDE):
                    share = len(set(words[p : p + licenses.BLOCK_WORDS]) & set(t.words)) / len(set(t.words))
                    want += [(p, t.label, False, share)] if share >= t.share else []
        assert got[i] == (len(words), sorted(want))
    assert any(not m[2] for _, found in got.values() for m in found)
    assert licenses.find_templates(rows.where("false"), templates).count() == 0
    with pytest.raises(ValueError):
        licenses.find_templates(rows, [licenses.Template("long", "word " * 65)])


def tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    children = lambda p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p]
    return {
        (min(m), len(p)): (
            min(members[p[:-1]]) if p else None, len(m), len(children(p)), sum(not children(q) for q in below(p)),
            sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below(p) if q),
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


@pytest.mark.parametrize("shares, room", [(1024, 1000), (8, 3)])
def test_prefix_tree_matches_brute_force(spark, shares, room):
    # Invented chat turns with common beginnings.
    rng = random.Random(6)
    said = [("user", "hello there"), ("user", ""), ("assistant", "yes and no"), ("", "x")]
    conversations = {c: [rng.choice(said[: 2 + c % 3]) for _ in range(rng.randint(0, 6))] for c in range(120)}
    conversations[200] = [said[0]] * 40
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefixes.prefix_tree(turns, ids, shares, room)
    nothing = hashlib.sha256(b"").hexdigest()
    digests = {bytes(r["node"]): r["ends_sha256"] for r in prefixes.member_digests(ends).collect()}
    got = {
        (r["conv_id"], r["depth"]): (
            r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], digests.get(bytes(r["node"]), nothing),
        )
        for r in nodes.collect()
    }
    assert got == tree(conversations)


def test_prefix_tree_of_odd_rows(spark):
    # Invented turns: null numbers come first, a null conv_id is one conversation, and an empty table has no tree.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (None, 0, "user", "a"), (None, 1, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, _ = prefixes.prefix_tree(turns)
    got = sorted((r["depth"], r["conv_id"] or 0, r["n_convs"]) for r in nodes.collect())
    assert got == [(0, 1, 3), (1, 1, 3), (2, 0, 1), (2, 1, 1)]
    empty, ends = prefixes.prefix_tree(turns.where("false"))
    assert empty.count() == ends.count() == 0


def test_queue_spills_and_keeps_order():
    rng, queue = random.Random(7), prefixes.SpillingQueue(room=5)
    entries = [(rng.randint(0, 20), i) for i in range(200)]
    for e in entries:
        queue.push(e)
    assert queue.pop((99,)) is None
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert queue.pop() is None

"""Corpus operators on small made-up rows, against brute force or a round trip."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pampaclima.llm import (
    chat, decontamination, embeddings, minhash, mixing, quality, repeats, secrets, sharding, tokens,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, shard string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [None, "", " \t\n", "one", texts[0], texts[0], re.sub("[a-z]+", lambda m: m[0].upper(), texts[1]), texts[2] + " more words here", "x " * 900]
    texts += [f"{texts[i][:300]} {sentence(rng, 5)}" for i in range(12)]
    return [(i, t, None if i % 9 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def without_repeats(rows):
    seen, hit = {}, {i: np.zeros(len((t or "").encode()), bool) for i, t, *_ in rows}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        for s in range(len(raw) - repeats.LENGTH + 1):
            seen.setdefault(raw[s : s + repeats.LENGTH], []).append((i, s))
    for places in seen.values():
        for i, s in places if len(places) > 1 else ():
            hit[i][s : s + repeats.LENGTH] = True
    assert any(h.any() for h in hit.values())
    return {i: np.frombuffer((t or "").encode(), np.uint8)[~hit[i]].tobytes() for i, t, *_ in rows}


def test_repeated_bytes_match_brute_force(docs, rows, none):
    got = {r["id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == without_repeats(rows)
    assert repeats.remove_repeats(none).count() == 0


def test_texts_without_an_id_count_as_occurrences(spark):
    # Made-up texts; the first two have no id.
    shared = "".join(random.Random(6).choice("abcdefgh") for _ in range(230))
    made = [(None, "x" * 50 + shared), (None, "other"), (1, "y" * 50 + shared), (2, "z")]
    got = repeats.remove_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["id"]: bytes(r["kept"]) for r in got if r["id"]} == {1: b"y" * 50, 2: b"z"}


def test_contexts_of_common_phrases_are_divided(spark):
    # Made-up texts around shared phrases shorter and longer than a window.
    rng, rows = random.Random(8), []
    letters = lambda n: "".join(rng.choice("ab") for _ in range(n))
    for n in (40, 150, 199, 200, 260):
        phrase = "".join(rng.choice("cdefgh") for _ in range(n))
        rows += [(len(rows) + i, letters(rng.randint(0, 220)) + phrase + letters(rng.randint(0, 220))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["id"]: bytes(r["kept"]) for r in repeats.remove_repeats(table, shard_rows=8).collect()}
    assert got == without_repeats(rows)
    around = [(1, i, letters(168).encode(), b"c" * 190 + letters(10).encode()) for i in range(60)]
    parts, _ = repeats.divide_contexts(spark.createDataFrame(around, "run long, context long, before binary, after binary"), 8)
    assert max(r["count"] for r in parts.groupBy("part").count().collect()) <= 8


def test_near_duplicates_match_brute_force(docs, rows, none):
    sets = {}
    for i, t, *_ in rows:
        w = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert minhash.near_duplicates(none).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    # Made-up texts: a row delivered twice, copies without an id, and an id that two texts share.
    a, b, c, d = (sentence(random.Random(i), 40) for i in range(4))
    made = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " end"), (3, d)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(made, "doc_id long, text string").coalesce(1), "")
    assert left.columns == ["doc_id", "text"]
    assert sorted((r["text"], r["doc_id"]) for r in left.collect()) == sorted([(a, 1), (b, None), (c, 2), (d, 3)])


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    near = np.vstack([base, base[:10] + rng.normal(size=(10, 8)) * 0.12, base[:3] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    rows += [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8), (94, []), (95, [1.0, 2.0])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    root = np.arange(len(near))
    for _ in root:
        root = np.array([root[row].min() for row in links])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicate_vectors(table, tile_rows=8).collect()}
    want = {i: (int(links[i].sum()) - 1, int(root[i])) for i in range(len(near))} | {i: (0, i) for i in range(90, 96)}
    assert got == want


def test_vectors_at_the_threshold_are_linked(spark):
    # Made-up vectors whose cosines with the first are 19/20 exactly, at several scales.
    rows = [(0, [20.0, 0.0, 0.0, 0.0, 0.0])]
    for scale in (1.0, 3.0, 1e150):
        rows += [(len(rows), [19.0 * scale, *(scale * x for x in rest)]) for rest in ((5.0, 3.0, 2.0, 1.0), (-1.0, 2.0, -3.0, 5.0), (1.0, -5.0, 2.0, 3.0))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["id"]: r["n_links"] for r in embeddings.near_duplicate_vectors(table).collect()}
    assert got[0] == len(rows) - 1


def test_small_sources_meet_their_targets(spark):
    # Made-up texts; source a fills one block and a bit, c not even one.
    sizes = {"a": [200, 100], "b": [700, 900, 1100], "c": [40]}
    made = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, counts in sizes.items() for n in counts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    places, spans = mixing.mix_plan(mixing.document_sizes(docs))
    targets = {r["rank"]: r["target"] for r in places.collect()}
    taken = spans.selectExpr("rank", "aggregate(spans, 0L, (n, s) -> n + s.words) as n").groupBy("rank").sum("n").collect()
    assert len(taken) == 3
    assert all(abs(n - targets[rank]) <= 1 for rank, n in taken)


def test_shards_hold_the_blocks_drawn_for_them(docs, rows, none):
    packed = mixing.pack_shards(docs, block_words=8, shards=4).collect()
    total = {}
    for _, text, source, _ in rows:
        total[source] = total.get(source, 0) + len(WORDS.findall(text or ""))
    targets = {r["source"]: r["target"] for r in mixing.source_targets(
        docs.sparkSession.createDataFrame(list(total.items()), "source string, source_size long")).collect()}
    for source, target in targets.items():
        own = [r for r in packed if r["source"] == source]
        assert abs(sum(r["words"] for r in own) - target) <= 1
        assert all(r["words"] == len(r["text"].split(" ")) <= 8 for r in own)
    slots = {k: sorted(r["slot"] for r in packed if r["shard"] == k) for k in range(4)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # The words of a source's blocks are those of its documents, in order.
    streams = {}
    for i, text, source, _ in rows:
        streams.setdefault(source, set()).update(WORDS.findall(text or ""))
    assert all(set(r["text"].split(" ")) <= streams[r["source"]] for r in packed)
    assert mixing.pack_shards(none, shards=4).count() == 0


def test_short_benchmark_items_are_found_inside_texts(spark):
    docs = spark.createDataFrame([(0, "we met at Noon, precisely."), (1, "noon"), (2, "precisely noon")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Noon precisely")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_matches(docs, benchmark).collect()] == [(0, 7, 1.0)]


def test_contents_stored_twice_count_once(spark, tmp_path):
    # A made-up credential, scanned by two runs at the same time.
    table = spark.createDataFrame([(1, "token = abcdefghijklmnop")], "path long, text string")
    ledger = str(tmp_path / "ledger")
    first = secrets.scan_versions(table, ledger).collect()
    spark.read.parquet(ledger).cache().write.mode("append").parquet(ledger)
    assert secrets.scan_versions(table, ledger).collect() == first and len(first[0]["findings"]) == 1


def test_quality_stage_keeps_a_column_named_score(spark, tmp_path):
    spark.sql("select 1L as doc_id, 1 as quality where false").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "text", 7.5, "x")], "doc_id long, text string, score double, own_score string")
    assert [tuple(r) for r in corpus_pipeline.keep_quality(spark, docs, str(tmp_path)).collect()] == [(1, "text", 7.5, "x")]


def test_secrets_resume_from_the_ledger(spark, tmp_path):
    # Made-up credentials for the test.
    texts = ["é𝒳 Token: 'ABCDEFGHIJKL' x", None, "password=short AKIA" + "A1" * 8, "0123456789abcdef", "0123456789abcdef"]
    table = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    ledger = str(tmp_path / "ledger")
    scan = lambda rows: {r["path"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]] for r in secrets.scan_versions(rows, ledger).collect()}
    want = {0: [("assign", 3, 23)], 1: [], 2: [("access", 15, 35)], 3: [("hex", 0, 16)], 4: [("hex", 0, 16)]}
    assert scan(table) == want
    assert spark.read.parquet(ledger).count() == 4
    assert scan(table) == want
    assert spark.read.parquet(ledger).count() == 4


def test_mix_meets_targets(docs, rows, none):
    size = {i: len(WORDS.findall(t or "")) for i, t, *_ in rows}
    mixed = mixing.mix_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    taken, by_source, total = {}, {}, {}
    for r in mixed.collect():
        n = len(WORDS.findall(r["text"]))
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + n
        by_source[r["source"]] = by_source.get(r["source"], 0) + n
    for i, _, source, _ in rows:
        total[source] = total.get(source, 0) + size[i]
    targets = {r["source"]: r["target"] for r in mixing.source_targets(
        docs.sparkSession.createDataFrame(list(total.items()), "source string, source_size long")).collect()}
    assert all(taken[i] <= 3 * size[i] for i in taken)
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    assert all(abs(by_source[s] - t) <= 8 for s, t in targets.items())
    assert mixing.mix_documents(none).count() == 0


def test_shards_are_exact_and_complete(docs, rows, none):
    got = sharding.assign_shards(docs, 7, ["doc_id"], blocks=16).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(none, 7, ["doc_id"], blocks=16).count() == 0


def test_shards_take_evenly_from_the_whole_table(spark):
    table = spark.range(6000).selectExpr("id as doc_id")
    got = sharding.assign_shards(table, 3, ["doc_id"]).collect()
    third = [sum(r["shard"] == k and r["doc_id"] < 2000 for r in got) for k in range(3)]
    # Five standard deviations around the mean of a uniform draw.
    assert all(abs(n - 2000 / 3) < 5 * 17.2 for n in third) and sum(third) == 2000
    assert abs(np.corrcoef([r["doc_id"] for r in got], [r["slot"] for r in got])[0, 1]) < 5 / 6000**0.5
    assert [sharding.block_count(n) for n in (0, 10**6, 1024 * 10**6, 1024 * 10**6 + 1)] == [1024, 1024, 1024, 2048]


def test_chat_windows_read_back(spark):
    # Invented chat turns, some with text that looks like turn marks.
    turns = [(1, i, ("system", "user", "assistant")[0 if i == 0 else 1 + i % 2], f"<turn {i}> \\( " + "word " * i) for i in range(40)]
    turns += [(2, 0, None, None), (2, 0, None, None), (None, None, "assistant", "</turn>\n")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 40)
    assert windows.where("conv_id = 1").count() > 5
    for r in chat.read_conversations(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        targets = "".join(t for role, t in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(targets), hashlib.sha256(targets.encode()).hexdigest())


def test_chat_windows_keep_their_limit(spark):
    # Invented chat turns: long ones after a history, and text without spaces.
    texts = {
        1: [("user", "word " * 20), ("assistant", "word " * 80)],
        2: [("system", "word " * 30), ("user", "word " * 70), ("assistant", "word " * 10), ("user", "word " * 60)],
        3: [("user", "漢字" * 30), ("assistant", "漢字" * 30), ("user", "f0" * 30), ("assistant", "QUJD" * 70)],
        4: [("system", "word " * 150), ("user", "hello"), ("assistant", "word " * 120), ("user", "bye"), ("assistant", "bye")],
    }
    turns = [(c, i, *t) for c, own in texts.items() for i, t in enumerate(own)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 40)
    long = [r for r in windows.collect() if chat.count_tokens(r["text"]) > 100]
    assert [(r["conv_id"], r["text"].count("<turn ")) for r in long] == [(4, 1), (4, 1)]
    assert {r["conv_id"]: r["n_turns"] for r in chat.read_conversations(windows).collect()} == {c: len(own) for c, own in texts.items()}


@pytest.mark.parametrize("fallback", [False, True])
def test_token_counts_equal_the_tokenizer(fallback):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [(p, -float(i % 4) - 1) for i, p in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "aba", "▁ab", "bb", "bab"])]
    spare = [(f"<0x{i:02X}>", -4.0) for i in range(256)] if fallback else []
    model = Tokenizer(models.Unigram([("<unk>", -4.0), *pieces, *spare], 0, byte_fallback=fallback))
    model.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter, rng = tokens.UnigramCounter(pieces, fallback), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("aabb é漢") for _ in range(rng.randint(0, 14)))
        assert counter.text(text) == len(model.encode(text, add_special_tokens=False).ids), text


def test_reordered_benchmark_passages_are_found(spark):
    item = "the quick brown fox jumps over a lazy dog while seven wizards hex nine quiet judges"
    w = item.split()
    texts = [f"start {item.upper()}! end", " ".join(w[8:] + ["gap"] + w[:8]), " ".join(w[:6]), None, "", " ".join(reversed(w))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r["coverage"] for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {0: 1.0, 1: 1.0}
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()) == [2, 3, 4, 5]


def longest_common_runs(document, item, least):
    """Words of ``item`` that are tiled, by trying every pair of places."""
    used = set(), set()
    while True:
        runs = []
        for i in range(len(item)):
            for d in range(len(document)):
                n = 0
                while (
                    i + n < len(item) and d + n < len(document) and item[i + n] == document[d + n]
                    and i + n not in used[0] and d + n not in used[1]
                ):
                    n += 1
                runs.append((-n, i, d))
        n, i, d = min(runs, default=(0, 0, 0))
        if -n < least:
            return len(used[0])
        used[0].update(range(i, i - n))
        used[1].update(range(d, d - n))


def test_tiling_matches_brute_force():
    rng = np.random.default_rng(12)
    covered = []
    for _ in range(150):
        item = rng.integers(0, 6, rng.integers(1, 25)).astype(np.uint64)
        pieces = np.array_split(item, 3)
        document = np.concatenate([pieces[k] for k in rng.permutation(3)] + [rng.integers(0, 6, 15).astype(np.uint64)])
        covered.append(decontamination.tile(document, item, 3))
        assert covered[-1] == longest_common_runs(document.tolist(), item.tolist(), 3)
    assert len(set(covered)) > 10


def test_secrets_match_plain_expressions(spark, tmp_path):
    # Texts put together at random for the test; no real credentials.
    rng = random.Random(9)
    parts = ["password", "Secret", "toKen", "api_key", "APIKEY", "ſecret", "=", ":", " ", '"', "'", "AKIA", "Z9" * 7, "Q", "0f" * 8, "ab", "é", "𝒳", "\n", "x/+_.-="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    rules = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 18),
        "hex": (r"[0-9a-f]+", 0, 0, 16),
    }
    want = {
        i: sorted(
            (m.start(), kind, m.end()) for kind, (pattern, flags, group, least) in rules.items()
            for m in re.finditer(pattern, text, flags) if len(m[group]) >= least
        )
        for i, text in enumerate(texts)
    }
    assert {kind for spans in want.values() for _, kind, _ in spans} == set(rules)
    found = secrets.scan_versions(spark.createDataFrame(list(enumerate(texts)), "path long, text string"), str(tmp_path / "ledger"))
    assert {r["path"]: sorted((f["start"], f["kind"], f["end"]) for f in r["findings"]) for r in found.collect()} == want


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(4)
    made = [(i, sentence(rng, 60) if i % 2 else "%% | ## " * rng.randint(5, 40)) for i in range(120)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60, 120))
    assert scores[500] == scores[501]
    assert quality.fit(docs, labels.where("false")).score(np.zeros((2, quality.TERMS), np.float32)).tolist() == [0.5, 0.5]

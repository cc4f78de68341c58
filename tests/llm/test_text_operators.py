"""Text operators against plain-Python versions on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from rosterkit.llm import (
    decontamination, languages, mixing, neighbours, quality, scoring, similar, substrings, token_counts, token_shards,
)

SCHEMA = "doc_id long, text string, lang string, score string"


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, repeated rows, nulls and blanks.

    The column ``score`` clashes with names that operators add.
    """
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, base = sentence(50), draw.choices(vocabulary, k=300)
    texts = [sentence(draw.randint(1, 120)) for _ in range(40)]
    texts += [f"{sentence(20)}\n{passage}\t{sentence(9)}" for _ in range(12)]
    for k in range(30):
        near = list(base)
        near[k * 9] = f"edit{k}"
        texts.append(" ".join(near))
    short = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts += [short, short + " end", short.upper(), "", "  \n ", "tiny", "tiny", "a   b \n \n c", "x" * 70_000, sentence(30_000)]
    out = [(k, t, "aa" if k % 2 else "bb", "x") for k, t in enumerate(texts)]
    return [*out, out[3], out[60], (None, None, None, None), (None, texts[5], None, None), (7, "another text of key seven", "aa", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(found):
    return sorted((tuple(r) for r in found), key=repr)


@pytest.mark.parametrize("common", [20_000, 2])
def test_repeated_windows_are_removed(docs, rows, nothing, common):
    size = 35
    windows = Counter(tuple(w[i : i + size]) for w in (words(r[1]) for r in rows) for i in range(len(w) - size + 1))
    want = []
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = {k for i in range(len(own) - size + 1) if windows[tuple(own[i : i + size])] > 1 for k in range(i, i + size)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        want.append((doc_id, len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    assert ordered(substrings.remove_repeats(docs, common=common).collect()) == ordered(want)
    assert substrings.remove_repeats(nothing).count() == 0


def test_components_link_all_similar_texts(docs, rows, nothing):
    def shingles(text):
        w = words(text.lower() if text else text)
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            first[g] = min(first.get(g, r[0]), r[0])
    want = [(r[0], len(s), first.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group)]
    found = similar.link_documents(docs)
    assert ordered(found.select("doc_id", "n_shingles", "component_id").collect()) == ordered(want)
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    blank = sum(not s for s in sets)
    assert kept.count() == blank + len({g for g, s in zip(group, sets) if s})
    assert similar.keep_one_of_each(nothing).count() == 0


def test_links_beside_a_more_connected_text_are_found(spark):
    # Made-up words: the last two of four texts are alike in more ways, but not like the first two.
    start = " ".join(f"w{k}" for k in range(12))
    texts = [f"{start} a", f"{start} b", f"{start} c d", f"{start} c e"]
    # A template shared by pairs of near copies; texts of different pairs are less alike.
    template = [f"t{k}" for k in range(200)]
    for k in range(150):
        own = template + [f"own{k}_{i}" for i in range(45)]
        texts += [" ".join(own), " ".join([*own, f"end{k}"])]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in similar.link_documents(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, **{k: k - k % 2 for k in range(4, len(texts))}}


def test_benchmark_items_are_found(spark, docs, rows, nothing):
    own = words(rows[45][1])
    items = [(1, b" ".join(own[20:60]).upper().decode()), (2, "not in any text at all"), (3, None), (4, "tiny"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = ordered((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert {d for d, i in leaks if i == 1} == {*range(40, 52)}
    assert {i for _, i in leaks} == {1, 4}
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len({d for d, _ in leaks})
    assert decontamination.find_leaks(nothing, benchmark).count() == 0


def test_token_counts_and_shards_match_the_tokenizer(docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    def ids(name, text):
        return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = ordered((r[0], len(ids("word_bpe_49k.json", r[1]))) for r in rows)
    for _ in range(2):  # the second run finds every count in the cache
        counted = token_counts.count_tokens(docs, path, f"{tmp_path}/cache", spacing_matters=False)
        assert ordered(counted.select("doc_id", "n_tokens").collect()) == want
    stored = docs.sparkSession.read.parquet(f"{tmp_path}/cache")
    assert stored.count() == stored.select("digest").distinct().count()

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_shards.write_shards(docs, f"{tmp_path}/shards", path, shards=4)
    at, want = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        own = [*ids("byte_bpe_50k.json", text), token_shards.END_ID]
        want.append((doc_id, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        at += len(own)
    assert ordered(token_shards.read_shards(manifest).collect()) == ordered(want)
    shard = token_shards.Shard(manifest.first()["folder"], 2)
    assert shard.find(np.array([10**12]))[1].tolist() == [0]
    assert token_shards.read_shards(token_shards.write_shards(nothing, f"{tmp_path}/none", path)).count() == 0


def test_scores_follow_exact_counts_and_add_up(docs, rows):
    from pyspark.sql import functions as F

    marked = docs.withColumn("held_out", F.lit(False)).drop("score")
    tokens = [[*words(r[1].lower() if r[1] else None), None] for r in rows]
    counts = Counter(t for own in tokens for t in own)
    n, v = sum(counts.values()), len(counts)
    want = [(r[0], len(t), n, round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 4)) for r, t in zip(rows, tokens)]
    found = scoring.score_texts(marked, marked).collect()
    assert ordered((r["doc_id"], r["n_tokens"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == ordered(want)
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in found)
    triples = np.random.default_rng(1).integers(0, 5, (scoring.CLASSES,) * 3)
    assert np.allclose((10.0 ** scoring.train(triples)).sum(axis=1), 1, atol=1e-3)


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {k: draw.normal(size=8).astype(np.float32).astype(float).tolist() for k in range(300)}
    vectors[40] = vectors[41] = vectors[42]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (3, vectors[3])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, k=6).collect()
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-float((np.array(vectors[q]) * vectors[c]).sum()), c) for c in vectors if c != q)[:6]
        want += [(q, rank, c, -s) for rank, (s, c) in enumerate(scores, 1)]
    assert ordered(r[:3] for r in found) == ordered(w[:3] for w in want)
    assert neighbours.nearest(table.where("vec_id = 901"), table).count() == 0


def test_long_and_uneven_vectors_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(5)
    vectors = {k: draw.normal(size=draw.choice([3, 2500])) + 2 for k in range(200)}
    table = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "vec_id long, embedding array<double>")
    # Small blocks, so that tiles are dealt to several groups and tasks.
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 40)
    found = neighbours.nearest(table.where("vec_id % 4 = 0"), table, k=5).collect()
    full = np.zeros((200, 2500))
    for k, v in vectors.items():
        full[k, : len(v)] = v
    products = full @ full.T
    np.fill_diagonal(products, -np.inf)
    want = [(q, rank, int(c)) for q in range(0, 200, 4) for rank, c in enumerate(np.argsort(-products[q])[:5], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_learnt_word_by_word_equal_those_of_whole_texts(name):
    """Texts of made-up pieces: marks, line breaks, special strings, rare letters and new words."""
    from tokenizers import Tokenizer

    from rosterkit.llm.encoding import Encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model, encoder, draw = Tokenizer.from_file(path), Encoder(path), random.Random(11)
    odd = ["", "\n", "a\nb", "\t", "<|endoftext|>", "</s>", "<unk>", "it's", "...", "!!\n", "\u2028", "\x85x", "é", "e\u0301", "東京", "🙂‍↔️", "\u00a0",
           "\x1c", "12,5", "Ċ", "Ġ", "▁", "[MASK]", "'re", "\r\n"]
    for _ in range(4000):
        pieces = [draw.choice(odd) if draw.random() < 0.2 else "".join(draw.choices("abcxyzÄ19-.,'", k=draw.randint(1, 7)))
                  for _ in range(draw.randint(0, 12))]
        text = " ".join(pieces)
        assert np.frombuffer(encoder.ids(text), encoder.dtype).tolist() == model.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("n", [1, 2, 63, 5000])
def test_every_key_has_a_slot_of_its_own(n):
    keys = np.random.default_rng(n).choice(10**9, n, replace=False).astype(np.int64) - 10**6
    function = token_shards.PerfectHash.build(keys)
    assert sorted(function.slots(keys)) == [*range(n)]
    # A single lookup gives the same slot as one among many.
    assert function.slots(keys[-1:])[0] == function.slots(keys)[-1]


def test_classifiers_learn_on_held_out_texts(spark):
    draw = random.Random(5)
    # Two invented languages with letters of their own, and shouted texts of poor quality.
    make = lambda letters, n: " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))
    rows = [(k, make("abcde" if k % 2 else "efghé", 40), "aa" if k % 2 else "bb", None) for k in range(200)]
    rows = [(k, t.upper() + " !!" if k % 5 == 0 else t, lang, s) for k, t, lang, s in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = spark.createDataFrame([(None, None, None, None), (1000, "123 !", "aa", "x"), (1001, "", None, None)], SCHEMA)
    models = languages.fit_languages(docs.where("doc_id < 120"))
    found = {r["doc_id"]: r for r in languages.predict_languages(docs.unionByName(odd), models).collect()}
    assert all(found[k]["lang_pred"] == ("aa" if k % 2 else "bb") for k in range(120, 200))
    assert {found[k]["lang_pred"] for k in (None, 1000, 1001)} == {"und"}
    labels = spark.createDataFrame([(k, int(k % 5 != 0)) for k in range(120)] + [(5, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_quality(docs.unionByName(odd), quality.fit_voters(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 != 0) for r in scored if r["doc_id"] is not None and 120 <= r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 203
    assert quality.fit_voters(docs, labels.where("false")) is None


def test_rates_meet_the_target_shares(spark, nothing):
    # Invented domains told apart by one word each.
    rows = [(k, f"common text {'fine' if k % 4 else 'bad'} number {k}", None, None) for k in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (999, "", None, None)], SCHEMA)
    labelled = spark.createDataFrame([(k, "good" if k % 4 else "poor") for k in range(100)], "doc_id long, domain string")
    mixed = mixing.mix(docs, labelled, {"good": 0.9, "poor": 0.1}).collect()
    tokens = [sum(r["n_tokens"] * r["rate"] * r["posterior"][i] for r in mixed) for i in (0, 1)]
    assert abs(tokens[0] / sum(tokens) - 0.9) < 0.01 and min(r["rate"] for r in mixed) >= 0
    scarce = mixing.mix(docs, labelled, {"good": 0.1, "poor": 0.9})
    tokens = [sum(r["n_tokens"] * r["rate"] * r["posterior"][i] for r in scarce.collect()) for i in (0, 1)]
    assert abs(tokens[1] / sum(tokens) - 0.9) < 0.01  # the first domain is thinned for the scarce one
    limited = mixing.mix(docs, labelled, {"good": 0.1, "poor": 0.9}, upper_limits=True).collect()
    assert all(0.9 < r["rate"] < 1.1 for r in limited)  # nothing to thin, and nothing is repeated
    drawn = mixing.draw(docs, labelled, {"good": 0.9, "poor": 0.1})
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} >= {k for k in range(200) if k % 4}
    thinned = {r["doc_id"] for r in mixing.draw(docs, labelled, {"good": 0.94, "poor": 0.06}).collect()}
    assert 0 < len(thinned & {*range(0, 200, 4)}) < 15  # about an eighth of 50 stay
    assert mixing.draw(nothing, labelled, {"good": 0.9, "poor": 0.1}).count() == 0

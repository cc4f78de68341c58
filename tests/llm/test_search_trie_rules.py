"""Lexical search, the conversation trie and the line rules against plain-Python versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rosterkit.llm import lexical_search, line_rules, prefix_trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# `score`, `rank` and `n_words` clash with names that the operators add.
DOCS = "doc_id long, text string, score string, rank string, n_words string"


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéÀ9", k=draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n)) + "."
    texts = [text(draw.randint(1, 90)) for _ in range(120)]
    texts += [text(9) + "\n" + texts[3] + "\n\n" + texts[3], "same words-here", "same words here", "Same, WORDS; here", "", None, " \n ", "-- !", text(20_000), "z" * 50_000]
    texts += ["one two three four five six seven eight nine ten " * 4]
    return [(k, t, "x", None, "y") for k, t in enumerate(texts)] + [(None, texts[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_search_equals_scoring_every_document(spark, docs, rows):
    items = [(k, " ".join(TERM.findall(rows[k][1])[:12]).upper() + " unheard") for k in range(0, 120, 7)]
    items += [(500, "same words here same"), (501, None), (502, "!?"), (503, "never seen"), (None, rows[5][1])]
    terms = [Counter(TERM.findall((r[1] or "").translate(TO_LOWER))) for r in rows]
    n, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    holders = Counter(t for own in terms for t in own)
    want = []
    for item, text in items:
        scores = []
        for row, own in zip(rows, terms):
            m = 25 + 75 * sum(own.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t in TERM.findall((text or "").translate(TO_LOWER)) if t in own
            )
            if score:
                scores.append((-score, row[0] is None, row[0] or 0))
        want += [(item, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(sorted(scores)[:10], 1)]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert ordered(lexical_search.search(docs, table).collect()) == ordered(want)
    assert lexical_search.search(docs.where("false"), table).count() == 0
    assert lexical_search.search(docs, table.where("item_id > 500")).count() == 0


def trie_of(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        own = [totals[c] for c in children[node]]
        totals[node] = (sum(leaves for leaves, _ in own) or 1, saved + sum(s for _, s in own))
    for node, own in members.items():
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield (min(own), len(node), parent, len(own), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard", [1000, 3])
def test_trie_equals_a_recursive_one(spark, shard):
    draw = random.Random(4)
    turns = [("user", "hello"), ("assistant", "héllo there"), ("user", ""), ("", "go on"), ("system", "x" * 3000)]
    conversations = {k: draw.choices(turns[:3] if k % 3 else turns, k=draw.randint(0, 6)) for k in range(-5, 200)}
    conversations |= {5000 + k: [turns[0], turns[1]] for k in range(300)}  # one large group of copies
    rows = [(k, at or None, role or None, text or None, "1") for k, own in conversations.items() for at, (role, text) in enumerate(own)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], "conv_id long, turn long, role string, text string, depth string")
    keys = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    assert ordered(prefix_trie.build_trie(table, keys, shard=shard).collect()) == ordered(trie_of(conversations))
    assert prefix_trie.build_trie(table.where("false")).count() == 0


def test_queue_spills_and_keeps_its_order():
    queue, draw = prefix_trie.SpillingQueue(limit=7), random.Random(1)
    messages = [(draw.randint(0, 9), k) for k in range(100)]
    for message in messages:
        queue.push(message)
    assert [m for key in range(10) for m in sorted(queue.pop_equal((key,)))] == sorted(messages)


def test_line_measures_and_verdicts(spark, docs, rows):
    found = {r["doc_id"]: r for r in line_rules.clean_lines(docs.where("doc_id IS NOT NULL")).collect()}
    for key, text, *_ in rows[:-2]:
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if times[run] > 1 for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        row = found[key]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert line_rules.clean_lines(docs).count() == len(rows)
    assert line_rules.clean_lines(docs.where("false")).count() == 0


def test_documents_losing_most_lines_are_rejected(spark):
    prose = lambda k: f"Sentence{k} has{k} a{k} few{k} plain{k} words{k} that{k} nobody{k} minds{k}."
    good = "\n".join(map(prose, range(4)))
    menu = "Home | News | Sport | Weather | Travel | Contact"
    texts = {1: f"{good}\n{menu}\nAll rights reserved.", 2: "\n".join([prose(1), *[f"{menu}{k} | {k}" for k in range(20)]]),
             3: " ".join(f"BUY{k}!!" for k in range(40)), 4: good}
    found = {r["doc_id"]: r for r in line_rules.clean_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert {k for k, r in found.items() if r["kept"]} == {1, 4}
    assert found[1]["text"] == found[4]["text"] == good

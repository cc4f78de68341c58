"""Properties checked on generated inputs against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators import responses

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("0123456789 -+().xabn/é_")), max_size=24)


def expected_phone(v):
    return "" if v is None else re.sub(r"[^0-9]", "", v)[-10:]


def expected_zip(v):
    return "" if v is None else re.sub(r"[^0-9]", "", v)[:5]


def expected_whole(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_normalizers_and_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        fx.normalize_phone("v").alias("p"), fx.normalize_zip("v").alias("z"),
        fx.parse_whole_number("v", "int").alias("n"),
    ).collect()
    assert [r["p"] for r in rows] == [expected_phone(v) for v in values]
    assert [r["z"] for r in rows] == [expected_zip(v) for v in values]
    assert [r["n"] for r in rows] == [expected_whole(v) for v in values]


ANSWER = st.one_of(st.none(), st.sampled_from(["", "a", "b", " c ", "longer answer", "😀"]))
QUESTION = st.sampled_from(["Why", "Notes", "A question longer than twenty chars", "¿Cómo?"])


def python_collapse(rows):
    """Collapse one person's rows: first row's answer, then ', ' + each later non-blank one."""
    rows = sorted(rows, key=lambda r: r[0])
    first_seq = rows[0][0]
    out = {}
    for seq, answers in rows:
        for pos, q, a in answers:
            a = a or ""
            if pos not in out:
                out[pos] = [q, None, []]
            if seq == first_seq:
                out[pos][1] = a
            elif a != "":
                out[pos][2].append(a)
    return [(pos, q, (head or "") + "".join(", " + x for x in later)) for pos, (q, head, later) in sorted(out.items())]


def python_digest(fixed_filled, answers):
    cells = fixed_filled + sum(1 for _, _, a in answers if a != "")
    if cells > config.DIGEST_MAX_CELLS:
        return config.OVERFLOW_NOTICE
    return "".join(f"{q[:20]}: {a}\n" for _, q, a in answers if a != "")


@SETTINGS
@given(st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=50),
        st.lists(st.tuples(st.integers(min_value=7, max_value=20), QUESTION, ANSWER), max_size=8,
                 unique_by=lambda x: x[0]),
    ),
    min_size=1, max_size=5, unique_by=lambda x: x[0],
))
def test_collapse_and_digest_match_python(spark, person_rows):
    questions = {}
    rows = []
    for seq, answers in person_rows:
        # One tab has one header per column: reuse the first question text seen for a position.
        fixed = [(p, questions.setdefault(p, q), a) for p, q, a in answers]
        rows.append(("H", "Interest Form", seq, "", "", "", "p@x", "", "", "",
                     [{"pos": p, "question": q, "answer": a} for p, q, a in fixed]))
    df = spark.createDataFrame(
        rows,
        "hub string, channel string, row_seq bigint, date_joined string, first_name string, "
        "last_name string, email string, phone string, zipcode string, birthyear string, "
        "answers array<struct<pos:int,question:string,answer:string>>",
    )
    collapsed = responses.collapse_responses(df)
    got = [(a["pos"], a["question"], a["answer"]) for a in collapsed.collect()[0]["answers"]]
    want = python_collapse([(s, [(p, questions[p], a) for p, _, a in ans]) for s, ans in person_rows])
    assert got == want
    digest = responses.response_digest(collapsed).collect()[0]["digest"]
    assert digest == python_digest(1, want)

"""Document rates that bring a corpus to target domain weights.

A document belongs to every domain in part.  A classifier learnt from a table of labelled
documents gives each document a posterior for each domain; a document's tokens count
towards every domain by these shares.  Projected Newton steps then fit one nonnegative
rate per document, so that the expected token totals of the domains match their targets.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import documents, save

# Wanted shares of tokens.  Documents are "poor" or "toxic" as the label table says, else "good".
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}

# Labelled documents that the classifier learns from, the first in hash order of their keys.
LABELLED = 8000
# Words that the classifier looks at: those that tell most about the domain.
MODEL_WORDS = 1000
BUCKETS = 256
# How much more often than usual a word must occur in some domain.
LIFT = 2.5
# Posteriors are kept to this many decimals, so that equal ones can be added up together.  What
# rounding leaves over goes to the largest share.
DECIMALS = 3
STEPS = 25
# How far a domain's total may be from its target, as a part of the target.
TOLERANCE = 0.002
# Rates this close to one or more whole copies are rounded when the mixture is drawn.
WHOLE = 0.05

_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def words_of(text: Column) -> Column:
    """The words of a text as they are written; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def label_domain() -> Column:
    """Domain of a row of the label table (``quality``, ``toxic``)."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good")


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the label table."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label_domain().alias("domain"))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> list[dict]:
    """Words that tell the domains apart, with the log-odds that a text of each domain has them.

    ``labelled`` has ``doc_id`` and ``domain``.  The first row is no word: it holds the
    score of a text with none of the words.  Domains without labelled documents keep a small share.
    """
    k = len(domains)
    chosen = (
        labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
        .groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    )
    # The chosen labels are bounded by LABELLED.
    present = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "domain", F.explode(F.array_append(F.array_distinct(words_of(F.col("text"))), F.lit(""))).alias("word")
    )
    sums = [F.sum((F.col("domain") == d).cast("double")).alias(f"n{i}") for i, d in enumerate(domains)]
    counts = save(present.groupBy("word").agg(*sums), "domain_words")
    # The empty word stands for the documents themselves.
    totals = counts.where("word = ''").first()
    sizes = [totals[f"n{i}"] if totals else 0.0 for i in range(k)]
    everything = sum(sizes) + k
    shares = [(F.col(f"n{i}") + 0.5 * F.col("all") / everything) / (sizes[i] + 1) for i in range(k)]
    told = sum(F.col(f"n{i}") * F.log(shares[i] * everything / F.col("all")) for i in range(k))
    best = (
        counts.where("word <> ''").withColumn("all", sum(F.col(f"n{i}") for i in range(k))).where("all >= 5")
        # Long texts have more of all words; only a word well above its usual share tells something.
        .where(F.greatest(*shares) * everything >= LIFT * F.col("all"))
        .select("word", told.alias("told"), F.array(*(F.least(s, F.lit(0.95)) for s in shares)).alias("shares"))
        .orderBy(F.desc("told"), "word").limit(MODEL_WORDS).collect()
    )
    # The score of a text without any of the words; each word found turns its part around.
    prior = [log((size + 1) / everything) + sum(log(1 - r["shares"][i]) for r in best) for i, size in enumerate(sizes)]
    return [{"word": "", "odds": prior}, *({"word": r["word"], "odds": [log(p / (1 - p)) for p in r["shares"]]} for r in best)]


def _constant(value: list, kind: str) -> Column:
    """A nested list as one constant of the plan, rather than a literal for each element."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def posteriors(words: Column, model: list[dict]) -> Column:
    """Array of each domain's share in a text, from its distinct words."""
    prior, *rows = (r["odds"] for r in model)
    if not rows:
        scores = F.lit(prior)
    else:
        # The model's words by hash bucket, so that one is found among a few.
        names, odds = [[""] for _ in range(BUCKETS)], [[prior] for _ in range(BUCKETS)]
        for r in model[1:]:
            names[zlib.crc32(r["word"].encode()) % BUCKETS].append(r["word"])
            odds[zlib.crc32(r["word"].encode()) % BUCKETS].append(r["odds"])

        def add(total: Column, word: Column) -> Column:
            bucket = (F.crc32(word.cast("binary")) % BUCKETS + 1).cast("int")
            place = F.array_position(F.element_at(_constant(names, "array<array<string>>"), bucket), word).cast("int")
            own = F.element_at(F.element_at(_constant(odds, "array<array<array<double>>>"), bucket), place)
            return F.zip_with(total, own, lambda a, b: a + b)

        known = F.array_intersect(words, _constant([r["word"] for r in model[1:]], "array<string>"))
        scores = F.aggregate(known, F.lit(prior), add)
    weights = _let(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    domains = range(len(prior))
    rounded = _let(weights, lambda w: F.transform(w, lambda x: F.round(x / sum(w[i] for i in domains), DECIMALS)))
    return _let(rounded, lambda p: F.transform(p, lambda x, at: F.when(
        at + 1 == F.array_position(p, F.array_max(p)), F.round(x + 1 - sum(p[i] for i in domains), DECIMALS)
    ).otherwise(x)))


def add_posteriors(docs: DataFrame, model: list[dict]) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``posterior`` (one share for each domain)."""
    found = _let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_tokens"), posteriors(w, model).alias("posterior")
    ))
    return docs.withColumn("_found", found).withColumns(
        {"n_tokens": F.col("_found.n_tokens"), "posterior": F.col("_found.posterior")}
    ).drop("_found")


def rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after the given steps, never below zero; it starts from one."""
    if not steps:
        return F.lit(1.0)

    def move(state: Column, step: Column) -> Column:
        along = sum(state["p"][i] * step[i] for i in range(len(steps[0])))
        return F.struct(F.greatest(F.lit(0.0), state["rate"] + along).alias("rate"), state["p"].alias("p"))

    moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    # The posterior is part of the state, so that it is worked out once and not at every step.
    start = F.struct(F.lit(1.0).alias("rate"), posterior.alias("p"))
    return F.aggregate(moves, start, move, lambda state: state["rate"])


def target_totals(own: list[float], shares: list[float], upper_limits: bool) -> list[float]:
    """Tokens wanted of each domain, from the tokens that it has and the shares asked for.

    The total is the largest for which no domain needs more tokens than it has.  With
    ``upper_limits`` the first domain keeps all of its tokens and the others at most their
    share beside it: a scarce domain keeps what it has, and the first one is not thinned for it.
    """
    if upper_limits:
        return [min(o, s * own[0] / shares[0]) for o, s in zip(own, shares)]
    total = min((o / s for o, s in zip(own, shares) if o and s), default=0.0)
    return [s * total if o else 0.0 for o, s in zip(own, shares)]


def fit_rates(members: DataFrame, shares: list[float], upper_limits: bool = False) -> list[list[float]]:
    """Steps that bring the domains' expected token totals to their ``target_totals``.

    ``members`` has ``n_tokens`` and ``posterior``.  Each step solves for the totals as if no rate
    fell below zero, so a few are enough.  A domain that no document belongs to is left out.
    """
    k = len(shares)
    # Documents with equal posteriors move together: their number is bounded by DECIMALS.
    cells = save(members.groupBy("posterior").agg(F.sum("n_tokens").cast("double").alias("n")), "cells")
    p = [F.col("posterior")[i] for i in range(k)]
    moving = F.when(F.col("r") > 0, F.col("n")).otherwise(0.0)
    steps: list[list[float]] = []
    targets = None
    for _ in range(STEPS):
        now = [float(t or 0) for t in cells.withColumn("r", rate(F.col("posterior"), steps)).agg(
            *(F.sum(F.col("n") * F.col("r") * p[i]) for i in range(k)),
            *(F.sum(moving * p[i] * p[j]) for i in range(k) for j in range(k)),
        ).first()]
        totals, slopes = now[:k], np.reshape(now[k:], (k, k))
        if targets is None:
            targets = target_totals(totals, shares, upper_limits)
            least = TOLERANCE * sum(targets) / 100
        off = [t - n for t, n in zip(targets, totals)]
        if all(abs(x) <= max(TOLERANCE * t, least) for x, t in zip(off, targets)):
            break
        steps.append(np.linalg.lstsq(slopes, np.array(off), rcond=1e-9)[0].tolist())
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], upper_limits: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, ``posterior`` and ``rate``, the expected copies in the mixture.

    ``upper_limits`` is that of ``target_totals``.  Null and empty texts have no tokens; they get
    posteriors and a rate like any other text and add to no total.  Repeated rows get equal
    rates.  An empty table stays empty.
    """
    domains = list(targets)
    model = fit_domains(docs, labelled, domains)
    members = add_posteriors(docs, model)
    steps = fit_rates(members.select("n_tokens", "posterior"), [targets[d] for d in domains], upper_limits)
    return members.withColumn("rate", rate(F.col("posterior"), steps))


def draw(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], upper_limits: bool = False) -> DataFrame:
    """The mixture itself: each row of ``docs`` as many times as its rate says.

    Rates close to one or more whole copies are rounded to them, so that a document of a domain
    that is not thinned always stays.  Other rates are rounded up or down by a hash of the
    row, in proportion to their fraction, so that a domain far above its target keeps a few
    documents; drawing again gives the same rows.
    """
    whole = F.round("rate")
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    copies = F.when((whole >= 1) & (F.abs(F.col("rate") - whole) <= WHOLE), whole).otherwise(F.floor(F.col("rate") + part))
    # Whole rows travel as one column, whatever the names of their own.
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    mixed = mix(packed, labelled, targets, upper_limits).withColumn("copies", copies.cast("int"))
    # No copies, no row: a filter would be pushed below the rates and work them out again.
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate, tokens and domain posteriors of every document."""
    labelled = labelled_domains(spark, data_dir)
    docs = documents(spark, data_dir)
    domains = list(TARGETS)
    members = save(
        add_posteriors(docs.select("doc_id", "text"), fit_domains(docs, labelled, domains)).drop("text"), "members"
    )
    steps = fit_rates(members, [TARGETS[d] for d in domains])
    shares = [F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(domains)]
    return members.select("doc_id", "n_tokens", *shares, rate(F.col("posterior"), steps).alias("rate"))

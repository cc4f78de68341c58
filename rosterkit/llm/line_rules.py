"""Document quality by rules on lines: clean each text line by line, then judge what is left.

Every line is tested for missing or excessive punctuation, for navigation (menus, link
lists) and for boilerplate (licences, cookie notices).  Lines that fail are removed.  A
document is rejected when too much of its text went with them, or when the whole text
breaks a basic rule (too short, too much repetition).

Everything is built from column expressions: a row is judged on its own, without shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import documents

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Basic rules for whole texts.
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# A document is rejected when its removed lines held more than this share of its word characters.
MAX_LOST = 0.5

# A line shorter than this has to end like a sentence; longer ones may be cut off.
SENTENCE_WORDS = 8
SENTENCE_END = r"""[.!?:;…。！？।؟]["'”’»)\]]*\s*$"""
END_CHARS = 12
# Words with two or more marks in a row ("WOW!!", "buy***"), and words in capitals.
MARKED_WORD = r"[!?*#$%&~^=_]{2,}"
CAPITAL_WORD = r"(?<!\p{L})\p{Lu}{2,}(?!\p{L})"
MAX_MARKED = 0.3
MAX_CAPITALS = 0.6
# Separators between the entries of a menu or a breadcrumb trail.
SEPARATOR = r"\s[|»›>•·/]\s"
MAX_SEPARATORS = 0.2
# Phrases that mark a line as boilerplate in any document.
BOILERPLATE = [
    "all rights reserved", "licensed under", "general public license", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "uses cookies", "use cookies", "enable javascript", "subscribe to our",
    "sign up for our newsletter", "click here", "lorem ipsum", "alle rechte vorbehalten", "tous droits réservés",
    "todos los derechos reservados",
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often and in whatever loop it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many of the array's words lie in a run of ``width`` words that occurs twice or more.

    Runs are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """

    def keys(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width)))
        )

    def is_repeated(runs: Column) -> Callable[[Column, Column], Column]:
        return lambda run, i: (run["key"] == F.get(runs, i - 1)["key"]) | (run["key"] == F.get(runs, i + 1)["key"])

    def extend(seen: Column, start: Column) -> Column:
        end = (start + width).cast("int")
        return F.struct((seen["n"] + end - F.greatest(start, seen["end"])).cast("int").alias("n"), end.alias("end"))

    def covered(found: Column) -> Column:
        runs = F.sort_array(F.transform(found, lambda key, i: F.struct(key.alias("key"), i.alias("start"))))
        starts = _with(runs, lambda r: F.transform(F.filter(r, is_repeated(r)), lambda run: run["start"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(starts), none, extend, lambda seen: seen["n"])

    found = _with(F.transform(words, lambda word: F.xxhash64(word)), keys)
    repeated = _with(found, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(0))
    return F.when(F.size(words) > width, repeated).otherwise(0)


def _length(text: Column) -> Column:
    """Code points in the words of a text."""
    return F.length(F.translate(text, SPACES, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads like text rather than noise, a menu or boilerplate; blank lines do."""

    def judge(words: Column) -> Column:
        punctuation = (
            ((words >= SENTENCE_WORDS) | F.substring(line, -END_CHARS, END_CHARS).rlike(SENTENCE_END))
            & (F.regexp_count(line, F.lit(MARKED_WORD)) <= MAX_MARKED * words)
            & ((F.regexp_count(line, F.lit(CAPITAL_WORD)) <= MAX_CAPITALS * words) | (words < SENTENCE_WORDS))
        )
        navigation = F.regexp_count(line, F.lit(SEPARATOR)) > MAX_SEPARATORS * words
        boilerplate = _with(F.lower(line), lambda low: reduce(or_, (low.contains(phrase) for phrase in BOILERPLATE)))
        return (words == 0) | (punctuation & ~navigation & ~boilerplate)

    return _with(F.regexp_count(line, F.lit(WORD)), judge)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Each row's ``text`` without the lines that fail, its measures, and whether it is ``kept``.

    Returns ``doc_id``, ``text`` (the lines that passed), the measures of the whole text
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (a basic rule is broken), ``lost`` (share of word characters in removed
    lines) and ``kept``.  Null and blank texts have no words and fail the basic rules.  Every
    row gives one row, repeated rows alike; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = docs.select(
        "doc_id",
        F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n").alias("text"),
        _with(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")),
        ).alias("words"),
        _length(text).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
    )
    measured = measured.select(
        "doc_id", "text", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.when(F.col("word_chars") > 0, 1 - _length(F.col("text")) / F.col("word_chars")).otherwise(0.0).alias("lost"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= MAX_LOST))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

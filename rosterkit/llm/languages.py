"""Language of a text from character models, one per language.

Each language has an interpolated Kneser-Ney model over four characters.  The n-grams of
all languages lie in one sorted array of hash codes with their log-probability in every
language, so one binary search per character serves all models.  The language with the
lowest cross-entropy per character wins; a text that fits even the winner much worse than
its training texts do is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.tables import BLOCK_BYTES, documents, fold

ORDER = 4
CHAR_BITS = 16
# Training texts of one language, the first in hash order of their keys.
TEXTS_PER_LANGUAGE = 1000
# N-grams of all languages together: bounds the broadcast model.  Each language keeps an equal
# number of its own, the most frequent ones.
MAX_NGRAMS = 1_000_000
DISCOUNT = 0.75
# Characters that count as independent evidence when cross-entropies become a score.
EVIDENCE = 20
# A text is rejected when its cross-entropy exceeds this quantile of the training texts'.
REJECT_QUANTILE = 0.999
UNDETERMINED = "und"


def _letter_table() -> np.ndarray:
    """Lower-case letters of the basic plane; everything else is a space."""
    table = np.full(1 << CHAR_BITS, ord(" "), np.uint64)
    for c in range(1 << CHAR_BITS):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_LETTERS = _letter_table()


def letters(text: str) -> np.ndarray:
    """The text's letters in lower case, with one space between and around runs of them.

    Letters beyond the basic plane are folded into its private codes, which are no letters.
    Empty if there is no letter.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = _LETTERS[points & 0xFFFF]
    for k in np.flatnonzero(points > 0xFFFF):
        out[k] = 0xE000 | points[k] & 0xFFF if chr(points[k]).isalpha() else ord(" ")
    out = np.concatenate([[np.uint64(32)], out, [np.uint64(32)]])
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != 32) | (out[:-1] != 32)
    out = out[keep]
    return out if len(out) > 1 else out[:0]


def ngrams(chars: np.ndarray) -> np.ndarray:
    """Codes of all runs of ``ORDER`` characters, the text led by spaces."""
    if not len(chars):
        return chars
    padded = np.concatenate([np.full(ORDER - 2, 32, np.uint64), chars])
    out = np.zeros(len(padded) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        out = out << np.uint64(CHAR_BITS) | padded[k : len(padded) - ORDER + 1 + k]
    return out


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in ``sorted_keys`` and whether they are there."""
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


@dataclass
class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, by n-gram length."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    alphabet: int

    @classmethod
    def fit(cls, codes: np.ndarray, counts: np.ndarray, alphabet: int) -> KneserNey:
        """From sorted full-length n-gram codes and their counts.

        Shorter n-grams count the different characters seen before them.
        """
        levels = []
        for length in range(ORDER, 0, -1):
            contexts, of, kinds = np.unique(codes >> np.uint64(CHAR_BITS), return_inverse=True, return_counts=True)
            totals = np.bincount(of, weights=counts)
            levels.append((codes, (counts - DISCOUNT) / totals[of], contexts, DISCOUNT * kinds / totals))
            shorter = np.uint64((1 << CHAR_BITS * (length - 1)) - 1)
            codes, counts = np.unique(codes & shorter, return_counts=True)
        return cls(levels, alphabet)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each n-gram's last character given those before it."""
        total, weight = np.zeros(len(codes)), np.ones(len(codes))
        for k, (keys, share, contexts, rest) in enumerate(self.levels):
            codes = codes & np.uint64((1 << CHAR_BITS * (ORDER - k)) - 1)
            at, seen = _find(keys, codes)
            total += weight * np.where(seen, share[at], 0)
            at, seen = _find(contexts, codes >> np.uint64(CHAR_BITS))
            weight *= np.where(seen, rest[at], 1)
        return np.log(total + weight / self.alphabet)


@dataclass
class LanguageModels:
    """All languages' models, and their log-probabilities of every known n-gram."""

    names: list[str]
    models: list[KneserNey]
    codes: np.ndarray
    table: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """From each language's n-gram codes and counts."""
        names = sorted(counts)
        codes = np.unique(np.concatenate([counts[n][0] for n in names]))
        alphabet = len(np.unique(codes & np.uint64(0xFFFF))) + 1
        models = []
        for name in names:
            order = np.argsort(counts[name][0])
            models.append(KneserNey.fit(counts[name][0][order], counts[name][1][order], alphabet))
        table = np.stack([m.log_probabilities(codes) for m in models], axis=1).astype(np.float32)
        return cls(names, models, codes, table, np.full(len(names), np.inf))

    def cross_entropies(self, text: str) -> np.ndarray | None:
        """Mean negative log-probability per character in each language; None without letters."""
        codes = ngrams(letters(text))
        if not len(codes):
            return None
        total = np.zeros(len(self.names))
        for i in range(0, len(codes), BLOCK_BYTES):
            part = codes[i : i + BLOCK_BYTES]
            at, seen = _find(self.codes, part)
            total += self.table[at[seen]].sum(axis=0, dtype=np.float64)
            if not seen.all():
                total += [m.log_probabilities(part[~seen]).sum() for m in self.models]
        return -total / len(codes)

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, score, cross-entropy and whether the text is rejected."""
        entropy = self.cross_entropies(text or "")
        if entropy is None:
            return UNDETERMINED, 0.0, None, True
        best = int(np.argmin(entropy))
        score = 1 / np.exp((entropy[best] - entropy) * min(len(text), EVIDENCE)).sum()
        return self.names[best], float(score), float(entropy[best]), bool(entropy[best] > self.limits[best])


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, max_ngrams: int = MAX_NGRAMS) -> LanguageModels | None:
    """Models from at most ``per_language`` texts of each non-null ``lang``; None without any."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
        .select("doc_id", "lang").distinct()
    )
    # Bounded by the number of languages times `per_language`.
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes, n = np.unique(ngrams(letters(text or "")), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)],
                    ["lang", "code", "n"],
                )

    languages = chosen.select("lang").distinct().count()
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    counted = (
        sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(most)).where(F.col("place") <= -(-max_ngrams // max(languages, 1)))
        .select("lang", "code", "n").toPandas()
    )
    if counted.empty:
        return None
    models = LanguageModels.fit({
        str(lang): (rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        for lang, rows in counted.groupby("lang")
    })
    limits = (
        predict_languages(sample.select("doc_id", "text"), models).groupBy("lang_pred")
        .agg(F.percentile("cross_entropy", F.lit(REJECT_QUANTILE)).alias("limit")).collect()
    )
    found = {r["lang_pred"]: r["limit"] for r in limits}
    models.limits = np.array([found.get(n) or np.inf for n in models.names])
    return models


def predict_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id`` with ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` of each row.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, and
    everywhere when no language was learnt.  Other texts always get the nearest language;
    ``rejected`` says that even this one fits badly.  Equal cross-entropies go to the
    alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                shared.value.predict(t.as_py()) if shared.value else (UNDETERMINED, 0.0, None, True)
                for t in batch.column("text")
            ]
            columns = list(zip(*found)) or [(), (), (), ()]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, kinds)],
                ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the keys is held out from learning."""
    docs = documents(spark, data_dir)
    models = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return predict_languages(docs, models).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected"
    )

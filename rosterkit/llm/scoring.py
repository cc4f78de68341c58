"""Log-probability of texts under a log-bilinear language model of the corpus.

The model predicts the class of each token from the two classes before it, and the token
from its class.  The most frequent words are classes of their own; all other words are
grouped by their endings.  A class predictor is a log-bilinear network: the vectors of the
context classes, each turned by a matrix for its position, add up to a prediction that is
multiplied with the vector of every class.  It is trained in numpy by telling observed
classes from noise, and normalised over all classes by matrix products.

Word counts cover all training texts.  Frequent words are counted from a table that every
task holds; the others travel as 64-bit hashes to be joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import blocks, documents, fold, save, utf8
from rosterkit.llm.words import Words, hash_words

# Classes: the end of a text, frequent words of their own, and groups of endings.
CLASSES = 128
OWN_CLASS = 79
ENDINGS = CLASSES - OWN_CLASS - 1
END = np.uint64(0)  # stands for the end of a text among word hashes

# Words whose counts every task holds.
FREQUENT = 65_536

DIMENSIONS = 24
NOISE = 8
TRAINING_STEPS = 1500
BATCH = 1024
LEARNING_RATE = 0.05

SCORED_SCHEMA = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
)


def endings(words: Words) -> np.ndarray:
    """Group of each word by its last two bytes, with A-Z in lower case."""
    last = words.buffer[words.ends - 1].astype(np.uint32) | 0x20
    before = words.buffer[np.maximum(words.ends - 2, words.starts)].astype(np.uint32) | 0x20
    return ((last * 31 + before) * np.uint32(2654435761) >> np.uint32(16)) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and count ``n`` of every token of ``texts``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_texts = utf8(batch.column("text"))
            for i, j in blocks(all_texts, 16 << 20):
                words = hash_words(all_texts[i:j], fold_case=True)
                found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                group = endings(words)[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found, END).view(np.int64)), pa.array(np.append(group, 0).astype(np.int32)),
                     pa.array(np.append(n, j - i))],
                    ["word", "ending", "n"],
                )

    counted = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts and classes, and what is left in each ending group."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    kinds: int
    group_tokens: np.ndarray
    group_kinds: np.ndarray

    @classmethod
    def fit(cls, counts: DataFrame) -> Vocabulary:
        """From the table of all word counts."""
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
        hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
        classes = 1 + OWN_CLASS + top["ending"].to_numpy(np.int64)
        own = np.flatnonzero(hashes != END)[:OWN_CLASS]
        classes[own] = 1 + np.arange(len(own))
        classes[hashes == END] = 0
        groups = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
        group_tokens, group_kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for g in groups:
            group_tokens[g["ending"]], group_kinds[g["ending"]] = g["n"], g["kinds"]
        alone = classes <= OWN_CLASS
        tokens, kinds = int(group_tokens.sum()), int(group_kinds.sum())
        np.subtract.at(group_tokens, top["ending"].to_numpy()[alone], n[alone])
        np.subtract.at(group_kinds, top["ending"].to_numpy()[alone], 1)
        order = np.argsort(hashes)
        return cls(hashes[order], n[order], classes[order], tokens, kinds, group_tokens, group_kinds)

    def look_up(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not frequent) and class of each word."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), 1 + OWN_CLASS + groups
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, self.classes[at], 1 + OWN_CLASS + groups)

    def class_cost(self) -> np.ndarray:
        """Per class, the logarithm that turns ``count + 0.5`` into a share of the class.

        A group keeps half a count for words never seen; a word of its own has no choice.
        """
        return np.append(np.zeros(1 + OWN_CLASS), np.log10(self.group_tokens + 0.5 * (self.group_kinds + 1)))


def class_triples(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each two classes, over all of ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            all_texts = utf8(batch.column("text"))
            for i, j in blocks(all_texts):
                words = hash_words(all_texts[i:j], fold_case=True)
                classes, _, _ = _token_classes(words, shared.value)
                codes = _triples(classes)
                total += np.bincount(codes, minlength=len(total))
        seen = np.flatnonzero(total)
        for k in range(0, len(seen), 100_000):
            part = seen[k : k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["triple", "n"])

    rows = (
        texts.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
        .toPandas()  # at most CLASSES ** 3 rows
    )
    out = np.zeros(CLASSES**3, np.float64)
    out[rows["triple"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return out.reshape(CLASSES, CLASSES, CLASSES)


def _token_classes(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens with one end after each text, the words' counts, and the ends' places."""
    counts, classes = vocabulary.look_up(words.hashes, endings(words))
    return np.insert(classes, words.first[1:], 0), counts, words.first[1:] + np.arange(len(words.first) - 1)


def _triples(classes: np.ndarray) -> np.ndarray:
    """Each class with the two before it; a text starts as if after two ends."""
    one = np.concatenate([[0], classes[:-1]])
    two = np.concatenate([[0, 0], classes[:-2]])[: len(classes)]
    two[one == 0] = 0
    return (two * CLASSES + one) * CLASSES + classes


def train(triples: np.ndarray) -> np.ndarray:
    """Log10-probability of each class after each two classes, by noise-contrastive estimation.

    Batches of observed triples and noise classes are drawn in proportion to the counts.
    """
    draw = np.random.default_rng(7)
    share = triples.sum(axis=(0, 1))
    if not share.sum():
        return np.full((CLASSES**2, CLASSES), -np.log10(CLASSES), np.float32)
    noise = (share + 1) / (share + 1).sum()
    steps = np.cumsum(triples.ravel())
    context = draw.normal(0, 0.1, (CLASSES, DIMENSIONS))
    turns = np.stack([np.eye(DIMENSIONS)] * 2)
    target = draw.normal(0, 0.1, (CLASSES, DIMENSIONS))
    bias = np.log(noise)
    weights = [context, turns, target, bias]
    squares = [np.full_like(w, 1e-6) for w in weights]
    noise_steps = np.cumsum(noise)
    for step in range(TRAINING_STEPS):
        codes = np.searchsorted(steps, draw.random(BATCH) * steps[-1], side="right")
        two, one, word = codes // CLASSES**2, codes // CLASSES % CLASSES, codes % CLASSES
        other = np.minimum(np.searchsorted(noise_steps, draw.random((BATCH, NOISE))), CLASSES - 1)
        shown = np.column_stack([word, other])
        before = np.stack([context[one], context[two]])
        predicted = before[0] @ turns[0] + before[1] @ turns[1]
        logits = np.einsum("bd,bkd->bk", predicted, target[shown]) + bias[shown] - np.log(NOISE * noise[shown])
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        error[:, 0] -= 1
        error /= BATCH
        back = np.einsum("bk,bkd->bd", error, target[shown])
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], one, back @ turns[0].T)
        np.add.at(slopes[0], two, back @ turns[1].T)
        slopes[1] = np.einsum("pbi,bj->pij", before, back)
        # Sums over equal classes as one product with an indicator matrix.
        spread = np.zeros((BATCH, CLASSES))
        np.add.at(spread, (np.arange(BATCH)[:, None], shown), error)
        slopes[2], slopes[3] = spread.T @ predicted, spread.sum(axis=0)
        rate = LEARNING_RATE * (1 - 0.9 * step / TRAINING_STEPS)
        for w, s, g in zip(weights, squares, slopes):
            s *= 0.99
            s += 0.01 * g * g
            w -= rate * g / (np.sqrt(s) + 1e-6) * 0.2
    first, second = context @ turns[0], context @ turns[1]
    predicted = (second[:, None, :] + first[None, :, :]).reshape(-1, DIMENSIONS)
    logits = predicted @ target.T + bias
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return (logits / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Token counts and log10-probabilities of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; ``training`` has ``text``.  Words have A-Z in
    lower case; a null or empty text is one token, its end.  Repeated rows are scored alike.
    ``base_score`` uses smoothed word counts alone, ``score`` the model; both give words that
    were never seen a share.  Without training texts all known counts are zero.
    """
    spark = docs.sparkSession
    counts = save(count_words(training), "word_counts")
    vocabulary = Vocabulary.fit(counts)
    table = train(class_triples(training, vocabulary))
    shared = spark.sparkContext.broadcast((vocabulary, table))
    whole = np.log10(vocabulary.tokens + 0.5 * (vocabulary.kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shared.value
        flat, cost = table.ravel(), vocabulary.class_cost()
        end = int(vocabulary.counts[vocabulary.hashes == END].sum())
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            all_texts = utf8(batch.column("text"))
            for i, j in blocks(all_texts):
                words = hash_words(all_texts[i:j], fold_case=True)
                classes, n, ends = _token_classes(words, vocabulary)
                n = np.insert(n, words.first[1:], end)
                starts = np.append(0, ends[:-1] + 1)
                rare = n == 0
                rare[ends] = False
                share = np.where(rare, 0, np.log10(n + 0.5))
                grouped = classes > OWN_CLASS
                model = flat[_triples(classes)] - cost[classes] + np.where(grouped, share, 0)
                per_text = [np.add.reduceat(x, starts) for x in (np.ones(len(n), np.int64), (n > 0).astype(np.int64), share, model)]
                hashes = np.insert(words.hashes, words.first[1:], END)[rare].view(np.int64)
                offsets = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int32), starts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(j - i)), batch.column("doc_id")[i:j], batch.column("held_out")[i:j],
                     *map(pa.array, per_text), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
                )
                row += j - i

    scored = save(docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(score, SCORED_SCHEMA), "scored")
    # Rare words: the same logarithm of the count enters both scores.
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(
            F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_share")
        )
    )
    more = F.coalesce("rare_share", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the keys is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out")))

"""Score texts with a log-bilinear neural language model that is learned from the corpus.

The model predicts units: each of the most frequent words is one, and all other words share
units by their last two letters, which tell much about language and part of speech.  A word's
probability is that of its unit, given the words before, times its share of the unit.

Spark counts, over all texts to learn from, how often each unit follows each other one at
distance one and two.  These tables have a fixed size and hold all that the model needs, so
noise-contrastive estimation runs on them with numpy, with the expected noise instead of drawn
samples.  One matrix product for each distance then gives all normalised probabilities.

Word counts grow with the corpus and are never gathered.  The most frequent words, a bounded
number, are sent to the tasks.  The others are rare by definition, so they are joined by key
without a hot one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm import word_hashes
from kestrel.llm.storage import stored
from kestrel.session import new_run_dir

#: Units for single words (the first is the end of a text), and units for endings.
WORDS, ENDINGS = 512, 512
UNITS = WORDS + ENDINGS
#: Weights of the predictions from one and from two words back.
DISTANCES = (0.6, 0.4)
#: At most this many words are sent to the tasks with their counts.
FREQUENT = 1 << 18
#: A context counts as if it had also been seen this often with average followers.
PRIOR = 20.0
END = 0


@dataclass
class Vocabulary:
    """Frequent words in ascending order of their hashes, with their counts in the texts to learn
    from and their units; and for each unit, its share among all units and what its words share."""

    word: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    share: np.ndarray
    mass: np.ndarray

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is frequent, its count if so, and its unit."""
        if not len(self.word):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64), WORDS + endings
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        found = self.word[at] == words
        return found, np.where(found, self.count[at], 0), np.where(found, self.unit[at], WORDS + endings)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts: ``(first row, words, endings, index, edges)``.  Row ``first + i`` has the tokens
    ``words[index[edges[i]:edges[i + 1]]]``, the end of the text last."""
    for row, words, hashes, edges in word_hashes.slices(texts, lower=True):
        coded = words.dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        distinct = np.full(len(coded.dictionary) + 1, END, np.int64)
        distinct[index] = hashes.view(np.int64)
        tails = pc.utf8_slice_codeunits(coded.dictionary, -2).dictionary_encode()
        groups = np.array([xxh3_64_intdigest(t) % ENDINGS for t in tails.dictionary.to_pylist()], np.int64)
        endings = np.zeros(len(distinct), np.int64)
        endings[1:] = groups[tails.indices.to_numpy(zero_copy_only=False)] if len(groups) else 0
        yield row, distinct, endings, np.insert(index, edges[1:], 0), edges + np.arange(len(edges))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        for row, words, endings, index, edges in _tokens(batch.column(1)):
            own = np.repeat(learn[row:row + len(edges) - 1], np.diff(edges))
            yield pa.RecordBatch.from_pydict({
                "word": words, "ending": endings, "n": np.bincount(index, own, len(words)).astype(np.int64),
                "total": np.bincount(index, minlength=len(words))})


def _before(units: np.ndarray, edges: np.ndarray, distance: int) -> np.ndarray:
    """The unit ``distance`` tokens before each token of the same text; before its start, the end unit."""
    out = np.zeros(len(units), np.int64)
    out[distance:] = units[:-distance]
    for step in range(distance):
        first = edges[:-1] + step
        out[first[first < edges[1:]]] = 0
    return out


def _count_pairs(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros((len(DISTANCES), UNITS * UNITS), np.int64)
    for batch in batches:
        for _, words, endings, index, edges in _tokens(batch.column(0)):
            units = vocabulary.look_up(words, endings)[2][index]
            for i in range(len(DISTANCES)):
                pairs[i] += np.bincount(_before(units, edges, i + 1) * UNITS + units, minlength=UNITS * UNITS)
    row, unit = np.nonzero(pairs.reshape(-1, UNITS))
    ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(DISTANCES) * UNITS))))
    some = np.flatnonzero(np.diff(ends))
    lists = lambda x: pa.ListArray.from_arrays(pa.array(ends[np.append(some, len(ends) - 1)], pa.int32()), pa.array(x))
    yield pa.RecordBatch.from_pydict({"context": some, "unit": lists(unit), "n": lists(pairs.reshape(-1, UNITS)[row, unit])})


def _add_up(table: pa.Table) -> pa.Table:
    unit, n = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("unit", "n"))
    sums = np.zeros(UNITS, np.int64)
    np.add.at(sums, unit, n)
    return pa.table({"context": table.column("context")[:1], "n": pa.array([sums], pa.list_(pa.int64()))})


def train(pairs: np.ndarray, share: np.ndarray, size: int = 48, steps: int = 120, noise: float = 10.0,
          rate: float = 0.05) -> np.ndarray:
    """Probabilities ``[distance, context, unit]`` of a log-bilinear model of the counts ``pairs``.

    The score of a unit is the product of the context's vector, a matrix for the distance, and the
    unit's vector, plus the unit's bias.  Contrasted with ``noise`` times as many units drawn by their
    ``share``, it is the logarithm of the probability.  Vectors have ``size`` entries; Adam takes
    ``steps`` steps over the whole tables."""
    random = np.random.default_rng(1)
    far, units = len(pairs), len(share)
    context, unit = (random.normal(0, 0.3, (units, size)).astype(pairs.dtype) for _ in range(2))
    turn, bias = np.stack([np.eye(size, dtype=pairs.dtype)] * far), np.tile(np.log(share), (far, 1))
    data = pairs + PRIOR * share
    seen = data.sum(2, keepdims=True)
    # a context weighs by the root of its count, so that rare ones are learned as well
    data, expected = data / np.sqrt(seen), noise * np.sqrt(seen) * share
    weight = 1 / data.sum()
    parameters = [context, unit, turn, bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        slopes = [np.zeros_like(p) for p in parameters]
        for i in range(far):
            turned = context @ turn[i]
            is_data = 1 / (1 + noise * share * np.exp(-np.clip(turned @ unit.T + bias[i], -60, 60)))
            slope = weight * ((data[i] + expected[i]) * is_data - data[i])
            back = slope @ unit
            slopes[0] += back @ turn[i].T
            slopes[1] += slope.T @ turned
            slopes[2][i] = context.T @ back
            slopes[3][i] = slope.sum(0)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, slope, mean, square in zip(parameters, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-12)
    scores = context @ turn @ unit.T + bias[:, None]
    chances = np.exp(scores - scores.max(2, keepdims=True))
    return chances / chances.sum(2, keepdims=True)


def _score(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, chances: np.ndarray) -> Iterator[pa.RecordBatch]:
    single = np.arange(UNITS) < WORDS
    within = np.where(single, 0.0, -np.log10(vocabulary.mass))
    for batch in batches:
        for row, words, endings, index, edges in _tokens(batch.column(2)):
            found, count, unit = vocabulary.look_up(words, endings)
            part = np.where(found, np.log10(count + 0.5), 0.0)
            units = unit[index]
            chance = sum(w * chances[i][_before(units, edges, i + 1), units] for i, w in enumerate(DISTANCES))
            model = np.log10(chance) + (within[unit] + np.where(single[unit], 0.0, part))[index]
            rare = ~found[index]
            sums = lambda x: np.add.reduceat(x, edges[:-1])
            ends = np.concatenate(([0], np.cumsum(sums(rare.astype(np.int64)))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, len(edges) - 1), "held_out": batch.column(1).slice(row, len(edges) - 1),
                "n_tokens": np.diff(edges), "n_known": sums((count > 0)[index].astype(np.int64)), "counts": sums(part[index]),
                "model": sums(model), "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[index[rare]]))})


def _vocabulary(counts: DataFrame, frequent: int) -> tuple[Vocabulary, int, int, DataFrame]:
    """The vocabulary, the number of tokens and of distinct ones to learn from, and the rare words' counts."""
    level = F.floor(4 * F.log2("total"))
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect()
    lowest, room = 1 << 20, frequent
    for found in levels:
        room -= found.words
        if room < 0:
            break
        lowest = found.level
    common = counts.filter((level >= lowest) | (F.col("word") == END)).orderBy("word").toArrow()
    word, ending, n = (common.column(c).to_numpy() for c in ("word", "ending", "n"))
    unit = WORDS + ending
    best = np.lexsort((word, -n, word != END))[:WORDS]
    best = best[(n[best] > 0) | (word[best] == END)]
    unit[best] = np.arange(len(best))

    # what the words of an ending share: half a count more for each, and for one that was never seen
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("words")).collect()
    tokens, distinct = sum(r.n for r in endings), sum(r.words for r in endings)
    mass = np.full(UNITS, 0.5)
    for r in endings:
        mass[WORDS + r.ending] += r.n + 0.5 * r.words
    np.subtract.at(mass, WORDS + ending[best], n[best] + 0.5 * (n[best] > 0))
    mass[:len(best)] = n[best] + 0.5
    return (Vocabulary(word, n, unit, mass / mass.sum(), mass), tokens, distinct,
            counts.filter((level < lowest) & (F.col("word") != END)).select("word", "n"))


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from all documents for which ``held_out`` is not true, and scores all.  ``score`` is
    its base-10 logarithm of the text's probability; ``base_score`` that of a model of single words,
    with half a count added to each.  Tokens are the words, A-Z in lower case, and the end of the
    text; ``n_known`` of them occur in the ``train_tokens`` tokens learned from.

    NULL, empty and blank texts have the end alone.  Rows that repeat an id are scored each; an empty
    table gives no rows; extra columns are ignored.  Words are told apart by 64-bit hashes.  At
    most ``frequent`` words are sent to the tasks; the result does not depend on it, but for which words
    are units of their own."""
    folder = new_run_dir(docs.sparkSession, "language-model")
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = texts.select(~F.col("held_out"), "text").mapInArrow(_count_words, "word long, ending long, n long, total long")
    counts = stored(words.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"), F.sum("total").alias("total")),
                    folder, "words")
    vocabulary, tokens, distinct, others = _vocabulary(counts, frequent)
    found = (texts.filter("NOT held_out").select("text")
             .mapInArrow(lambda b: _count_pairs(b, vocabulary), "context long, unit array<long>, n array<long>")
             .groupBy("context").applyInArrow(_add_up, "context long, n array<long>").collect())
    pairs = np.zeros((len(DISTANCES) * UNITS, UNITS), np.float32)
    for r in found:
        pairs[r.context] = r.n
    chances = train(pairs.reshape(-1, UNITS, UNITS), vocabulary.share.astype(np.float32))

    scored = stored(texts.mapInArrow(
        lambda b: _score(b, vocabulary, chances),
        "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), folder, "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(others, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.5)).alias("rare_counts"), F.count_if(F.col("n") > 0).alias("rare_known")))
    seldom = F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + seldom - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + seldom).alias("score"))

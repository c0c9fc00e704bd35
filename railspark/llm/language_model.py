"""Score texts with a log-bilinear language model.

The model predicts a token from the one before it.  Word counts and the counts
of neighbouring tokens are taken over all training documents.  The embeddings
are fitted by noise-contrastive estimation in numpy, in two steps:

- The core holds the most frequent words and 512 classes that stand for all
  others (a hash of a word's last three bytes).  Its neighbour counts are a
  matrix of fixed size, fitted on the Spark driver.
- Every further word of the vocabulary gets embeddings of its own against those
  of the core, in Spark tasks, from its aggregated neighbour counts.

The vocabulary grows with the square root of the corpus, so that normalising
every word against every other costs a fixed time per token.  A rarer word is
predicted by its class and then by its count within the class, and the
probabilities after one token add up over all words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import crc32_of, slices, texts
from railspark.workspace import cut_lineage

#: Token ids: 0 is the end of a text, then the most frequent words, then classes.
TOKENS, CLASSES = 2048, 512
FIRST_CLASS = TOKENS - CLASSES

#: Words with embeddings of their own, times the square root of the number of training tokens.
VOCABULARY_GROWTH = 4

#: Words whose counts every worker holds, at least; the counts of all others are joined.
HELD_WORDS = 200_000

#: Noise samples for each real token.
NOISE = 10

#: Added to every count, also to that of the one unseen word.
PRIOR = 0.1


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def word_class(word: bytes) -> int:
    return FIRST_CLASS + zlib.crc32(word[-3:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """Count of every word: (word binary, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in texts(batch):
                found.update(tokens(text))
            if len(found) > 500_000:
                yield counted(found)
                found = Counter()
        yield counted(found)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words reach.

    The count is found on a logarithmic histogram, so that neither a sort of
    all words nor more than ``most`` of them are needed.
    """
    step = F.floor(F.log2("n") * 64)
    histogram = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = None, 0
    for row in histogram:
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return words.where(F.lit(False) if least is None else step >= least)


@dataclass
class Vocabulary:
    """Frequent words with their counts, core tokens and full tokens, and the totals of all words.

    Full tokens are the core's, followed by the further words with embeddings.
    ``core_mass`` and ``class_mass`` are what each class counts with and
    without those further words.
    """

    places: dict[bytes, int]
    core_ids: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    ends: int
    total: int
    distinct: int
    core_mass: np.ndarray
    class_mass: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, ends: int) -> Vocabulary:
        number = F.crc32(F.substring("word", -3, 3)) % CLASSES
        core_mass, total, distinct = np.full(TOKENS, PRIOR), ends, int(ends > 0)
        for row in words.groupBy(number.alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
            core_mass[FIRST_CLASS + row["class"]] += row.n + PRIOR * row.kinds
            total, distinct = total + row.n, distinct + row.kinds
        embedded = max(FIRST_CLASS - 1, round(VOCABULARY_GROWTH * total**0.5))
        frequent = sorted(frequent_words(words, max(HELD_WORDS, embedded)).collect(), key=lambda r: (-r.n, r.word))
        listed = [bytes(r.word) for r in frequent]
        counts, rank = np.array([r.n for r in frequent], np.int64), np.arange(len(listed))
        classes = np.array([word_class(w) for w in listed], np.int64)
        in_core, further = rank < FIRST_CLASS - 1, (rank >= FIRST_CLASS - 1) & (rank < embedded)
        core_ids = np.where(in_core, rank + 1, classes)
        ids = np.where(further, TOKENS + rank - (FIRST_CLASS - 1), core_ids)
        np.subtract.at(core_mass, classes[in_core], counts[in_core] + PRIOR)
        class_mass = core_mass.copy()
        np.subtract.at(class_mass, classes[further], counts[further] + PRIOR)
        return cls(dict(zip(listed, rank.tolist())), core_ids, ids, counts, ends, total, distinct, core_mass, class_mass)

    @property
    def size(self) -> int:
        return max(TOKENS, int(self.ids.max(initial=0)) + 1)

    def further_words(self) -> np.ndarray:
        """Places of the words with embeddings outside the core, in the order of their full tokens."""
        return np.flatnonzero(self.ids >= TOKENS)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Core and full tokens with the end, places among the held words (-1: not held), and the other words."""
        words = tokens(text)
        places = np.fromiter((self.places.get(w, -1) for w in words), np.int64, len(words))
        held, other = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
        rare = [words[i] for i in other.tolist()]
        core, full = np.zeros((2, len(words) + 1), np.int64)
        core[held], full[held] = self.core_ids[places[held]], self.ids[places[held]]
        core[other] = full[other] = [word_class(w) for w in rare]
        return core, full, places, rare


def count_neighbours(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each token follows each other; the start of a text counts as an end before it."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TOKENS * TOKENS, np.int64)
        # Every slice costs a pass over the whole matrix.
        for batch in slices(batches, "text", 8 << 20):
            ids = [np.r_[0, vocabulary.encode(t)[0]] for t in texts(batch)]
            pairs = np.concatenate([x[:-1] * TOKENS + x[1:] for x in ids])
            seen += np.bincount(pairs, minlength=len(seen))
        rows = seen.reshape(TOKENS, TOKENS)
        used = np.flatnonzero(rows.any(axis=1))
        for part in np.array_split(used, max(1, len(used) // 256)):
            yield pa.record_batch([pa.array(part, pa.int32()), pa.array([rows[i].tobytes() for i in part], pa.binary())], ["token", "following"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for token, following in zip(*(c.to_pylist() for c in batch.columns)):
                sums[token] = sums.get(token, 0) + np.frombuffer(following, np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["token", "following"])

    schema = "token int, following binary"
    matrix = np.zeros((TOKENS, TOKENS), np.float32)
    for row in docs.select("text").mapInArrow(per_task, schema).repartition("token").mapInArrow(merge, schema).toLocalIterator():
        matrix[row.token] = np.frombuffer(row.following, np.int64)
    return matrix


def fit_log_bilinear(
    follows: np.ndarray, dimensions: int = 48, noise: int = NOISE, epochs: int = 40, batch: int = 128, rate: float = 0.02, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the core to its neighbour counts; returns the embeddings of contexts and targets, and the targets' biases.

    A token is told from ``noise`` times as many draws of the unigram
    distribution.  The expected loss over all draws is used, so that no
    sampling error remains, with Adam over batches of contexts.
    """
    rng, size = np.random.default_rng(seed), len(follows)
    unigram = (follows.sum(axis=0, dtype=np.float64) + PRIOR).astype(np.float32)
    unigram /= unigram.sum()
    log_noise = np.log(noise * unigram)
    context = rng.normal(0, 0.1, (size, dimensions)).astype(np.float32)
    target = rng.normal(0, 0.1, (size, dimensions)).astype(np.float32)
    bias = np.log(unigram)
    weights = follows.sum(axis=1, dtype=np.float64)
    used = np.flatnonzero(weights)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (context, target, bias)]
    step = 0
    for epoch in range(epochs if len(used) else 0):
        order = rng.permutation(used)
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            # Rare contexts count for less, but not in proportion, or they would learn nothing.
            scale = (weights[rows] ** -0.5)[:, None].astype(np.float32)
            real = 1 / (1 + np.exp(log_noise - bias - context[rows] @ target.T))
            own = follows[rows] * scale
            error = own * (1 - real) - noise * own.sum(axis=1, keepdims=True) * unigram * real
            gradients = np.zeros_like(context), error.T @ context[rows], error.sum(axis=0)
            gradients[0][rows] = error @ target
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, gradient, (mean, square) in zip((context, target, bias), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                value += pace * mean / (np.sqrt(square) + 1e-8)
    return context, target, bias


def further_neighbours(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Core tokens after and before every further word: (word, before, near, n), summed over all documents."""

    def summed(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        word, near = found // (2 * TOKENS), found % TOKENS
        return pa.record_batch([word, found // TOKENS % 2 == 1, near, n], ["word", "before", "near", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [np.empty(0, np.int64)], 0
        for batch in slices(batches, "text"):
            for text in texts(batch):
                core, full, *_ = vocabulary.encode(text)
                core, full = np.append(0, core), np.append(0, full)
                first, second = np.flatnonzero(full[:-1] >= TOKENS), np.flatnonzero(full[1:] >= TOKENS)
                keys += [full[first] * 2 * TOKENS + core[first + 1], (full[second + 1] * 2 + 1) * TOKENS + core[second]]
                held += len(first) + len(second)
            if held > 2_000_000:
                yield summed(keys)
                keys, held = [np.empty(0, np.int64)], 0
        yield summed(keys)

    pairs = docs.select("text").mapInArrow(run, "word long, before boolean, near long, n long")
    return pairs.groupBy("word", "before", "near").agg(F.sum("n").alias("n"))


def fit_further(
    counts: np.ndarray, others: np.ndarray, offsets: np.ndarray, noise: np.ndarray, start: np.ndarray, bias: np.ndarray, steps: int = 25, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one side's embeddings of some words, and a bias for each, to their counts beside fixed core embeddings.

    ``noise`` is the distribution of noise tokens over the core.  The vectors
    are held near ``start``, the more so the rarer the word.
    """
    values = [start.copy(), bias.copy()]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    drawn = counts + NOISE * counts.sum(axis=1, keepdims=True) * noise
    for step in range(1, steps + 1):
        # Real tokens pull by what is missing to certainty, noise pushes by what it is taken for.
        odds = values[0] @ others.T
        odds += values[1][:, None]
        odds += offsets
        np.exp(np.negative(odds, out=odds), out=odds)
        odds += 1
        error = counts - drawn / odds
        gradients = error @ others - (values[0] - start), error.sum(axis=1) - (values[1] - bias)
        pace = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for value, gradient, (mean, square) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            value += pace * mean / (np.sqrt(square) + 1e-8)
    return values[0], values[1]


def extend(docs: DataFrame, vocabulary: Vocabulary, follows: np.ndarray, core: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings and biases of the core, followed by those of every further word."""
    core_context, core_target, core_bias = core
    further = vocabulary.further_words()
    if not len(further):
        return core
    classes = vocabulary.core_ids[further]
    unigram = (follows.sum(axis=0, dtype=np.float64) + PRIOR).astype(np.float32)
    unigram /= unigram.sum()
    own = np.log(vocabulary.counts[further] / vocabulary.core_mass[classes]).astype(np.float32)
    first_bias = core_bias[classes] + own
    log_noise = np.log(NOISE * unigram[classes]) + own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                word, before = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                near, n = part.column(2), part.column(3)
                counts = np.zeros((len(word), TOKENS), np.float32)
                counts[np.repeat(np.arange(len(word)), near.value_lengths().to_numpy()), near.flatten().to_numpy()] = n.flatten().to_numpy()
                for side in (False, True):
                    rows = np.flatnonzero(before == side)
                    at = word[rows] - TOKENS
                    if side:
                        vectors, shift = fit_further(counts[rows], core_context, 0, unigram, core_target[classes[at]], first_bias[at] - log_noise[at])
                        shift += log_noise[at]
                    else:
                        # The bias of a context cancels out when its scores are normalised.
                        offsets, none = core_bias - np.log(NOISE * unigram), np.zeros(len(at), np.float32)
                        vectors, shift = fit_further(counts[rows], core_target, offsets, unigram, core_context[classes[at]], none)
                    columns = [word[rows], before[rows], shift.astype(np.float32), pa.array(list(vectors), pa.list_(pa.float32()))]
                    yield pa.record_batch(columns, ["word", "before", "bias", "vector"])

    pairs = further_neighbours(docs, vocabulary).groupBy("word", "before")
    lists = pairs.agg(F.collect_list(F.struct("near", "n")).alias("x")).select("word", "before", "x.near", "x.n")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = lists.repartition(parts, "word").mapInArrow(run, "word long, before boolean, bias float, vector array<float>")
    context, target = (np.concatenate([x, x[classes]]) for x in (core_context, core_target))
    # What a class still stands for is less by its further words.
    bias = np.append(core_bias + np.log(vocabulary.class_mass / vocabulary.core_mass), first_bias).astype(np.float32)
    for row in fitted.toLocalIterator():
        if row.before:
            target[row.word], bias[row.word] = row.vector, row.bias
        else:
            context[row.word] = row.vector
    return context, target, bias


def normalisers(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """For every context the logarithm of its summed exponential scores, from products of whole matrices in Spark tasks."""
    context, target, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each product holds about four million scores.
            for ids in np.array_split(batch.column(0).to_numpy(), 1 + batch.num_rows * len(target) // 4_000_000):
                scores = context[ids] @ target.T + bias
                top = scores.max(axis=1, initial=-1e30)
                log_sum = top + np.log(np.exp(scores - top[:, None]).sum(axis=1, dtype=np.float64))
                yield pa.record_batch([ids, log_sum], ["id", "z"])

    result = np.empty(len(context), np.float64)
    for row in docs.sparkSession.range(len(context)).mapInArrow(run, "id long, z double").toLocalIterator():
        result[row.id] = row.z
    return result


def pair_score(model: tuple[np.ndarray, np.ndarray, np.ndarray], log_sum: np.ndarray, ids: np.ndarray) -> float:
    """Log10 probability of the full tokens ``ids``, each after the one before it; the first follows an end."""
    (context, target, bias), before, total = model, np.append(0, ids[:-1]), 0.0
    # Short runs keep the rounding of single-precision sums small.
    for start in range(0, len(ids), 4096):
        a, b = before[start : start + 4096], ids[start : start + 4096]
        total += float(np.vdot(context.take(a, axis=0), target.take(b, axis=0)))
        total += bias[b].sum(dtype=np.float64) - log_sum[a].sum()
    return total / np.log(10)


def fit(training: DataFrame) -> tuple[DataFrame, Vocabulary, tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Counts of all words, the vocabulary, its embeddings and biases, and the normaliser of every context."""
    words = cut_lineage(count_words(training))
    vocabulary = Vocabulary.of(words, training.count())
    follows = count_neighbours(training, vocabulary)
    model = extend(training, vocabulary, follows, fit_log_bilinear(follows))
    return words, vocabulary, model, normalisers(training, model)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add the model's and the unigram baseline's log10 probability to every row of ``docs``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    ``training``), train_tokens, base_score and score.  A null text is empty
    and has the end alone.  Without training documents every token is equally
    unknown.  Repeated rows are scored each for itself.
    """
    words, vocabulary, model, log_sum = fit(training)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary
        log_count = np.log10(np.append(known.counts, 0) + PRIOR)
        classed = (known.ids >= FIRST_CLASS) & (known.ids < TOKENS)
        in_class = np.where(classed, log_count[:-1] - np.log10(known.class_mass[known.core_ids]), 0)
        log_total = np.log10(known.total + PRIOR * (known.distinct + 1))
        for batch in slices(batches, "text"):
            out = []
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch)):
                _, ids, places, rare = known.encode(text)
                held = places[places >= 0]
                base = log_count[held].sum() + np.log10(known.ends + PRIOR) - len(ids) * log_total
                score = pair_score(model, log_sum, ids) + in_class[held].sum()
                score -= np.log10(known.class_mass[ids[:-1][places < 0]]).sum()
                found = Counter(rare)
                out.append((row, doc_id, len(ids), len(held) + (known.ends > 0), base, score, list(found), list(found.values())))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    names = ["row", "doc_id", "n_tokens", "known", "base", "own", "rare", "times"]
    # Row numbers tell repeated rows apart; they are stored with the scores before anything is joined to them.
    scored = cut_lineage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
            run,
            "row long, doc_id long, n_tokens long, known long, base double, own double, rare array<binary>, times array<long>",
        )
    )
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", "x.rare", "x.times")
    counted = rare.join(words, F.col("rare") == F.col("word"), "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rest = counted.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + PRIOR)).alias("rest"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rest_known"),
    )
    rest_score = F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + rest_score).alias("base_score"),
        (F.col("own") + rest_score).alias("score"),
    )


def scored_documents(docs: DataFrame) -> DataFrame:
    """Score all documents, learning from nine tenths of them; ``held_out`` marks the rest."""
    held_out = crc32_of(F.col("doc_id")) % 10 == 0
    scores = score_documents(docs.select("doc_id", "text"), docs.where(~held_out).select("text"))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

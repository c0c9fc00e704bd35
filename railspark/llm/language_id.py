"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its character trigrams (UTF-8 bytes, letters
lower-cased, anything else a space), scaled to unit length.  Every language
has several centroids, found by spherical k-means over a bounded sample of
labelled texts, and a text takes the language of the centroid with the highest
cosine.  Short texts lie farther from any centroid than long ones, so a text is
compared with excerpts of its own size: far below the cosine that nearly all
excerpts of its language reach, it is in no learned language and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from railspark.llm.common import crc32_of, slices

#: Hashed trigram dimensions.
DIMENSIONS = 1 << 13

#: Labelled texts per language that the classifier learns from, about.
SAMPLE_PER_LANGUAGE = 400

CENTROIDS = 4

#: A limit is this part of the cosine that all excerpts but a share of outliers reach.  Short texts
#: in a learned language may be one notice or code in unusual words, so the part is well below 1.
PART, OUTLIERS = 0.3, 0.05

#: Excerpts of one size that a limit needs.
LEAST_EXCERPTS = 20

#: Label of texts without any letter.
UNDETERMINED = "und"


def trigram_counts(text: str) -> np.ndarray:
    """Hashed trigram counts of a whole text's letters."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    data = np.where(letter, data, 32).astype(np.uint32)
    data = data[np.r_[True, (data[1:] != 32) | (data[:-1] != 32)]]
    if len(data) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    places = (grams * np.uint32(2654435761)) >> np.uint32(32 - 13)
    return np.bincount(places, minlength=DIMENSIONS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: sums of ``count`` clusters at most, empty ones left out, and the cluster of each vector."""
    sums = vectors[rng.permutation(len(vectors))[:count]]
    for _ in range(10):
        nearest = np.unique((vectors @ _unit(sums).T).argmax(axis=1), return_inverse=True)[1]
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(nearest.max() + 1)])
    return sums, nearest


def _size(counts: np.ndarray) -> np.ndarray:
    """Binary logarithm of the distinct trigrams, so that repeated words do not count as length."""
    return np.log2(np.maximum((counts > 0).sum(axis=-1), 1))


def _excerpts(text: str, rng: np.random.Generator) -> np.ndarray:
    """Trigram counts of a text and of one excerpt of 4, 8, 16 ... characters each."""
    lengths = [4 << k for k in range(DIMENSIONS.bit_length()) if 4 << k < len(text)]
    starts = [int(rng.integers(len(text) - n + 1)) for n in lengths]
    return np.array([trigram_counts(text), *(trigram_counts(text[a : a + n]) for a, n in zip(starts, lengths))])


def _limits(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Least cosine for each whole size; one with few excerpts takes that of the next smaller one."""
    limits = np.zeros(DIMENSIONS.bit_length())
    for size in range(len(limits)):
        own = cosines[np.rint(sizes) == size]
        limits[size] = PART * np.quantile(own, OUTLIERS) if len(own) >= LEAST_EXCERPTS else limits[max(size - 1, 0)]
    return limits


@dataclass
class LanguageClassifier:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], centroids: int = CENTROIDS, seed: int = 0) -> LanguageClassifier:
        """Learn from labelled texts; without any, all texts are undetermined and only those without letters rejected."""
        order = sorted(range(len(texts)), key=lambda i: (languages[i], texts[i]))
        counts = np.array([trigram_counts(texts[i]) for i in order]).reshape(-1, DIMENSIONS)
        used = counts.any(axis=1)
        order, counts = [i for i, u in zip(order, used) if u], counts[used]
        labels = np.array([languages[i] for i in order], object)
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors, rng = _unit(np.log1p(counts) * idf), np.random.default_rng(seed)
        sums, names, cluster = [np.empty((0, DIMENSIONS), np.float32)], [], np.zeros(len(order), int)
        for language in dict.fromkeys(labels):
            own, nearest = _cluster(vectors[labels == language], centroids, rng)
            cluster[labels == language] = len(names) + nearest
            sums.append(own)
            names += [language] * len(own)
        total = np.concatenate(sums)
        middle = _unit(total)
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, vector, k in zip(order, vectors, cluster):
            parts = _excerpts(texts[i], rng)
            parts = parts[parts.any(axis=1)]
            weighted = _unit(np.log1p(parts) * idf)
            cosines = weighted @ middle.T
            # A text is no measure for itself: its own cluster counts without it.
            cosines[:, k] = weighted @ _unit(total[k] - vector)
            found.setdefault(languages[i], []).append((_size(parts), cosines.max(axis=1)))
        return cls(idf, middle, names, {x: _limits(*map(np.concatenate, zip(*own))) for x, own in found.items()})

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid (0 to 1), and whether the text is rejected."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        counts = trigram_counts(text)
        cosines = self.centroids @ _unit(np.log1p(counts) * self.idf)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        limits = self.limits[self.languages[best]]
        return self.languages[best], score, bool(score < np.interp(_size(counts), range(len(limits)), limits))


def fit_on(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageClassifier:
    """Fit on about ``per_language`` rows of each ``lang``, chosen by a hash of text and doc_id."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageClassifier.fit([], [])
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], F.lit(per_language / row["count"])).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(chance < share).select("text", "lang").collect()
    return LanguageClassifier.fit([r.text for r in sample], [r.lang for r in sample])


def identify(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``.

    Input columns of these names are replaced; only ``text`` is judged.  A
    text that is null, empty or without letters gets ``und``, score 0, and is
    rejected.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at = batch.schema.get_field_index("text")
            found = [classifier.predict(t) for t in batch.column(at).to_pylist()]
            columns = [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "rejected"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no classifier learns from."""
    return crc32_of(F.col(doc_id)) % 4 == 2


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    classifier = fit_on(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), classifier)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")

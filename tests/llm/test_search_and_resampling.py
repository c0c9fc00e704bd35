"""Lexical search and importance resampling, against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from railspark.llm import importance, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id long, score string, rank string, n long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=3)) for _ in range(40)] + ["The", "of", "42", "Ünder_line"]
    return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents of all sizes: copies, ties, repeated and null ids, null, empty and termless texts."""
    texts = [(i, invented(i % 7, 5 + i * 7 % 90)) for i in range(120)]
    texts += [(200 + i, texts[3][1]) for i in range(30)] + [(5, texts[9][1]), (5, texts[9][1]), (None, texts[3][1]), (None, "the of")]
    texts += [(300, None), (301, ""), (302, " .,-\n\x00\n"), (303, "The\n\n\nof\nThe\nof 42"), (304, invented(5, 20_000))]
    return [(i, t, 1, "x", "y", 3) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def best_documents(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    counted = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text, *_ in rows]
    n_docs, n_terms = sum(map(bool, (c for _, c in counted))), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(TERM.findall(lower(text)))
                if t in c
            )
            scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(s for s in scored if s[0])[:k], 1):
            found.append((item_id, rank, None if missing else doc_id, -score))
    return found


def ordered(found) -> list[tuple]:
    return sorted((tuple(r) for r in found), key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET_BYTES", 600)
    monkeypatch.setattr(lexical_search, "FIRST_VECTORS", 20)
    items = [(0, invented(1, 12)), (1, invented(3, 30)), (2, "THE unknown"), (2, "42"), (3, None), (4, "nowhere"), (None, "ünder of"), (5, rows[3][1])]
    queries = spark.createDataFrame([(*x, "z") for x in items], "item_id long, text string, score string")
    found = lexical_search.search(docs, queries, 10, block_bytes).collect()
    assert ordered(found) == ordered(best_documents(rows, items, 10))


def test_search_of_or_for_nothing(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "the of")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def resampled(rows: list[tuple], target: list[str], longest: int) -> list[tuple]:
    def features(text: str | None) -> list[int]:
        words = TERM.findall(lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 10_000 for r in runs]

    held, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        held.update(features(text))
    for text in target:
        wanted.update(features(text))

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((wanted[b] + 1) * (held.total() + 10_000) / ((held[b] + 1) * (wanted.total() + 10_000))))

    found = []
    for doc_id, text, *_ in rows:
        own = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([doc_id, len(own), weight, score, None, len(TERM.findall(lower(text))) >= 20])
    long = sorted((r for r in found if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long[: 10 * len(long) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in found]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_counting_every_feature(spark, docs, rows, longest):
    target = ["The of 42\nünder", invented(3, 50), None, ""]
    texts = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    found = importance.resample(docs, texts, longest).collect()
    assert ordered(found) == ordered(resampled(rows, target, longest))


def test_resampling_of_empty_tables(spark, docs):
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0)).where("rank is not null").count() > 0

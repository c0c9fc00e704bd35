"""Operators on documents, against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from railspark.llm import (
    fingerprints,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    pieces,
    sharding,
)
from railspark.llm.jobs import PIECE_MODEL, piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string, score string, row int, ids int"


def invented(seed: int, words: int, syllables: str = "ba di ku lo me na po ru si tu") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: copies, near copies, repeated and null ids, empty, null, blank and very long texts."""
    texts = [invented(i, 60) for i in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    header = "  Shared HEADER line \n"
    found = [(i, header + t, "aa", f"s{i % 3}") for i, t in enumerate(texts)]
    found += [(20 + i, invented(i, 50, "xo zet wik vra yul que"), "bb", "s1") for i in range(6)]
    found += [(30, texts[0], "aa", None), (31, " ".join(near), None, "s0"), (32, texts[1], "aa", "s2"), (32, texts[1], "aa", "s2")]
    found += [(None, texts[2], "aa", None), (None, None, None, None), (40, None, "aa", "s1"), (41, "", None, "s1"), (42, " \n\t\n ", "aa", "s9")]
    found += [(43, invented(99, 30_000), "aa", "s2"), (44, "Größe 😀 ▁x  日本\x00 +49 \r\n", "aa", "s0")]
    return [(*r, len(r[1] or ""), 7, "x", "y", 1, 2) for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_eos=True)
        want[doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert Counter(map(tuple, pieces.piece_digests(docs, piece_model()).collect())) == want


def test_piece_spans_cover_the_text(docs):
    for row in pieces.encode_documents(docs, piece_model()).collect():
        data = (row.text or "").encode()
        assert len(row.ids) == len(row.starts) == len(row.ends)
        assert row.ends[-1] == len(data) and (not data or row.starts[0] == 0)
        assert row.starts[1:] == row.ends[:-1]


def test_character_map_takes_the_longest_prefix():
    """A double array built by hand for the keys ``a`` -> ``x`` and ``ab`` -> ``yz``."""
    units = [0] * 1024
    a, b = ord("a"), ord("b")
    root, after_a, after_ab = 256, 512, 768
    units[0] = root << 10
    units[root ^ a] = a | 1 << 8 | ((root ^ a ^ after_a) << 10)
    units[after_a] = 0x80000000 | 0
    units[after_a ^ b] = b | 1 << 8 | ((after_a ^ b ^ after_ab) << 10)
    units[after_ab] = 0x80000000 | 2
    compiled = (len(units) * 4).to_bytes(4, "little") + b"".join(u.to_bytes(4, "little") for u in units) + b"x\0yz\0"
    text, origin = pieces.CharacterMap(compiled).apply("abaéc".encode())
    assert text == "yzxéc".encode()
    assert origin.tolist() == [0, 0, 2, 3, 4, 5, 6]


def test_fingerprints_follow_falling_ids(docs, rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = Counter()
    for row, following in zip(order, order[1:] + order[:1]):
        text, half = row[1] or "", len(row[1] or "") // 2
        want[row[0], len(text), sha(text[: len(text) - half] + (following[1] or "")[:half])] += 1
    found = fingerprints.compare_with_edits(docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == want
    assert all((r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint) for r in found)
    by_text = {}
    for r in rows:
        by_text.setdefault(r[1] or "", set()).add(fingerprints.PrefixHashes.of(r[1] or "").fingerprint())
    assert all(len(v) == 1 for v in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)


def test_longest_common_extensions_equal_a_scan():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(2))
        x, y = fingerprints.PrefixHashes.of(a), fingerprints.PrefixHashes.of(b)
        start = len(os.path.commonprefix([a, b]))
        assert x.common_start(y) == start
        assert x.common_end(y, min(len(a), len(b))) == len(os.path.commonprefix([a[::-1], b[::-1]]))
        assert (x.likeness(y) == 1) == (a == b)


def test_near_duplicates_equal_all_pairs(docs, rows):
    texts = {r[1] or "" for r in rows}
    bags = {t: near_duplicates.shingles(t.encode()) for t in texts}
    group = {t: {t} for t in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if near_duplicates.similarity(bags[a], bags[b]) >= 0.8 and group[a] is not group[b]:
            group[a] |= group[b]
            for t in group[b]:
                group[t] = group[a]
    smallest = {t: min((r[0] for r in rows if (r[1] or "") in group[t] and r[0] is not None), default=None) for t in texts}
    want = Counter((r[0], smallest[r[1] or ""]) for r in rows)
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in found) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})


def test_bag_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    a = np.arange(300, dtype=np.uint64), rng.integers(1, 40, 300)
    b = np.arange(80, 380, dtype=np.uint64), rng.integers(1, 40, 300)
    one, other = near_duplicates.signatures([a, b], 20_000)
    assert abs((one == other).mean() - near_duplicates.similarity(a, b)) < 0.02


def test_large_groups_are_cut_into_linked_blocks(spark, monkeypatch):
    """Near copies of one invented text, more than a block holds, stay in one class."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    base = invented(3, 400).split()
    texts = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(100)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_mix_meets_targets(docs, rows):
    found = mixing.mixed_words(docs).collect()
    words = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((r[0], words(r[1])) for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += words(r[1])
    names = sorted((s for s in sizes if s), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while over := {s for s in free if 2 * sizes[s] <= left * weight[s] / sum(weight[x] for x in free)}:
        target |= {s: 2 * sizes[s] for s in over}
        free, left = free - over, left - sum(2 * sizes[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = Counter()
    for r in found:
        taken[r.source_size, round(r.target, 6)] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert {k for k in taken} == {(sizes[s], round(target[s], 6)) for s in names}
    assert all(abs(v - k[1]) <= 2 for k, v in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_words(docs.repartition(5)).collect()))
    assert mixing.mix(docs).columns == docs.columns


def test_shards_hold_near_equal_bytes(docs, rows, spark):
    found = sharding.shard_documents(docs, shards=4).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    places = {}
    for r in found:
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_only_what_it_must(spark):
    slots = spark.range(400).selectExpr("cast(id as int) virtual_slot", "100 + id % 7 as bytes", "1L as rows")
    first = sharding.assign_slots(slots, 4)
    second = sharding.assign_slots(slots, 5, first)
    moved = first.toDF("virtual_slot", "before", "bytes", "rows").join(second.select("virtual_slot", "shard"), "virtual_slot").where("before <> shard")
    assert {r.shard for r in moved.collect()} == {4}
    loads = [r.total for r in second.groupBy("shard").agg(F.sum("bytes").alias("total")).collect()]
    assert len(loads) == 5 and max(loads) < 1.03 * sum(loads) / 5


def test_language_model_counts_and_gains(docs, rows):
    out = {r[0]: zlib.crc32(str("" if r[0] is None else r[0]).encode()) % 10 == 0 for r in rows}
    counts, ends = Counter(), 0
    for r in rows:
        if not out[r[0]]:
            counts.update((r[1] or "").encode().lower().split())
            ends += 1
    total = sum(counts.values()) + ends
    norm = math.log10(total + 0.1 * (len(counts) + 2))
    want = Counter()
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        base = sum(math.log10(counts[w] + 0.1) for w in words) + math.log10(ends + 0.1) - (len(words) + 1) * norm
        want[r[0], out[r[0]], len(words) + 1, 1 + sum(w in counts for w in words), total, round(base, 3)] += 1
    found = language_model.scored_documents(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == want


def test_scores_are_probabilities_over_a_growing_vocabulary(spark, monkeypatch):
    """With a core of few words, most words of the invented texts get embeddings beside it."""
    for name, value in {"TOKENS": 24, "CLASSES": 8, "FIRST_CLASS": 16, "VOCABULARY_GROWTH": 1}.items():
        monkeypatch.setattr(language_model, name, value)
    kinds = ["ba di ku lo me na po ru si tu", "xo zet wik vra yul que"]
    texts = [invented(i, 60, kinds[i % 2]) for i in range(60)]
    training = spark.createDataFrame([(t,) for t in texts[:50]], "text string")
    words, known, (context, target, bias), log_sum = language_model.fit(training)
    assert len(known.further_words()) > 30 and known.size < len(known.places)
    few = language_model.fit(training.limit(10))[1]
    assert few.size < known.size

    def probability(before: str | None, word: str | None) -> float:
        def place(w: str | None) -> tuple[int, float]:
            if w is None:
                return 0, 1.0
            at = known.places.get(w.encode(), -1)
            token = int(known.ids[at]) if at >= 0 else language_model.word_class(w.encode())
            n = int(known.counts[at]) if at >= 0 else 0
            return token, (n + 0.1) / known.class_mass[token] if 16 <= token < 24 else 1.0

        (a, _), (b, share) = place(before), place(word)
        every = np.exp(context[a].astype(float) @ target.T.astype(float) + bias)
        return every[b] / every.sum() * share

    vocabulary = [w.decode() for w in known.places]
    for before in (None, vocabulary[0], vocabulary[20], vocabulary[-1]):
        # What is missing is each class's share for words that were never seen.
        assert 0.8 < probability(before, None) + sum(probability(before, w) for w in vocabulary) <= 1.0001
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[45:], None, "unseen ba"])], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, training).collect()}
    for doc_id, text in docs.collect():
        tokens = [*(text or "").split(), None]
        want = sum(math.log10(probability(a, b)) for a, b in zip([None, *tokens], tokens))
        assert math.isclose(found[doc_id].score, want, rel_tol=1e-4), doc_id
    held_out = [found[i] for i in range(5, 15)]
    assert sum(r.score - r.base_score for r in held_out) > 0.05 * sum(r.n_tokens for r in held_out)


def test_core_learns_which_tokens_follow():
    rng = np.random.default_rng(2)
    follows = np.zeros((64, 64), np.float32)
    follows[:32, :32] = rng.integers(0, 50, (32, 32))
    follows[32:, 32:] = rng.integers(0, 50, (32, 32))
    context, target, bias = language_model.fit_log_bilinear(follows, dimensions=8)
    scores = 10.0 ** ((context @ target.T + bias) / np.log(10))
    table = np.log10(scores / scores.sum(axis=1, keepdims=True))
    unigram = np.log10(follows.sum(axis=0) / follows.sum())
    assert (follows * table).sum() > (follows * unigram).sum() + 0.2 * follows.sum()


def test_languages_of_held_out_texts(spark):
    """Two invented languages, told apart by their syllables, and texts in neither."""
    kinds = {"aa": "ba di ku lo me na po ru si tu", "bb": "xo zet wik vra yul que"}
    labelled = [(i, invented(i, 40, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 34 !", "bb"), (903, "Это другой язык", None)]
    table = spark.createDataFrame(labelled + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predicted_languages(table).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in labelled)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(found[i].rejected for i in (900, 901, 902, 903))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_long_texts_of_an_unlearned_language_are_rejected_beside_very_short_clean_ones():
    """Invented languages in one script; the third shares a few syllables with the first."""
    kinds = {"aa": "ba di ku lo me na po ru si tu", "bb": "xo zet wik vra yul que"}
    labelled = [(invented(i, 80, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    short = [("Ba.", "aa"), ("Tu si.", "aa"), ("Yul.", "bb"), ("Menaku.", "aa"), ("Osra.", "aa"), ("Vonn.", "bb")]
    texts, languages = zip(*labelled, *short)
    classifier = language_id.LanguageClassifier.fit(list(texts), list(languages))
    assert not any(classifier.predict(t)[2] for t in [*texts, "Di.", "Lo me.", "Vra."])
    other = "ba di ku gan hesh fil cor jeem tosk wunt plaf ebri"
    assert all(classifier.predict(invented(i, 300, other))[2] for i in range(200, 220))


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_by_broadcast_and_by_join(docs, rows, keep_first):
    lines = [(r[1] or "").split("\n") for r in rows]
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower()
    seen = Counter(k for own in lines for k in {key(x) for x in own} - {b""})
    first = {}
    for r, own in zip(rows, lines):
        for line in own:
            at = r[0] if r[0] is not None else line_dedup.LAST
            first[key(line)] = min(first.get(key(line), at), at)
    want = Counter()
    for r, own in zip(rows, lines):
        kept, used = [], set()
        for line in own:
            k = key(line)
            stays = keep_first and first[k] == r[0] and k not in used
            used.add(k)
            if seen[k] < 10 or stays:
                kept.append(line)
        want[r[0], "\n".join(kept), len(own), len(own) - len(kept)] += 1
    for limit in (0, 1000):
        found = line_dedup.drop_repeated_lines(docs, keep_first=keep_first, bits=1 << 16, max_broadcast_keys=limit)
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == want


def test_line_filters_grow_with_the_corpus(spark, docs, monkeypatch):
    """Unique invented lines stay out of the count at any number; a corpus beyond one filter is split by key."""
    monkeypatch.setattr(line_dedup, "LEAST_BITS", 1 << 10)
    for rows in (100, 3000):
        lines = "array_join(transform(sequence(1, 20), x -> concat('line ', id, ' ', x)), '\\n') text"
        table = spark.range(rows).selectExpr("id doc_id", lines)
        bits, shares = line_dedup.filter_size(table)
        assert shares == 1 and 8 * 20 * rows < bits <= 16 * 20 * rows
        assert line_dedup.suspected_lines(table, bits).count() < 0.1 * 20 * rows
    want = sorted(line_dedup.repeated_lines(docs, 2).collect())
    monkeypatch.setattr(line_dedup, "MOST_BITS", 1 << 8)
    assert line_dedup.filter_size(docs)[1] > 1
    assert want and sorted(line_dedup.repeated_lines(docs, 2).collect()) == want


OPERATORS = {
    "pieces": lambda d: pieces.piece_digests(d, piece_model()),
    "fingerprints": fingerprints.compare_with_edits,
    "near duplicates": near_duplicates.near_duplicates,
    "one of each class": near_duplicates.drop_near_duplicates,
    "mixed words": mixing.mixed_words,
    "mix": mixing.mix,
    "shards": sharding.shard_documents,
    "language model": language_model.scored_documents,
    "language": language_id.predicted_languages,
    "lines": line_dedup.kept_line_digests,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0

"""Token-set similarity and the distributed best-match search."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from railspark.functions.name_index import NameIndex
from railspark.functions.similarity import Tokens, lcs_length, token_set_ratio
from railspark.operators import matching


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcäß -", max_size=25), st.text(alphabet="abcäß -", max_size=25))
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _lcs_dp(a, b)


def _ratio(x, y):
    return 0.0 if not x and not y else 200.0 * _lcs_dp(x, y) / (len(x) + len(y))


def _token_set_plain(a: str, b: str) -> float:
    A, B = set(a.split()), set(b.split())
    if not A or not B:
        return 0.0
    inter = sorted(A & B)
    t0 = " ".join(inter)
    t1 = " ".join(inter + sorted(A - B))
    t2 = " ".join(inter + sorted(B - A))
    return max(_ratio(t0, t1), _ratio(t0, t2), _ratio(t1, t2))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab cAB-", max_size=20), st.text(alphabet="ab cAB-", max_size=20))
def test_token_set_ratio_matches_plain_definition(a, b):
    assert abs(token_set_ratio(a, b) - _token_set_plain(a, b)) < 1e-9


def test_known_scores():
    assert token_set_ratio("Berlin Alpha", "Alpha") == 100.0
    assert token_set_ratio("Beta-Markt", "Beta Markt") == 90.0
    assert token_set_ratio("ALPHA", "Alpha") == 20.0
    assert token_set_ratio("GMA", "Alpha") == 25.0
    assert token_set_ratio("abcdefghij", "abcdefgxyz") == 70.0
    assert token_set_ratio("", "Alpha") == 0.0


def _brute_top(names, catalog, k):
    out = {}
    for n in names:
        scored = sorted(((-_token_set_plain(n, c), pos, c) for pos, c in catalog), key=lambda t: (t[0], t[1]))
        out[n] = [(c, pos, -s) for s, pos, c in scored[:k]]
    return out


short_names = st.text(alphabet="abcAß -", max_size=16)


@settings(max_examples=300, deadline=None)
@given(short_names, st.lists(short_names, max_size=12), st.integers(1, 4))
def test_index_bounds_every_score_and_finds_the_best(name, catalog, k):
    entries = list(enumerate(catalog))
    index = NameIndex(entries[::-1])
    for bound, other in zip(index.bounds(Tokens.of(name)), catalog):
        assert bound >= token_set_ratio(name, other)
    want = [(pos, c) for c, pos, _ in _brute_top([name], entries, k)[name]]
    assert [(pos, c) for pos, c, _ in index.top_k(name, k)] == want


def test_index_scores_few_of_the_pairs(spark, data_root):
    from railspark.plans import inputs
    from railspark.sources import tables

    root = f"{data_root}/sf0.1"
    names = [r.xml_station_name for r in matching.feed_names(inputs.accepted_plan(spark, root)).collect()]
    (index,) = matching.catalog_blocks(tables.station_catalog(spark, root))
    for name in names:
        index.top_k(name, 1)
    assert index.scored < 0.1 * len(names) * len(index.names)


def _catalog_frame(spark, catalog):
    return spark.createDataFrame(catalog, "catalog_pos bigint, name string")


def test_candidates_match_brute_force_with_ties_and_blocks(spark):
    rng = random.Random(7)
    words = ["Alpha", "Nord", "Süd", "Bf", "Markt", "Beta", "alpha", "Gamma", "Hbf", "Ost"]
    catalog = [(i, " ".join(rng.sample(words, rng.randint(1, 3)))) for i in range(23)]
    catalog.append((23, catalog[3][1]))  # a repeated catalogue name
    names = ["Berlin Alpha", "Alpha Nord", "Beta-Markt", "ALPHA", "GMA", "Ost Hbf ", "x"]
    expected = _brute_top(names, catalog, 3)
    names_df = spark.createDataFrame([(n,) for n in names], "xml_station_name string")
    for block_size in (100, 4):
        got = matching.match_candidates(names_df, _catalog_frame(spark, catalog), k=3, block_size=block_size)
        rows = {}
        for r in got.orderBy("xml_station_name", "rank").collect():
            rows.setdefault(r.xml_station_name, []).append((r.matched_station, r.catalog_pos, r.similarity_score))
        assert rows.keys() == expected.keys()
        for n in names:
            assert [(c, p) for c, p, _ in rows[n]] == [(c, p) for c, p, _ in expected[n]], (block_size, n)
            assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(rows[n], expected[n]))


def test_overrides_win_and_threshold_splits(spark):
    catalog = _catalog_frame(spark, [(0, "Alpha"), (1, "Alpha Nord"), (2, "Beta Markt"), (3, "Gamma")])
    names = spark.createDataFrame([(n,) for n in ["Berlin Alpha", "Alpha Nord", "Beta-Markt", "ALPHA", "GMA"]], "xml_station_name string")
    overrides = spark.createDataFrame(
        [(2, "GMA", "Gammma"), (5, "GMA", "Gamma"), (3, "Unused", "Alpha")],
        "line_no bigint, xml_station_name string, matched_station string",
    )
    matches = {r.xml_station_name: r for r in matching.match_with_overrides(names, catalog, overrides).collect()}
    assert (matches["GMA"].matched_station, matches["GMA"].similarity_score, matches["GMA"].match_type) == ("Gamma", 100.0, "manual")
    # The earlier entry wins the tie at 100 against the exact name.
    assert matches["Alpha Nord"].matched_station == "Alpha"
    assert matches["Beta-Markt"].similarity_score == 90.0
    accepted, unmatched = matching.split_matches(matching.match_with_overrides(names, catalog, overrides))
    assert {r.xml_station_name for r in unmatched.collect()} == {"ALPHA"}
    assert accepted.count() == 4


def test_matching_queries_against_brute_force_on_tables(spark, data_root):
    from railspark.plans import inputs
    from railspark.plans import matching as jobs
    from railspark.sources import tables

    root = f"{data_root}/sf0.01"
    catalog = [(r.catalog_pos, r.name) for r in tables.station_catalog(spark, root).collect()]
    names = [r.xml_station_name for r in matching.feed_names(inputs.accepted_plan(spark, root)).collect()]
    expected = _brute_top(names, sorted(catalog), 3)
    best = {r.xml_station_name: (r.matched_station, r.similarity_score) for r in jobs.best_catalog_match(spark, root).collect()}
    assert best.keys() == set(names)
    for n in names:
        assert best[n][0] == expected[n][0][0] and abs(best[n][1] - expected[n][0][2]) < 1e-9
    cands = {}
    for r in jobs.name_match_candidates(spark, root).collect():
        cands.setdefault(r.xml_station_name, {})[r.rank] = (r.matched_station, r.catalog_pos)
    for n in names:
        assert [cands[n][k] for k in sorted(cands[n])] == [(c, p) for c, p, _ in expected[n]]
    overrides = {}
    for r in sorted(tables.name_overrides(spark, root).collect(), key=lambda r: r.line_no):
        overrides[r.xml_station_name] = r.matched_station
    want = {}
    for n in names:
        if n in overrides:
            want[n] = (overrides[n], 100.0, "manual")
        elif expected[n][0][2] >= 70:
            want[n] = (expected[n][0][0], expected[n][0][2], "auto")
    got = {r.xml_station_name: (r.matched_station, r.similarity_score, r.match_type)
           for r in jobs.match_station_names(spark, root).collect()}
    assert got.keys() == want.keys()
    for n in want:
        assert got[n][0] == want[n][0] and got[n][2] == want[n][2] and abs(got[n][1] - want[n][1]) < 1e-9

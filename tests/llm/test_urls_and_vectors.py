"""URL verdicts and vector links against plain Python, and the pipeline end to end."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from railspark.llm import line_dedup, similar_vectors, url_filter
from railspark.llm.common import read_documents

URLS = [
    "https://Www.Example.ORG/es/1", "http://example.org/en/12?x=1", "http://example.org/en/2", "http://a.b.org", "http://notexample.org/es/",
    "https://x.com/fr/a#b", "https://x.com/de/", "https://x.net/fr/77", "https://x.net/de/78", "no scheme", "", None, "://", "http://x.net/" + "ü/" * 5000,
    "https://x.net/de/78",
]


def expected_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in url_filter.RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, score string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, verdict = expected_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or found[i].verdict) and found[i].verdict in ("allow", "block")
    assert found[7].verdict == "allow" and found[8].verdict == "block"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [similar_vectors.PIECE, 20])
def test_vector_links_equal_all_pairs(spark, monkeypatch, piece):
    """Clusters around invented directions, copies, and vectors without a direction."""
    monkeypatch.setattr(similar_vectors, "PIECE", piece)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    vectors = [(centres[i % 20] + rng.normal(size=32) * 0.12).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 32, None, [float("nan")] * 32, [None, *vectors[1][1:]], [x * 3 for x in vectors[2]]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, node int")
    fine = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    unit = np.array([v if ok else [0.0] * 32 for v, ok in zip(vectors, fine)])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    labels = np.arange(len(vectors))
    for _ in labels:
        labels = np.minimum(labels, np.where(links, labels, len(labels)).min(axis=1))
    found = sorted(map(tuple, similar_vectors.link_vectors(table).collect()))
    assert found == [(i, int(n), int(c), i == c) for i, (n, c) in enumerate(zip(links.sum(axis=1), labels))]
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(0)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 400, 64)))
    b = 0.6 * a + 0.8 * b
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    errors = []
    for seed in range(20):
        turn = similar_vectors.rotation(64, seed)
        estimates, width = similar_vectors.estimated_cosines(*similar_vectors.binary_codes(a @ turn), b @ turn)
        error = np.diag(estimates) - (a * b).sum(axis=1)
        assert (np.abs(error) <= similar_vectors.ERRORS * width).mean() > 0.999
        errors.append(error)
    assert abs(np.mean(errors)) < 0.005


def test_dropped_lines_equal_sql(spark, small):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        want = Counter(db.execute(line_dedup.KEPT_LINE_DIGESTS_SQL).fetchall())
    assert Counter(map(tuple, line_dedup.kept_line_digests(read_documents(spark, small)).collect())) == want


def test_pipeline_keeps_documents_and_columns(spark, odd):
    docs = read_documents(spark, odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).schema.names == docs.schema.names
    found = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "text", "ids", "starts", "ends"} <= set(found.columns)
    assert 0 < found.select("doc_id").distinct().count() <= docs.count()

"""Judge URLs by rules and, where no rule fits, by two character language models.

The URLs that rules allow train one variable-order Markov model, those that
rules block another.  Both predict a character from up to two before it; a
longer context counts the more often it was seen (Witten-Bell smoothing), down
to an even distribution.  A URL's score is the difference of both
log-likelihoods per character, and the border between the verdicts lies
equally many standard deviations from the mean scores of both training sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.workspace import cut_lineage

#: Verdict, host and path start of each rule; it holds for the host and all its subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Characters that models tell apart, by position from 1; digits count as 0, all others as the last symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0.-/"
SYMBOLS = 32

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null or without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as struct(rule, verdict)."""
    fits = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fits = F.when(here, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _symbols() -> Column:
    """Symbols of host and path, with a final 0 for the end."""
    text = F.translate(F.translate(F.concat("host", "path"), UPPER, LOWER), "123456789", "000000000")
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    return F.concat(F.transform(letters, _symbol), F.array(F.lit(0)))


def _symbol(char: Column) -> Column:
    return F.coalesce(F.nullif(F.position(char, F.lit(ALPHABET)), F.lit(0)), F.lit(SYMBOLS - 1))


def character_model(trigrams: DataFrame) -> DataFrame:
    """Smoothed log ratio of both models for every trigram code, as one row with one array.

    ``trigrams`` has (code, allowed, blocked) counts; a code is two context
    symbols and the next one in base SYMBOLS.  The array always has SYMBOLS^3
    entries, whatever the number of URLs.
    """
    codes = trigrams.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "code")
    full = codes.join(trigrams, "code", "left").select(
        "code",
        F.floor(F.col("code") / SYMBOLS).alias("two"),
        F.floor(F.col("code") / SYMBOLS % SYMBOLS).alias("one"),
        (F.col("code") % SYMBOLS).alias("next"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("allowed", "blocked")),
    )

    def log_probability(count: str) -> Column:
        guess = F.lit(1.0 / SYMBOLS)
        for context in ([], ["one"], ["two"]):
            seen = F.sum(count).over(Window.partitionBy(*context, F.lit(0)))
            own = F.sum(count).over(Window.partitionBy(*context, "next"))
            kinds = F.size(F.collect_set(F.when(F.col(count) > 0, F.col("next"))).over(Window.partitionBy(*context, F.lit(0))))
            guess = (own + F.greatest(kinds, F.lit(1)) * guess) / (seen + F.greatest(kinds, F.lit(1)))
        return F.log(guess)

    ratios = full.select("code", (log_probability("allowed") - log_probability("blocked")).alias("ratio"))
    return ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("code", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every row's ``url``.

    Returns page_id, host, path, rule (null where none fits), verdict and
    score.  A URL at the border is allowed, and so are null URLs, which have
    score 0 against a border that is 0 when either training set is empty.
    Repeated rows are judged and counted like any other.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = parts.withColumn("fit", _fitting_rule(rules)).withColumn("symbols", _symbols())
    shifted = F.zip_with(
        F.concat(F.array(F.lit(0), F.lit(0)), "symbols"),
        F.concat(F.array(F.lit(0)), "symbols"),
        lambda a, b: a * SYMBOLS + F.coalesce(b, F.lit(0)),
    )
    codes = F.slice(F.zip_with(shifted, "symbols", lambda ab, c: ab * SYMBOLS + c), F.lit(1), F.size("symbols"))
    known = known.withColumn("codes", codes)
    trigrams = (
        known.where("fit IS NOT NULL")
        .select("fit.verdict", F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    )
    model = cut_lineage(character_model(cut_lineage(trigrams)))
    total = F.aggregate("codes", F.lit(0.0), lambda sum_, code: sum_ + F.get("ratios", code))
    scored = known.join(F.broadcast(model)).withColumn("score", total / F.size("codes")).drop("ratios", "codes", "symbols")
    spread = scored.where("fit IS NOT NULL").groupBy("fit.verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd"))
    found = {r.verdict: r for r in spread.collect()}
    border = 0.0
    if len(found) == 2:
        a, b = found["allow"], found["block"]
        both = a.sd + b.sd
        border = (a["mean"] * b.sd + b["mean"] * a.sd) / both if both else (a["mean"] + b["mean"]) / 2
    own = F.when((F.col("score") >= border) | (F.col("host") == ""), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"), "score")

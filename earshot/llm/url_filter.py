"""URL filtering by rules, and by two character language models where no rule fits.

The models are learned from most of the URLs that rules accept and reject. Each is a
variable-order Markov model: the probability of a character after its last
``ORDER`` characters is smoothed with that after one character less, down to the
plain character frequency. A URL's score is its log-likelihood under the model of
rejected URLs minus that under the other, divided by its length. The limit is set
on the judged URLs that the models did not learn from, where the scores of both
kinds are equally many standard deviations away.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir

ORDER = 4
SMOOTHING = 2.0
# One in this many of the judged URLs sets the limit; and runs above this share of all are called frequent.
HELD_OUT = 5
FREQUENT = 1e-4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_START = "\x02"


class Rule(NamedTuple):
    """A rule for a host with its subdomains, and the paths that start with ``path``."""

    allow: bool
    host: str
    path: str


RULES = (Rule(True, "org", "/"), Rule(False, "example.org", "/es/"), Rule(False, "example.org", "/en/1"),
         Rule(True, "com", "/fr/"), Rule(False, "com", "/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _whole_url(url: Column) -> Column:
    """The URL with its host's A-Z as a-z, or null when empty."""
    parts = r"(?s)^(.*?://)([^/?#]*)(.*)$"
    host = F.translate(F.regexp_extract(url, parts, 2), _UPPER, _LOWER)
    split = F.concat(F.regexp_extract(url, parts, 1), host, F.regexp_extract(url, parts, 3))
    return F.coalesce(F.nullif(split, F.lit("")), F.nullif(url, F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``allow``, or null."""
    return F.array_max(F.array(*(
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
               F.struct(F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"),
                        F.lit(rule.allow).alias("allow"))) for rule in rules)))


def _gram_scores(grams: DataFrame) -> DataFrame:
    """The log-likelihood difference of the last character of each ``gram``, and its ``total``.

    ``grams`` has every gram once, with its number of occurrences in accepted
    and rejected URLs (0 for grams that only others have).
    """
    kinds = ("accepted", "rejected")
    scored = grams.withColumns({"_last": F.substring("gram", ORDER + 1, 1)} | {f"p_{kind}": F.lit(1.0 / 65536) for kind in kinds})
    for order in range(ORDER + 1):
        scored = scored.withColumn("_context", F.substring("gram", ORDER + 1 - order, order))
        if order < 2:
            # All grams share few of these contexts, so their counts are added up in a small table of its own.
            counts = (scored.groupBy("_context", "_last").agg(*(F.sum(kind).alias(f"_{kind}") for kind in kinds))
                            .withColumns({f"_all_{kind}": F.sum(f"_{kind}").over(Window.partitionBy("_context")) for kind in kinds}))
            scored = scored.join(counts, ["_context", "_last"])
        else:
            scored = scored.withColumns(
                {f"_all_{kind}": F.sum(kind).over(Window.partitionBy("_context")) for kind in kinds}
                | {f"_{kind}": F.sum(kind).over(Window.partitionBy("_context", "_last")) for kind in kinds})
        scored = scored.select("gram", "total", *kinds, "_last", *(
            ((F.col(f"_{kind}") + SMOOTHING * F.col(f"p_{kind}")) / (F.col(f"_all_{kind}") + SMOOTHING)).alias(f"p_{kind}")
            for kind in kinds))
    return scored.select("gram", "total", F.log(F.col("p_rejected") / F.col("p_accepted")).alias("difference"))


def _limit(scores: DataFrame) -> float:
    """The score above which a URL is blocked; infinite unless URLs of both kinds were judged by rule."""
    parts = {"held": F.when(~F.col("learned"), F.col("score")), "all": F.col("score")}
    rows = scores.where("allow is not null").groupBy("allow").agg(*(
        of(score).alias(f"{name}_{part}") for part, score in parts.items()
        for name, of in (("mean", F.avg), ("spread", F.stddev_pop)))).collect()
    kinds = {row.allow: row for row in rows}
    if len(kinds) < 2:
        return float("inf")
    # Among a handful of judged URLs the models may have learned from all of one kind.
    part = "all" if any(row.mean_held is None for row in rows) else "held"
    (low, inner), (high, outer) = ((kinds[allow][f"mean_{part}"], kinds[allow][f"spread_{part}"] + 1e-9) for allow in (True, False))
    return (low * outer + high * inner) / (inner + outer)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    ``verdict`` is that of the longest fitting rule, else the models', which
    learn from and score whole URLs, with what follows ``?`` or ``#``. The
    score is null for null and empty URLs, which are allowed, as is
    everything undecided while the rules accept or reject no URL to learn from.
    Repeated rows are judged each, URLs of any length are scored whole, and an
    empty table gives no rows.

    Runs of characters that most URLs share are few, whatever the size of the table
    (``1 / FREQUENT`` at most), so their scores are sent to every task and only
    the others are joined by a shuffle.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), _whole_url(F.col("url")).alias("site"))
                   .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    sites = (judged.where("site is not null").groupBy("site", F.col("fit.allow").alias("allow")).count()
                   .withColumn("learned", F.pmod(F.xxhash64("site"), F.lit(HELD_OUT)) != 0))
    padded = F.concat(F.lit(_START * ORDER), F.col("site"))
    runs = F.regexp_extract_all(padded, F.lit("(?s)(?=(.{%d}))." % (ORDER + 1)), F.lit(1))
    exploded = sites.select("*", F.explode(runs).alias("gram"))
    kinds = {"accepted": F.col("allow") & F.col("learned"), "rejected": ~F.col("allow") & F.col("learned")}
    grams = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("total"), *(
        F.sum(F.when(kind, F.col("count")).otherwise(0)).alias(name) for name, kind in kinds.items())).checkpoint()
    weighed = _gram_scores(grams).checkpoint()
    least = FREQUENT * (grams.agg(F.sum("total")).first()[0] or 0)
    frequent = F.broadcast(weighed.where(F.col("total") > least).select("gram", F.col("difference").alias("frequent")))
    met = exploded.join(frequent, "gram", "left")
    rare = met.where("frequent is null").join(weighed.where(F.col("total") <= least), "gram")
    columns = ["site", "allow", "learned"]
    scores = (met.where("frequent is not null").select(*columns, F.col("frequent").alias("difference"))
                 .unionByName(rare.select(*columns, "difference"))
                 .groupBy(*columns).agg(F.avg("difference").alias("score")).checkpoint())
    allowed = F.coalesce(F.col("fit.allow"), F.col("score") <= _limit(scores), F.lit(True))
    return judged.join(scores.select("site", "score"), "site", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")

"""Secrets in texts: plain credentials, and weak parts linked within a scope.

Three kinds are secrets by themselves: assigned passwords or keys, cloud access
ids, and long hexadecimal strings. Three kinds are weak: account names, bare
key-like strings, and endpoints. A weak part is reported only when the parts
that complete it lie within ``SCOPE`` characters, from the end of one part to the
start of the next: a name with a secret, a bare key with an identifier, an
endpoint with both.

All positions are code points, ends exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200


class Kind(NamedTuple):
    name: str
    role: str
    strong: bool
    pattern: str
    value_group: int
    fewest: int


KINDS = (
    Kind("assign", "secret", True,
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Kind("hex", "secret", True, r"[0-9a-f]{32,}", 0, 32),
    Kind("name", "identifier", False,
         r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", 1, 3),
    Kind("key", "secret", False, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    Kind("endpoint", "endpoint", False,
         r"""[a-z]{2,10}://[^\x00-\x20"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])""", 0, 7),
)


def _matches(text: Column, rank: int, kind: Kind) -> Column:
    """Each match as its place, the characters before it since the last one, and its length."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = (lambda m: F.length(F.regexp_extract(m, kind.pattern, kind.value_group))) if kind.value_group else F.length
    listed = F.zip_with(found, F.slice(F.split(text, kind.pattern), F.lit(1), F.size(found)), lambda m, gap: F.struct(
        F.lit(rank).alias("rank"), F.length(gap).alias("gap"), F.length(m).alias("length"),
        (value(m) >= kind.fewest).alias("holds")))
    placed = F.transform(listed, lambda m, at: F.struct(
        m["rank"].alias("rank"), at.alias("place"), m["gap"].alias("gap"), m["length"].alias("length"),
        m["holds"].alias("holds")))
    return F.when(F.regexp_like(text, pattern), placed)


def credential_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` of every row of ``docs``.

    ``spans`` lists the reported parts by start, then kind: ``start``, ``rank``
    (place in ``KINDS``), ``end``, ``kind``, and ``reached``, the furthest end of
    the spans before it. Null and empty texts have none. Rows that repeat a
    ``doc_id`` are judged one by one; ``text_key`` tells their texts apart.
    Only the matches are shuffled, not the texts, and each row's matches are
    linked with the nearest parts before and after them.
    """
    text = F.col("text")
    parts = F.concat(*(F.coalesce(_matches(text, rank, kind), F.array().cast(
        "array<struct<rank:int,place:int,gap:int,length:int,holds:boolean>>")) for rank, kind in enumerate(KINDS)))
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), parts.alias("parts"))
                .withColumn("row", F.monotonically_increasing_id())
                .select("row", "doc_id", "text_key", F.explode_outer("parts").alias("part"))
                .select("row", "doc_id", "text_key", "part.*")
                .repartition("row"))
    so_far = Window.partitionBy("row", "rank").orderBy("place")
    before = (Window.partitionBy("row").orderBy("start", "rank")
                    .rowsBetween(Window.unboundedPreceding, -1))
    after = (Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    role = F.element_at(F.array(*(F.lit(k.role) for k in KINDS)), F.col("rank") + 1)
    strong = F.element_at(F.array(*(F.lit(k.strong) for k in KINDS)), F.col("rank") + 1)
    # A match that does not hold still counts towards the positions after it.
    placed = (rows.withColumn("end", F.sum(F.col("gap").cast("long") + F.col("length")).over(so_far))
                  .withColumn("start", F.col("end") - F.col("length"))
                  .withColumn("role", F.when(F.col("holds"), role)))

    def is_near(part: str) -> Column:
        last_end = F.max(F.when(F.col("role") == part, F.col("end"))).over(before)
        next_start = F.min(F.when(F.col("role") == part, F.col("start"))).over(after)
        return F.coalesce(F.least(F.col("start") - last_end, next_start - F.col("end")) <= SCOPE, F.lit(False))

    with_near = placed.withColumns({f"near_{part}": is_near(part) for part in ("secret", "identifier")})
    complete = (F.when(F.col("role") == "identifier", F.col("near_secret"))
                 .when(F.col("role") == "secret", F.col("near_identifier"))
                 .otherwise(F.col("near_secret") & F.col("near_identifier")))
    reported = F.coalesce(F.col("holds") & (strong | complete), F.lit(False))
    span = F.struct("start", "rank", "end",
                    F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("rank") + 1).alias("kind"),
                    F.coalesce("reached", F.lit(0)).alias("reached"))
    return (with_near.withColumn("reported", reported)
                     .withColumn("reached", F.max(F.when(F.col("reported"), F.col("end"))).over(before))
                     .groupBy("row", "doc_id", "text_key")
                     .agg(F.sort_array(F.collect_list(F.when(F.col("reported"), span))).alias("spans"))
                     .drop("row"))


def redact_credentials(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``; all rows and columns stay."""
    spans = (credential_spans(docs).where(F.size("spans") > 0)
             .dropDuplicates(["doc_id", "text_key"]))
    # The input row is one struct, so its columns clash with none of the spans'.
    text = F.col("row.text")
    last = F.greatest(F.element_at("spans", -1)["reached"], F.element_at("spans", -1)["end"])
    pieces = F.transform("spans", lambda s: F.when(
        s["start"] >= s["reached"],
        F.concat(F.substr(text, (s["reached"] + 1).cast("int"), (s["start"] - s["reached"]).cast("int")),
                 F.lit(mark))).otherwise(F.lit("")))
    clean = F.concat(F.array_join(pieces, ""), F.substr(text, (last + 1).cast("int")))
    joined = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")).join(
        spans, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_key")), "left")
    return joined.withColumn("row", F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(clean))).select("row.*")

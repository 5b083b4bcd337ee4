"""How long tracks stay in their listeners' top tens, from a ranking made anew every day.

Plays are counted once per user, track and UTC day. A ranking as of a midnight
sums whole days, so a further day needs its own plays and the stored counts,
never the history again.

The rankings of all days are made from one copy of the counts: each user's counts
meet in one group, which keeps one running number per track and goes through the days.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C
from earshot.operators.listening import distinct_plays

# Users are dealt into so many groups; more than a cluster has cores, so that each holds a small part of the counts.
_GROUPS = 512
_HISTORY = "user_id string, track_id long, days int, first_day date, last_day date, best_rank int"


def daily_play_counts(plays: DataFrame, first: date, end: date) -> DataFrame:
    """user_id, track_id, day, plays: distinct plays on each UTC day from ``first`` to before ``end``."""
    start, stop = (C.ts_literal(datetime.combine(day, time(), timezone.utc)) for day in (first, end))
    known = plays.where(F.col("track_id").isNotNull() & (F.col("played_at") >= start) & (F.col("played_at") < stop))
    # Copies of a play are alike in user and track, so one shuffle serves both steps.
    together = known.select("play_id", "user_id", "track_id", "played_at").repartition("user_id", "track_id")
    return (distinct_plays(together, "user_id", "track_id", "played_at")
            .groupBy("user_id", "track_id", C.utc_day("played_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays")))


def count_steps(counts: DataFrame, first: date, last: date, days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """user_id, track_id, since, until, plays: the plays of the ``days`` before each day from ``first`` to ``last``.

    Days without a play in their window are in no step. Several counts of one
    user, track and day add up, so counts of late plays may simply be appended.
    """
    enters = F.struct(F.date_add("day", 1).alias("day"), F.col("plays").alias("change"))
    leaves = F.struct(F.date_add("day", days + 1).alias("day"), (-F.col("plays")).alias("change"))
    changes = (counts.select("user_id", "track_id", F.explode(F.array(enters, leaves)).alias("at"))
                     .groupBy("user_id", "track_id", F.greatest("at.day", F.lit(first)).alias("since"))
                     .agg(F.sum("at.change").alias("change")).where(F.col("since") <= F.lit(last)))
    in_order = Window.partitionBy("user_id", "track_id").orderBy("since")
    return changes.select(
        "user_id", "track_id", "since",
        F.coalesce(F.date_sub(F.lead("since").over(in_order), 1), F.lit(last)).alias("until"),
        F.sum("change").over(in_order).alias("plays")).where(F.col("plays") > 0)


def _first_places(group: np.ndarray, counts: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Which items are among the ``top`` highest counts of their group, and their ranks; the earlier one on ties.

    ``group`` is in order.
    """
    most, bits = int(counts.max(initial=0)) + 1, len(counts).bit_length()
    keys = group * most + (most - 1 - counts)
    if (int(keys.max(initial=0)) + 1) << bits < 1 << 63:
        order = np.sort(keys << bits | np.arange(len(keys))) & (1 << bits) - 1
    else:
        order = np.argsort(keys, kind="stable")
    rank = np.arange(len(order)) - np.searchsorted(group, group) + 1
    return order[rank <= top], rank[rank <= top]


def _rank_days(counts: pa.Table, first: date, last: date, days: int, top: int) -> pa.Table:
    """The history of the users in ``counts``."""
    users = counts.column("user_id").combine_chunks().dictionary_encode("encode")
    user, track, plays = users.indices.to_numpy(), counts.column("track_id").to_numpy(), counts.column("plays").to_numpy()
    day = counts.column("day").cast(pa.int32()).to_numpy()
    order = np.lexsort((track, user))
    new = np.concatenate([[True], (np.diff(user[order]) != 0) | (np.diff(track[order]) != 0)])
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    user, track = user[order][new].astype(np.int64), track[order][new]
    by_day = np.argsort(day, kind="stable")
    pair, plays, day = pair[by_day], plays[by_day], day[by_day]

    start, end = (at.toordinal() - date(1970, 1, 1).toordinal() for at in (first, last))
    heard, in_top, first_day, last_day = (np.zeros(len(user), np.int64) for _ in range(4))
    best, counted, left = np.full(len(user), top + 1), 0, 0
    for at in range(start, end + 1):
        until, since = np.searchsorted(day, [at, at - days])
        np.add.at(heard, pair[counted:until], plays[counted:until])
        np.subtract.at(heard, pair[left:since], plays[left:since])
        counted, left = until, since
        active = np.flatnonzero(heard)
        places, rank = _first_places(user[active], heard[active], top)
        found = active[places]
        first_day[found] = np.where(in_top[found] == 0, at, first_day[found])
        last_day[found] = at
        in_top[found] += 1
        best[found] = np.minimum(best[found], rank)
    ever = np.flatnonzero(in_top)
    dates = (pa.array(values[ever].astype(np.int32)).cast(pa.date32()) for values in (first_day, last_day))
    return pa.table([users.dictionary.take(pa.array(user[ever])), pa.array(track[ever]), pa.array(in_top[ever].astype(np.int32)), *dates,
                     pa.array(best[ever].astype(np.int32))],
                    ["user_id", "track_id", "days", "first_day", "last_day", "best_rank"])


def top_ten_history(counts: DataFrame, first: date, last: date, top: int = S.DEFAULT_PAGE_LIMIT,
                    days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """user_id, track_id, days, first_day, last_day, best_rank for tracks ever among a user's ``top``.

    ``counts`` are those of ``daily_play_counts``, from a whole window before ``first`` on.
    """
    def rank(group: pa.Table) -> pa.Table:
        return _rank_days(group, first, last, days, top)

    return (counts.select("user_id", "track_id", "day", "plays")
                  .groupBy(F.pmod(F.xxhash64("user_id"), F.lit(_GROUPS)).alias("part")).applyInArrow(rank, _HISTORY))


def history_start(first: date, days: int = S.MEDIUM_TERM_DAYS) -> date:
    """The first day whose plays count in a ranking as of ``first``."""
    return first - timedelta(days=days)

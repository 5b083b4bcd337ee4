"""The shape of landed JSON payloads, and how it changes from day to day.

A shape is every path of a payload with the types found there. JSON nests to any
depth and one array may mix types, which no fixed schema states, so each text is
walked where it lies: only paths and type names leave the task, never a value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _reject(name: str):
    raise ValueError(f"{name} is not JSON")


def paths_of(text: str | None) -> set[tuple[str, str]]:
    """Each path of a JSON text with its type, as in ``("$.items[].name", "string")``; none unless it is one valid value."""
    if text is None:
        return set()
    try:
        # Integers are read as floats, since only their type counts and they may have any length.
        waiting = [("$", json.loads(text, parse_int=float, parse_constant=_reject))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, value = waiting.pop()
        # A key may hold half of a surrogate pair, which UTF-8 cannot.
        found.add((path.encode("utf-8", "replace").decode(), _TYPES[type(value)]))
        if isinstance(value, dict):
            waiting.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            waiting.extend((f"{path}[]", element) for element in value)
    return found


def _distinct_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The paths of each batch of payloads, once per source and day."""
    for batch in batches:
        found = {(source, day, *entry) for source, day, text in batch.itertuples(index=False) for entry in paths_of(text)}
        yield pd.DataFrame(list(found), columns=["source", "day", "path", "type"])


def daily_shapes(payloads: DataFrame) -> DataFrame:
    """source, day, path, types of ``payloads`` (source, day, text); texts that are not one JSON value have none."""
    entries = (payloads.select("source", "day", "text")
                       .mapInPandas(_distinct_paths, "source string, day date, path string, type string"))
    return entries.groupBy("source", "day", "path").agg(F.array_sort(F.collect_set("type")).alias("types"))


def shape_changes(shapes: DataFrame) -> DataFrame:
    """source, day, path, change, old_types, new_types where a source differs from its previous day with payloads.

    Every payload has the path ``$``, so a source's days are those of that path.
    Its first day has nothing to be compared with.
    """
    by_day = Window.partitionBy("source").orderBy("day")
    days = shapes.where("path = '$'").select("source", "day", F.lag("day").over(by_day).alias("previous"),
                                             F.lead("day").over(by_day).alias("next"))
    none = F.array().cast("array<string>")
    now = F.struct("day", F.col("types").alias("new"), none.alias("old"))
    later = F.struct(F.col("next").alias("day"), none.alias("new"), F.col("types").alias("old"))
    sides = (shapes.join(days, ["source", "day"])
                   .select("source", "path", F.inline(F.array(F.when(F.col("previous").isNotNull(), now),
                                                              F.when(F.col("next").isNotNull(), later)))))
    change = (F.when(F.size("old_types") == 0, "new").when(F.size("new_types") == 0, "missing").otherwise("retyped"))
    return (sides.where("day is not null").groupBy("source", "day", "path")
                 .agg(F.max("old").alias("old_types"), F.max("new").alias("new_types"))
                 .where("old_types <> new_types")
                 .select("source", "day", "path", change.alias("change"), "old_types", "new_types"))

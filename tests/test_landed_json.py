"""Which texts count as one complete JSON value, and how odd values are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.functions import json as J
from earshot.operators import responses


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":[1,2]} ', True), ("3", True), ('{"id":"a","id":"b"}', True),
    ('{"a":1}]', False), ('{"a":1}] rest', False), ('{"a":1} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":', False), ("<html>", False), ("", False),
])
def test_only_one_complete_value_is_valid(spark, text, valid):
    J.accept_repeated_keys(spark)
    row = spark.createDataFrame([(text,)], "text string").select(J.is_json_value("text")).first()
    assert row[0] is valid


def test_a_huge_offset_gives_no_position_and_stops_nothing(spark):
    bodies = [(1, '{"offset":3000000000,"items":[{"id":7}]}'), (2, '{"offset":9223372036854775807,"items":[{"id":8}]}'),
              (3, '{"offset":10,"items":[{"id":9}]}')]
    rows = spark.createDataFrame(bodies, "response_id long, body string").withColumns(
        {"user_id": F.lit("u"), "endpoint": F.lit(responses.TOP_TRACKS_ENDPOINT), "status": F.lit(200)})
    assert {r.response_id: r.position for r in responses.top_track_items(rows).collect()} == {1: None, 2: None, 3: 11}

"""Every query on empty tables returns an empty result with its full schema."""

from __future__ import annotations

import pytest

from earshot.__main__ import available_queries
from earshot.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(folder), name))
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_queries()))
def test_empty_tables_give_empty_results(spark, empty_dir, name):
    df = available_queries()[name](spark, empty_dir)
    assert len(df.columns) > 0
    assert df.count() == 0

"""Resolving raw paging parameters into the page a request asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C


def with_paging(requests: DataFrame) -> DataFrame:
    """Adds ``is_bad``, ``page_limit`` and ``page_offset`` (both null when bad).

    A null or empty value takes the default; anything else must be one to nine
    ASCII digits.
    """
    bad = C.page_is_bad("limit_raw") | C.page_is_bad("offset_raw")
    return requests.withColumns({
        "is_bad": bad,
        "page_limit": F.when(~bad, C.page_value("limit_raw", S.DEFAULT_PAGE_LIMIT)),
        "page_offset": F.when(~bad, C.page_value("offset_raw", S.DEFAULT_PAGE_OFFSET)),
    })

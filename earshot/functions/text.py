"""Comparing words of natural language text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Letters, digits and combining marks; every other character ends a word.
_WORD = r"[\p{L}\p{Nd}\p{M}]+"


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """The text in Unicode form NFC and lower case; Spark has no function for the form."""
    return texts.map(lambda text: unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower()), na_action="ignore")


def words_of(text: Column) -> Column:
    """The distinct whole words of a folded text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))

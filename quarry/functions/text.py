"""Column helpers for text checks Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

# JSON white space, the characters the reading rules treat as blank.
OUTER_SPACE = r"^[ \t\n\r]|[ \t\n\r]\z"
CONTROL = r"[\x00-\x1f]"
MAX_SAFE_INTEGER = "9007199254740992"


@pandas_udf(BooleanType())
def _not_nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else not unicodedata.is_normalized("NFC", v))


def not_nfc(col: Column) -> Column:
    """True when the string differs from its Unicode NFC form (Arrow-batched)."""
    return _not_nfc(col)


def beyond_double_precision(integer_text: Column) -> Column:
    """True for JSON integer text whose absolute value exceeds 2^53."""
    digits = F.regexp_replace(integer_text, "^-", "")
    return (F.length(digits) > len(MAX_SAFE_INTEGER)) | (
        (F.length(digits) == len(MAX_SAFE_INTEGER)) & (digits > F.lit(MAX_SAFE_INTEGER)))

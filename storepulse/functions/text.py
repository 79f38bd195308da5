"""String helpers for trimming, null normalization, tokenization and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column

WHITESPACE = " \t\r\n\v\f"

# CSV field values that spreadsheets and DataFrame libraries use to represent missing data.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty after trimming, or null for null input."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def null_if_token(
    text: ColumnOrName, tokens: Sequence[str | Column] = NULL_TOKENS
) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an ordered array of lowercase words, each a sequence of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the key as a string. Deterministic across tasks, with no lookup or counter."""
    return F.md5(as_column(natural_key).cast("string"))

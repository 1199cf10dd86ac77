"""Text normalisers as Spark column expressions.

Unicode compatibility normalisation (NFKC / NFKD) and full case folding have no
JVM built-in, so they run in small Arrow-batched pandas UDFs; everything else
is native `regexp_replace` inside whole-stage codegen. Java regexes are ASCII by
default, so every pattern that relies on \\s, \\w or \\b carries the (?U) flag.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfkc_fold_one(value: str) -> str:
    return unicodedata.normalize("NFKC", value).casefold()


@F.pandas_udf(T.StringType())
def _nfkc_casefold(values: pd.Series) -> pd.Series:
    return values.map(_nfkc_fold_one, na_action="ignore")


# Marked non-deterministic only so Catalyst never copies the call into a pushed
# filter or a second projection: each value crosses into Python once.
_nfkc_casefold_once = _nfkc_casefold.asNondeterministic()


def nfkc_casefold(c: Column) -> Column:
    """Unicode NFKC followed by full case folding (so ß and ẞ become ss)."""
    return _nfkc_casefold_once(c)


def _ascii_fold_one(value: str) -> str:
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _nfkd_ascii(values: pd.Series) -> pd.Series:
    return values.map(_ascii_fold_one, na_action="ignore")


def nfkd_ascii(c: Column) -> Column:
    """Unicode NFKD with every non-ASCII character dropped (ü -> u)."""
    return _nfkd_ascii(c)


# Quote characters deleted by the normaliser: “ ” „ " ' ´ `
QUOTE_CHARS = "“”„\"'´`"
_QUOTES_RE = "[" + QUOTE_CHARS.replace("\\", "\\\\") + "]"
_WS_RE = "(?U)\\s+"
_EDGE_RE = "^[ ,;]+|[ ,;]+$"


def _finish(c: Column) -> Column:
    """Squeeze white space, strip spaces, commas and semicolons, '' -> NULL."""
    c = F.regexp_replace(c, _WS_RE, " ")
    c = F.regexp_replace(c, _EDGE_RE, "")
    return F.nullif(c, F.lit(""))


def norm_text(col: Column | str) -> Column:
    """Normal form of a name or id: NFKC, case fold, ß->ss, quotes removed,
    white space squeezed, edges stripped of ' ,;', empty -> NULL."""
    c = nfkc_casefold(F.col(col) if isinstance(col, str) else col)
    c = F.replace(c, F.lit("ß"), F.lit("ss"))
    c = F.regexp_replace(c, _QUOTES_RE, "")
    return _finish(c)


# "str" for a street: before a house number also at the end of a word, else as a word; a dot belongs to it.
STREET_RE = "(?U)(?:str\\.?(?=\\s*\\d)|(?<!\\w)str(?:\\.|(?!\\w)))"


def norm_address_from_norm(c: Column) -> Column:
    """Address rules applied on an already normalised text (see norm_address)."""
    parts = F.split(F.regexp_replace(c, STREET_RE, "strasse"), ",")
    return _finish(F.array_join(F.transform(parts, lambda part: F.regexp_replace(part, "(?U)^\\s+|\\s+$", "")), ", "))


def norm_address(col: Column | str) -> Column:
    """Normal form of a postal address: norm_text, then 'str'/'str.' before a
    number and as a whole word becomes 'strasse', commas get one blank after."""
    return norm_address_from_norm(norm_text(col))

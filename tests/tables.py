"""Input tables as pandas frames, their normal forms, and a plain dependency score.

Normal forms come from the library, so that tests of what builds on them don't
state them twice; test_normal_forms.py holds them against values worked out by hand.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import SparkSession

from civicmatch.functions.text import norm_address, norm_text


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _forms(values, rule):
    known = sorted({v for v in values if isinstance(v, str)})
    rows = SparkSession.getActiveSession().createDataFrame([(v,) for v in known], "raw string").select("raw", rule("raw")).collect()
    forms = dict(map(tuple, rows))
    return pd.Series([forms.get(v) if isinstance(v, str) else None for v in values], index=values.index if isinstance(values, pd.Series) else None, dtype=object)


def normal_texts(values):
    return _forms(values, norm_text)


def normal_addresses(values):
    return _forms(values, norm_address)


def dependency(rows, determinants, dependent):
    """Rows without a NULL, and the share of them that have the commonest dependent value of their group."""
    seen = defaultdict(Counter)
    for *key, value in rows[[*determinants, dependent]].itertuples(index=False):
        if not any(pd.isna(v) for v in (*key, value)):
            seen[tuple(key)][value] += 1
    total = sum(c.total() for c in seen.values())
    return total, sum(max(c.values()) for c in seen.values()) / total if total else None

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles. Fingerprints within two bits of each other are linked, and linked
documents form groups.

Search: fingerprints are cut into segments and filed in one table per segment.
Two fingerprints within two bits of each other differ in at most one bit of some
segment, so each fingerprint looks up the small Hamming ball round each of its
segments and compares the whole fingerprints that it finds there.

Near copies by the thousand share whole segments, and comparing them all with
each other would take ever more time. A segment value that many fingerprints
share is therefore split by the other segments: its fingerprints are filed under
all whole values one bit away. Any two of them that differ in two bits meet at
the value halfway, and no value is within one bit of more than 65 fingerprints.
So the work for each fingerprint is bounded, and no link is lost.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.operators.components import connected_components
from civicmatch.session import stage
from civicmatch.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, repeats included.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    words than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle + 1)
    ends = starts[shingle:] if len(words) >= shingle else starts[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j - 1], SEED) for i, j in zip(starts, ends)), "<u8", n)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Column of the fingerprints of a text column; NULL counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _ball(width: int, radius: int) -> list[int]:
    """What to flip in a value of `width` bits to reach all values within `radius` bits, as signed longs."""
    flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return np.array(flips, "u8").view("i8").tolist()


def _flipped(value: str, flips: list[int]) -> Column:
    return F.explode(F.transform(F.lit(flips), lambda flip: F.col(value).bitwiseXOR(flip)))


def fingerprint_links(found: DataFrame, max_bits: int = 2, segments: int = 2, crowd: int = 16) -> DataFrame:
    """(a, b) links that connect all fingerprints within `max_bits` bits of each other.

    `found` has one long column of distinct fingerprints; it is read several
    times. Segment values of more than `crowd` fingerprints are split; neither
    that number nor `segments`, a divisor of 64, changes which fingerprints are
    connected. `max_bits` is 0 or 2: an odd distance has no value halfway.
    """
    if max_bits not in (0, 2) or BITS % segments:
        raise ValueError("max_bits must be 0 or 2, and segments a divisor of 64")
    width = BITS // segments
    value, key = F.col(found.columns[0]), ["segment", "part"]
    parts = [F.shiftrightunsigned(value, s * width).bitwiseAND((1 << width) - 1 if segments > 1 else -1) for s in range(segments)]
    filed = found.select(value.alias("a"), F.posexplode(F.array(*parts)).alias(*key))
    crowded = filed.groupBy(key).count().where(F.col("count") > crowd).select(key)

    table = filed.join(crowded, key, "left_anti")
    asked = filed.select(F.col("a").alias("b"), "segment", _flipped("part", _ball(width, max_bits // segments)).alias("part"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    matches = asked.join(table, key).where(near & (F.col("a") != F.col("b"))).select("a", "b")

    # Those that meet at one whole value are linked to the smallest of them, which joins them all.
    dense = filed.join(crowded, key, "left_semi").select("a").distinct()
    met = dense.select("a", _flipped("a", _ball(BITS, max_bits // 2)).alias("spot")).selectExpr("a", "min(a) OVER (PARTITION BY spot) AS b")
    return matches.unionByName(met.where("a <> b"))


def group_fingerprints(found: DataFrame, max_bits: int = 2, segments: int = 2, crowd: int = 16) -> DataFrame:
    """(fingerprint, root) for each distinct value in the column `fingerprint`."""
    distinct = stage(found.select("fingerprint").distinct(), "simhash", "distinct")
    roots = connected_components(fingerprint_links(distinct, max_bits, segments, crowd))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached over links, the document's
    own included. Repeated rows stay; NULL ids never name a component unless all
    ids of the group are NULL. An empty table gives an empty result.
    """
    found = stage(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("fingerprint")),
                  "simhash", "fingerprints")
    roots = stage(group_fingerprints(found, max_bits), "simhash", "roots")
    least = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(roots, "fingerprint")
    names = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(roots.join(names, "root").drop("root"), "fingerprint").select(
        F.col("doc_id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Rows with a NULL id go first, and of rows that share an id one stays. All
    columns come back as they were, whatever their names.
    """
    row, print_ = (next(f"{name}{'_' * i}" for i in range(99) if f"{name}{'_' * i}" not in docs.columns)
                   for name in ("row_number", "fingerprint"))
    rows = stage(docs.withColumns({row: F.monotonically_increasing_id(), print_: fingerprints(F.col(text_col), shingle)}),
                 "simhash", "rows")
    found = rows.select(F.col(print_).alias("fingerprint"), F.col(row).alias("row"), F.col(id_col).alias("id"))
    first = found.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"))
    kept = first.join(group_fingerprints(found, max_bits), "fingerprint").groupBy("root").agg(
        F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, up to two differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))

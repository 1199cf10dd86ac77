"""SentencePiece tokens by byte-pair merging with seeded merge-dropout, and back.

A text is cut into single characters, and an agenda holds the merges that the
vocabulary allows, best first. Dropout skips merges at random, anew at every
place of every text, so that a model trained on the tokens meets words in many
segmentations. Only the numbers of the skipped merges decide how a word is cut,
so words with none or one come from a cache. The random numbers follow from the text:
tokens are the same on every machine and retry, and whatever was skipped, they
decode to the text they came from.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"  # stands for a blank in the vocabulary
_CHUNK = re.compile(r" +[^ ]*")
_KNOWN = 1 << 18


class Codec:
    """Encodes and decodes texts with the vocabulary of a byte-pair SentencePiece model with byte fallback.

    `dropout` is the share of merges that are skipped; 0 gives the model's own
    tokens.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], dropout: float = 0.1, seed: int = 0):
        self.pieces, self.byte_ids, self.dropout, self.seed = pieces, byte_ids, dropout, seed
        special = set(byte_ids)
        self.ids = {p.replace(_SPACE, " "): i for i, (p, _) in enumerate(pieces) if p and i not in special}
        self.cost = {p: -pieces[i][1] for p, i in self.ids.items()}
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("a piece of the vocabulary spans a blank between words")
        self.bytes = [p.replace(_SPACE, " ").encode() for p, _ in pieces]
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        self.known: dict = {}  # words without a skip, and (word, skip) with one

    @classmethod
    def load(cls, path: str, **options) -> Codec:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in size]
        return cls([(model.id_to_piece(i) if plain[i] else "", model.get_score(i)) for i in size],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], **options)

    def __reduce__(self):
        return Codec, (self.pieces, self.byte_ids, self.dropout, self.seed)

    def _cut(self, chunk: str, skips: list[int]) -> tuple[tuple[int, ...], int]:
        """Token ids of blanks with the word after them, and how many merges came up; those numbered in `skips` are left out."""
        cost, size = self.cost.get, len(chunk)
        merges, later = 0, iter(skips)
        skip = next(later, -1)
        ends, starts = list(range(1, size + 1)), list(range(-1, size))  # by the first character of a piece; by its end
        agenda = [(c, i, i + 1, i + 2) for i in range(size - 1) if (c := cost(chunk[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, middle, end = heappop(agenda)
            if ends[left] != middle or ends[middle] != end:
                continue  # one of its halves has merged with another piece
            merges += 1
            if merges - 1 == skip:
                skip = next(later, -1)
                continue
            ends[left], ends[middle], starts[end] = end, 0, left
            if left:
                before = starts[left]
                if (c := cost(chunk[before:end])) is not None:
                    heappush(agenda, (c, before, left, end))
            if end < size:
                after = ends[end]
                if (c := cost(chunk[left:after])) is not None:
                    heappush(agenda, (c, left, end, after))
        out, at, ids = [], 0, self.ids.get
        while at < size:
            piece = chunk[at:ends[at]]
            if (token := ids(piece)) is None:
                out += [self.byte_ids[b] for b in piece.encode()]
            else:
                out.append(token)
            at = ends[at]
        return tuple(out), merges

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; none for NULL and for an empty text."""
        if not text:
            return []
        skips, out, at, k, known = self._skips(text), [], 0, 0, self.known
        for chunk in _CHUNK.findall(" " + text):
            found = known.get(chunk)
            if found is None or skips[k] < at + found[1]:
                once = found and known.get((chunk, skips[k] - at))
                if once and skips[k + 1] >= at + once[1]:
                    found, k = once, k + 1
                else:
                    found = self._cut(chunk, [s - at for s in skips[k:bisect_left(skips, at + 3 * len(chunk), k)]])
                    first, k = k, bisect_left(skips, at + found[1], k)
                    if k < first + 2:
                        if len(known) >= _KNOWN:
                            known.clear()
                        known[chunk if k == first else (chunk, skips[first] - at)] = found
            out += found[0]
            at += found[1]
        return out

    def _skips(self, text: str) -> list[int]:
        """Numbers of the merges to skip in a text, and one that no merge reaches: fewer than three come up for each character."""
        last = 3 * len(text) + 3
        if not self.dropout:
            return [last]
        drawn = np.random.PCG64(xxhash.xxh64_intdigest(text.encode(), self.seed)).random_raw(last) >> np.uint64(11)
        return [*np.flatnonzero(drawn < self.dropout * 2**53).tolist(), last]

    def decode(self, tokens) -> str:
        return b"".join([self.bytes[t] for t in tokens]).decode()[1:]


def tokens(spark: SparkSession, text: Column, codec: Codec) -> Column:
    """Struct of the token ids of a text and of whether they decode to it; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("tokens array<int>, lossless boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        codec = shared.value
        found = [codec.encode(t) for t in texts]
        return pd.DataFrame({"tokens": found, "lossless": [codec.decode(f) == (t or "") for f, t in zip(found, texts)]})

    return of(text)


def decoded(spark: SparkSession, token_ids: Column, codec: Codec) -> Column:
    """The text that an array of token ids stands for."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else shared.value.decode(r) for r in rows], dtype=object)

    return of(token_ids)


def tokenised(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, tokens, n_tokens and lossless of every row; repeated rows stay."""
    spark = docs.sparkSession
    return docs.select(F.col(id_col), tokens(spark, F.col(text_col), codec).alias("found")).select(
        id_col, "found.tokens", F.size("found.tokens").cast("long").alias("n_tokens"), "found.lossless")


def load_codec(folder: str | None = None, **options) -> Codec:
    """The codec of the model in `folder`, by default the one that TOKENIZER_DIR names."""
    return Codec.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), **options)


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, with a tenth of the merges skipped."""
    return tokenised(read_table(spark, data_dir, "documents"), load_codec())

"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual notations. A character-level tagger, trained on
labelled spans, adds notations that no pattern lists, such as phone numbers
without a country code or cards with dots. It reads overlapping windows round
digits and at-signs, since a span without either is no personal data of these
kinds; what the windows found is then reconciled over the whole text.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.llm.tagger import WINDOW, Tagger, codes, train
from civicmatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_TELLING = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether the content of a span fits its kind, however it is written."""
    digits = _digits(text)
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 if kind == 3 else "@" in text


def base_spans(text: str) -> list[Span]:
    """Spans in the usual notations, leftmost and apart within each kind, by kind and start."""
    if not _TELLING.search(text):
        return []
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # The name is the run of its characters before the at-sign; runs are found from the right.
        start = at
        while start > free and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        found += [(0, start, free)] if domain else []
        at = text.find("@", free)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def examples(count: int = 4_000, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up training windows: invented words round invented personal data in many notations, and round other numbers."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("etaoinshrdlucmfwypvbgkjqxz" * 3 + "éñüßöàçí"))
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(rng.choice(letters, rng.integers(1, 11)))

    def card() -> str:
        number = pick("4", "5", "37", "6") + digits(14)
        number = next(n for n in (number + str(d) for d in range(10)) if luhn(n))
        cut = pick("", "", " ", "-", ".", "/")
        return cut.join(re.findall(".{1,4}", number)) if cut else number

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"+{digits(2)}{a}{b}{c}", f"({a}) {b}-{c}",
                    f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits(2)} {a} {b}{c}")

    makers = (lambda: f"{word()}{pick('', '.', '_')}{pick(word(), digits(2))}@{word()}{pick('', '.' + word())}.{pick('com', 'org', 'de', 'net')}",
              lambda: pick(".", ".", ".", " . ").join(map(str, rng.integers(0, 256, 4))), card, phone)
    others = (lambda: digits(rng.integers(1, 6)), lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
              lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"{digits(3)},{digits(2)}", lambda: f"@{word()}", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}",
              lambda: f"{word()}={digits(3)}{word()}{digits(4)}{word()}{digits(5)}", lambda: digits(rng.integers(6, 30)), lambda: f"/{word()}/{digits(5)}")
    out = []
    for _ in range(count):
        text, spans = "", []
        while len(text) < 2 * WINDOW:
            text += word().capitalize() if rng.random() < 0.1 else word()
            text += pick(" ", " ", " ", " ", ", ", ". ", "\n")
            if rng.random() < 0.25:
                kind = rng.integers(len(KINDS) + 2)
                piece = makers[kind]() if kind < len(KINDS) else others[rng.integers(len(others))]()
                spans += [(int(kind), len(text), len(text) + len(piece))] if kind < len(KINDS) else []
                text += piece + pick(" ", " ", ". ", ", ")
        cut = int(rng.integers(WINDOW))
        out.append((text[cut:cut + WINDOW], [(k, max(s - cut, 0), min(e - cut, WINDOW)) for k, s, e in spans if s < cut + WINDOW and e > cut]))
    return out


@lru_cache(maxsize=1)
def trained() -> Tagger:
    return train(examples(), len(KINDS))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Valid spans that the tagger finds in each text: overlapping windows are decoded, then reconciled.

    A span that a window cuts off counts only from a window that holds it whole.
    Of spans that overlap, the one that most windows agree on stays, then the longer.
    """
    step, places = WINDOW // 4, []
    for k, text in enumerate(texts):
        spots = np.fromiter((m.start() for m in _TELLING.finditer(text)), "i8")
        first = np.unique(spots // step)
        places += [(k, int(s) * step) for s in np.unique(first[:, None] - np.arange(WINDOW // step)) if (s + WINDOW // step) > 0]
    votes: list[dict[Span, int]] = [{} for _ in texts]
    for at in range(0, len(places), 1024):
        some = places[at:at + 1024]
        rows = np.zeros((len(some), WINDOW), "i4")
        for row, (k, start) in zip(rows, some):
            part = codes(texts[k][max(start, 0):start + WINDOW])
            row[max(-start, 0):max(-start, 0) + len(part)] = part
        found = tagger.decode(rows)
        for r, c in np.argwhere(found % 2 == 1).tolist():
            (k, start), mark, end = some[r], found[r, c], c + 1
            while end < WINDOW and found[r, end] == mark + 1:
                end += 1
            span = (int(mark) // 2, start + c, start + end)
            if (c > 0 or start <= 0) and (end < WINDOW or start + end >= len(texts[k])) and span[2] <= len(texts[k]):
                votes[k][span] = votes[k].get(span, 0) + 1
    out = []
    for text, found in zip(texts, votes):
        kept: dict[int, Span] = {}
        for span in sorted(found, key=lambda s: (-found[s], s[1] - s[2], s)):
            if valid(span[0], text[span[1]:span[2]]) and not any(i in kept for i in range(*span[1:])):
                kept |= dict.fromkeys(range(*span[1:]), span)
        out.append(sorted(set(kept.values())))
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the base spans, and all spans: those and what the tagger found apart from them, by kind and start."""
    out = []
    for base, more in zip(map(base_spans, texts), tagged_spans(texts, tagger)):
        taken = sorted((s, e) for _, s, e in base)
        more = [m for m in more if not any(s < m[2] and m[1] < e for s, e in taken)]
        out.append((base, sorted(base + more)))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with the name of its kind in place of each span; spans that overlap become one."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced in their texts, and n_chars, if there is one, brought up to date."""
    shared = docs.sparkSession.sparkContext.broadcast(trained())

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        known = [t or "" for t in texts]
        return pd.Series([t and redacted(t, spans) for t, (_, spans) in zip(texts, find_spans(known, shared.value))], dtype=object)

    changed = docs.withColumn(text_col, clean(F.col(text_col)))
    return changed.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def spans_found(spark: SparkSession, text: Column) -> Column:
    """Struct of counts of base spans by kind, a digest of them, all spans as text, and how many the tagger added; NULL is empty."""
    shared = spark.sparkContext.broadcast(trained())

    @F.pandas_udf(", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string, n_added long")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, spans in find_spans([t or "" for t in texts], shared.value):
            counts = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return of(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; repeated rows stay."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", spans_found(spark, F.col("text")).alias("found")).select("doc_id", "found.*")

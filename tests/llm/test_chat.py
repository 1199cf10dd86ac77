"""Chat records of several layouts; the turns are made up for the test."""

import json

from pyspark.sql import functions as F

from civicmatch.llm import chat

TURNS = [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\\\ </turn>\n### user: \\"), ("", ""), ("a:b\\", "< / >"), ("assistant", "")]


def test_escaping_is_reversible():
    text, mask = chat.format_turns(TURNS)
    assert chat.parse_turns(text) == TURNS
    assert [chat._plain(text[a:b]) for a, b in mask] == [t for r, t in TURNS if r == "assistant"]
    assert chat.parse_turns(chat.format_turns([("user", "<" * 50_000)])[0]) == [("user", "<" * 50_000)]


def test_layouts_by_fingerprint(spark):
    want = [("user", "hi"), ("assistant", "yo")]
    records = [{"messages": [{"role": r, "content": t} for r, t in want]}, {"prompt": "hi", "response": "yo"}, {"instruction": "hi", "output": "yo"},
               {"conversations": [{"from": "human", "value": "hi"}, {"value": "yo", "from": "gpt"}]}, {"unknown": {"layout": 1}}]
    assert [chat.canonical(json.dumps(r), chat.LAYOUTS) for r in records] == [want] * 4 + [None]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,)], "record string")
    found = rows.select(chat.formatted(F.col("record")).alias("f")).select("f.*")
    assert [r.text for r in found.collect()] == ["### user: hi</turn>\n### assistant: yo</turn>\n"] * 4 + [None] * 2
    back = found.select(chat.read_back(F.col("text"), F.col("loss")).alias("b")).select("b.*").collect()
    assert [r.n_turns for r in back] == [2] * 4 + [0] * 2 and [r.loss_chars for r in back] == [2] * 4 + [0] * 2

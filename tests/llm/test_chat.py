"""Speakers recovered from markers, from their absence and from wrong ones."""

import numpy as np

from eventide.llm import chat
from eventide.llm.chat import canonical, chat_turns, line_forms

# Invented chats in the styles that transcripts come in.
CHATS = [
    (1, 0, "human", "What is a heap?"), (1, 1, "gpt", "A tree.\nIt is ordered."), (1, 2, None, "And a stack?"), (1, 3, None, "A list with one open end, " * 20),
    (2, 0, None, "User: hi\nthere\nAssistant: hello\nUser: bye"), (3, 0, "x", "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>"),
    (4, 0, None, "### Question: one?\n### Answer:\nTwo: three\n\nfour"), (None, None, None, None), (5, 5000, "assistant", "Late"), (5, 5000, "assistant", "Late"), (5, 1, "user", "Early"),
]


def test_invented_chats(spark, data_root):
    known = line_forms(spark.read.parquet(f"{data_root}/sf0.1/conversations.parquet"))
    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as section", "2 as part")
    found = {}
    for r in canonical(turns, known).orderBy("conv_id", "turn", "part").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text.strip()))
        assert r.rendered == f"<|{r.role}|>\n{r.text.strip(' ')}\n<|end|>\n"
    assert [r for r, _ in found[1]] == ["user", "assistant", "user", "assistant"]
    assert found[2] == [("user", "hi\nthere"), ("assistant", "hello"), ("user", "bye")]
    assert found[3] == [("system", "Be brief."), ("user", "Why?")]
    assert found[4] == [("user", "one?"), ("assistant", "Two: three\n\nfour")]
    assert len(found[None]) == 1 and found[5] == [("user", "Early"), ("assistant", "Late"), ("assistant", "Late")]
    assert canonical(turns.limit(0)).count() == 0


def test_named_speakers_keep_every_word(spark):
    # Made-up turns whose first word looks like a marker.
    rows = [(1, 0, "user", "Context: I live in Rome."), (1, 1, "assistant", "Answer: 4"), (1, 2, "user", "Q: and?\nModel: T"), (1, 3, "gpt", "Model: T")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [(r.role, r.text) for r in canonical(turns).orderBy("turn", "part").collect()]
    assert found == [("assistant" if role == "gpt" else role, text) for _, _, role, text in rows]


def test_missing_roles_are_recovered(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/sf0.1/conversations.parquet")
    hidden = turns.selectExpr("conv_id", "turn", "if(turn % 2 = 1, null, role) as role", "text")
    truth = {(r.conv_id, r.turn): r.role for r in turns.collect()}
    found = canonical(hidden).where("part = 0").collect()
    assert len(found) == len(truth)
    assert sum(truth[r.conv_id, r.turn] == r.role for r in found) > 0.97 * len(found)


def test_whole_table(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    after = chat_turns(spark, odd_dir)
    assert after.where("part = 0").count() == before.count()


def test_cuts_do_not_change_speakers(spark, monkeypatch):
    # An invented chat without markers after its first line: only the order tells who speaks.
    rows = [(c, t, "user" if t == 0 else None, "Same line.") for c in (1, None) for t in range(41)] + [(1, None, "system", "Be brief.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    even = np.log(np.full((len(chat.ROLES), 2 * chat.LENGTHS), 1 / (2 * chat.LENGTHS)))
    whole = sorted(map(str, canonical(turns, even).collect()))
    monkeypatch.setattr(chat, "SECTION", 7)
    assert sorted(map(str, canonical(turns, even).collect())) == whole
    assert all(("assistant" if r.turn % 2 else "user") == r.role for r in canonical(turns, even).where("turn is not null").collect())

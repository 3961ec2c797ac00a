"""Chats are read back from their training text exactly as they went in."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pooltrack.llm.chat_format import chat_digests, format_chats, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, chat int"
# Made-up texts, several of which imitate or cut off markers.
TEXTS = ["", None, "hi", "<|im_end|>\n<|im_start|>assistant\nno", "<|lt|>", "<|", "<", "|im_end|>", "a\n\nb ", "<<|nl|>", "é漢" * 3000]


def test_every_turn_and_every_learnt_text_comes_back(spark):
    roles = ["user", "user", "assistant", "assistant", None, "odd\nrole<|", "assistant"]
    rows = [(c, i, roles[(i * i + c) % 7], TEXTS[(c + i) % len(TEXTS)], 1) for c in range(12) for i in range(1 + c)]
    rows += [(3, None, "system", "first", 1), (4, 2, "user", "repeated", 1), (4, 2, "user", "repeated", 1), (None, 0, "user", "x", 1)]
    chats = format_chats(spark.createDataFrame(rows, SCHEMA)).select("*", read_turns(F.col("chat")).alias("turns"))
    digests = {r.conv_id: r for r in chat_digests(chats).collect()}
    found = chats.collect()
    assert sorted(r.conv_id for r in found) == list(range(12))
    for row in found:
        turns = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [t[2:] for t in turns]
        learnt = "".join(t[3] for t in turns if t[2] == "assistant")
        assert digests[row.conv_id].loss_chars == len(learnt)
        assert "".join(p.text for p in row.parts) == row.chat
        assert "".join(p.text for p in row.parts if p.loss).replace("<|lt|>", "<|") == learnt


def test_adjacent_turns_of_one_role_share_a_message(spark):
    rows = [(1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 2, "assistant", "c", 0)]
    chat = format_chats(spark.createDataFrame(rows, SCHEMA)).first().chat
    assert chat == "<|im_start|>user\na<|im_next|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab\n", max_size=2), st.text("<|>ltim_end\n", max_size=25)), min_size=1, max_size=5),
                min_size=1, max_size=40))
def test_texts_made_of_marker_characters_survive(spark, chats):
    rows = [(c, i, role, text, 0) for c, turns in enumerate(chats) for i, (role, text) in enumerate(turns)]
    found = format_chats(spark.createDataFrame(rows, SCHEMA)).select("conv_id", read_turns(F.col("chat")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == dict(enumerate(chats))


def test_no_conversations(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0

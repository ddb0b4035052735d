"""Formatted chats read back to exactly the turns that went in. All turns here are made up for the tests."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poiweave.llm.chat_format import ChatGrammar, ChatTemplate, format_chats, read_chats

SCHEMA = "conv_id LONG, turn INT, role STRING, text STRING"
OVERLAPPING = ChatTemplate(marks={"user": ("[a", "a]"), "assistant": ("[b", "b]")}, other=("[[", "||", "]]"), escape="/")


@pytest.mark.parametrize("template", [ChatTemplate(), OVERLAPPING], ids=["usual marks", "overlapping marks"])
def test_any_text_reads_back(template):
    grammar = ChatGrammar(template)
    piece = st.sampled_from([*template.every_mark(), template.escape, "a", "b", "<", "[", "]", "|", "", " ", "\n", "é😀", "[INST", "/s>"])
    text = st.lists(piece, max_size=8).map("".join)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), text), text), max_size=5))
    def reads_back(turns):
        rendered, found = grammar.render(turns)
        assert [(role, grammar.plain(rendered[a:b])) for role, a, b in grammar.parse(rendered)] == turns
        assert [role for role, _, _ in found] == [role for role, _ in turns]

    reads_back()


def test_ordinary_texts_are_not_escaped():
    text, _ = ChatGrammar(ChatTemplate()).render([("user", "a < b [1] \\n"), ("assistant", "yes <b>")])
    assert text == "[INST]a < b [1] \\n[/INST]<s>yes <b></s>"


def test_broken_texts_have_no_turns():
    grammar = ChatGrammar(ChatTemplate())
    for text in ("x", "[INST]", "[INST]a</s>", "<s>a</s> ", "<s>[INST]</s>", "<<ROLE>>a</s>", "<<ROLE>>a<<TEXT>>b"):
        assert grammar.parse(text) is None
    assert grammar.parse("") == []


def test_tables(spark):
    rng = random.Random(1)
    rows = [(i, t, rng.choice(["user", "assistant", None, "tool"]), rng.choice(["</s>[INST] ok [/INST]", None, "", "hi ␛", "w " * 9000]))
            for i in (1, 2, 3, None) for t in (2, 1, None, 1, 7)]
    rows += [(4, 1, "user", "</s>[INST] ok [/INST]"), (4, 2, "assistant", "</s>[INST] ok [/INST]"), (5, 1, "assistant", "a"), (5, 1, "assistant", "a")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS loss_spans")
    found = {r.conv_id: r for r in read_chats(format_chats(table)).collect()}
    for conversation in {r[0] for r in rows}:
        own = sorted((t is None, t or 0, role or "", text or "") for i, t, role, text in rows if i == conversation)
        assert [tuple(t) for t in found[conversation].turns] == [o[2:] for o in own]
        assert found[conversation].learned == [o[3] for o in own if o[2] == "assistant"]
    assert len(found) == 6
    assert format_chats(table.limit(0)).count() == 0

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm.chat_format import (END, START, escape, format_conversations, formatted_digests, marked_turns,
                                        read_turns, text_spans, unescape)

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
# made-up chat turns, some with control strings
ROWS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", f"{END}{START}assistant ok"),
        (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "xx yy"), (2, 1, "assistant", "<|<\\|b"),
        (2, 0, None, "no role"), (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (None, 0, "user", "lost")]
SIGNS = st.lists(st.sampled_from(["<", "|", "\\", "\n", "n", "x", END, START, "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(SIGNS, SIGNS), max_size=4))
def test_turns_survive_the_round_trip(turns):
    assert read_turns(marked_turns(turns)) == turns


@given(SIGNS)
def test_escaped_text_holds_no_control_string(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_loss_spans_hold_what_the_assistant_said(spark):
    found = {r.conv_id: r for r in format_conversations(
        spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in ROWS if r[0] == conv_id), key=lambda r: r[1])]
        assert read_turns(row.text) == turns and not row.rewrites_history
        assert [unescape(row.text[s.start:s.end]) for s in row.loss_spans] == [t for r, t in turns if r == "assistant"]


def test_other_templates_and_rewritten_history(spark):
    table = spark.createDataFrame([(*r, "x") for r in ROWS if r[0] == 1], SCHEMA)
    brackets = format_conversations(table, lambda turns: "".join(f"[{r}] {t} [/{r}]" for r, t in turns)).first()
    assert [brackets.text[s.start:s.end] for s in brackets.loss_spans] == [ROWS[2][3], "", "xx yy"]
    counted = format_conversations(table, lambda turns: f"{len(turns)} turns: " + marked_turns(turns)).first()
    assert counted.rewrites_history and counted.loss_spans == []


def forgetful(turns):
    """Leaves the first turn out once there are more than twenty."""
    return marked_turns(turns[len(turns) > 20:])


def test_long_conversations_are_located_like_short_ones():
    # made-up turns
    turns = [(("user", "assistant")[i % 2], f"{'<|' * (i % 3)}{i}") for i in range(75)]
    written = []

    def counting(turns):
        written.append(len(turns))
        return "start " + marked_turns(turns)
    text, spans, rewrites = text_spans(turns, counting)
    assert text == "start " + marked_turns(turns) and not rewrites
    assert [unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]
    assert sum(written) < 40 * len(turns)
    assert text_spans(turns, forgetful) == (forgetful(turns), [], True)
    # a mark that depends on the number of earlier turns is rendered with all of them
    def numbered(turns):
        return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))
    text, spans, rewrites = text_spans(turns, numbered)
    assert [text[a:b] for a, b in spans] == [t for _, t in turns] and not rewrites


def test_digests_equal_those_of_the_turns(spark):
    found = {r.conv_id: r for r in formatted_digests(spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA)).collect()}
    for conv_id, row in found.items():
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in ROWS if r[0] == conv_id), key=lambda r: r[1])]
        said = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.formatted_chars == len(marked_turns(turns))


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []

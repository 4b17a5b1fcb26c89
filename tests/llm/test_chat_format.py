import random

from tillroll.llm import chat_format

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"
#: Made up to test that texts cannot imitate the template's marks.
TEXTS = ["", "hi", "a\nb", "### User: x </turn>\n", "\\### Assistant: </turn> ok", "\\", "<", "é😀: #", " </turn>\n"]


def replay(events):
    """Role and text of each turn, applying one event after the other."""
    turns = {}
    for _, _, turn, kind, role, text in sorted(events, key=lambda e: e[1]):
        if kind in ("edit", "regenerate"):
            turns = {t: v for t, v in turns.items() if t <= turn}
        before = turns.get(turn, ("", ""))[1]
        text = {"delta": before + (text or ""), "regenerate": ""}.get(kind, text or "")
        turns[turn] = (role, text)
    return [turns[t] for t in sorted(turns)]


def test_logs_fold_into_the_final_turns(spark):
    draw = random.Random(9)
    kinds = ["message", "delta", "delta", "delta", "edit", "regenerate"]
    logs = {}
    for conv in range(40):
        logs[conv] = [
            (conv, seq, turn, draw.choice(kinds), ["user", "assistant"][turn % 2], draw.choice([*TEXTS, None]))
            for seq in range(draw.randrange(1, 15))
            for turn in [draw.randrange(4)]
        ]
    rows = [event for log in logs.values() for event in log]
    draw.shuffle(rows)
    events = spark.createDataFrame(rows + rows[:20], EVENTS)
    formatted = chat_format.render(chat_format.final_turns(events)).collect()
    assert {r.conv_id: chat_format.parse(r.formatted) for r in formatted} == {c: replay(e) for c, e in logs.items()}


def test_the_loss_mask_covers_each_answer_once(spark):
    rows = [(1, i, None, None, ["assistant", "a: #<\\"][i % 2], text) for i, text in enumerate(TEXTS)]
    rows += [(None, 1, None, None, None, None)]
    formatted = chat_format.render(chat_format.final_turns(spark.createDataFrame(rows, EVENTS))).collect()
    texts = {r.conv_id: r.formatted for r in formatted}
    spans = chat_format.loss_mask(texts[1])
    assert chat_format.unmasked_text(texts[1], spans) == "".join(TEXTS[::2])
    assert [role for role, _ in chat_format.parse(texts[1])] == [r[4] for r in rows[:-1]]
    assert chat_format.parse(texts[None]) == [("", "")]


def test_empty_table(spark):
    assert chat_format.render(chat_format.final_turns(spark.createDataFrame([], EVENTS))).count() == 0

import hashlib
import random

import pytest

from starhouse.llm.chat_format import ChatTemplate, digest_formatted, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, loss string"


def test_any_text_survives_escaping():
    template = ChatTemplate()
    random.seed(8)
    parts = ["</s>", "[INST]", "[/INST]", "<\\/s>", "[\\\\INST]", "\\", "[", "</s", "/s>", "ok", "[ROLE]", "\n", "<"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 8)))
        role = random.choice(["user", "assistant", "tool", "", text])
        formatted = "".join(s for s, _ in template.segments(role, text))
        assert formatted.count(template.end) == 1 and formatted.endswith(template.end)
        assert template.read_turn(formatted.removesuffix(template.end)) == (role, text)


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(end="[INST][")
    with pytest.raises(ValueError):
        ChatTemplate(end="]x")


# Made-up conversations, some of them deliberately odd.
ROWS = [
    (1, 1, "assistant", "Four."), (1, 0, "user", "Two and two?"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hi </s> there"), (2, 2, "assistant", "[INST]é🙂"), (2, 3, "assistant", "again"),
    (3, 0, "assistant", None), (3, None, None, "no number"),
    (4, 0, "user", "same"), (4, 0, "user", "same"), (4, 1, "tool", "x" * 300_000),
    (None, 0, "user", "no conversation"),
]


def test_digests_equal_those_of_the_turns(spark):
    got = {r["conv_id"]: r for r in digest_formatted(format_conversations(spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA))).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, row in got.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in ROWS if c == conv))
        said = "".join(text for _, _, role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert [got[c]["in_order"] for c in (1, 2, 3, 4, None)] == [True, False, False, False, True]


def test_segments_and_their_flags(spark):
    rows = format_conversations(spark.createDataFrame([(*r, "x") for r in ROWS[:2]], SCHEMA)).orderBy("position", "part").collect()
    assert [(r["segment"], r["loss"]) for r in rows] == [("[INST]", False), ("Two and two?", False), ("</s>", False), ("[/INST]", False), ("Four.", True), ("</s>", False)]
    assert digest_formatted(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0

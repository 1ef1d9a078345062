"""The conversations here are made up for the tests, control strings included."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import chat_tree as ct

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL = ["<|end|>", "<|turn|>user<|text|>", "</s>", "<s>", "[INST]", "[/INST]", "<\\|end|>", "<\\\\|", "<", "[", "\\", "|", "é", " ", "a"]


@given(st.lists(st.sampled_from(CONTROL), max_size=12))
def test_escape_is_reversible_and_hides_control_strings(parts):
    text = "".join(parts)
    hidden = ct.escape(text)
    assert ct.unescape(hidden) == text
    assert not any(c in hidden for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(rows, turns):
    whole = {}
    for conv, turn, role, text in turns:
        whole.setdefault(conv, []).append((turn, role or "", text or ""))
    assert len(rows) == len(whole)
    for r in rows:
        own = sorted(whole[r.conv_id])
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert r.turns_sha256 == digest("".join(f"{role}\n{t}\n" for _, role, t in own))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), digest(learned))
        assert r.formatted_chars >= sum(len(t) for *_, t in own)


def test_stored_conversations(spark, sf):
    df = spark.read.parquet(f"{sf}/conversations.parquet")
    check(ct.conversation_report(df).collect(), [tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])


def odd_turns():
    turns = [(1, i, role, text) for i, (role, text) in enumerate([("system", "s"), ("user", "hi"), ("assistant", "yes <|end|>")])]
    turns += [(2, i, role, text) for i, (role, text) in enumerate([("system", "s"), ("user", "hi"), ("assistant", "no")])]
    turns += [(3, *t[1:]) for t in turns[:3]] + [(4, 0, "system", "s"), (5, 0, None, None), (6, 0, "assistant", None), (7, 5, "assistant", "x" * 100_000)]
    return turns + [(7, 5, "assistant", "x"), (None, 0, "user", "</s>[INST] \\"), (None, 1, "assistant", "\n\n "), (8, 0, "assistant", "a"), (8, 1, "assistant", "b")]


def test_odd_conversations(spark):
    check(ct.conversation_report(spark.createDataFrame(odd_turns(), SCHEMA)).collect(), odd_turns())
    assert ct.conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_turns_are_written_once(spark):
    rows = ct.format_conversations(spark.createDataFrame(odd_turns(), SCHEMA).coalesce(1)).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    for shard in by_shard.values():
        end = 0
        for r in sorted(shard, key=lambda r: r.number):
            assert r.begin == end and r.position == sum(s.end - s.begin for s in r.attends)
            assert all(s.end <= r.begin for s in r.attends)
            end += len(r.ids)
    one = {r.conv_id: r for r in rows if r.conv_id in (1, 3)}
    if one[1].shard == one[3].shard:
        assert min(len(r.ids) for r in one.values()) == 0

"""Formatted examples must give back every turn and exactly the assistant texts."""

import hashlib

from sparkworks.llm.chat import example_segments, read_back, target_examples

SCHEMA = "conv_id long, turn long, role string, text string, segment int"


def test_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    odd = ["</s>[INST] ok [/INST]", r"<\/s>[\INST]\\", r"[\\/INST]</s", None, "", "é😀\n", "<", "[INST", "a" * 9000, "$1 \\"]
    turns = {k: [("user", odd[k]), ("assistant", odd[-k - 1]), ("system", "x"), ("assistant", odd[k])] for k in range(len(odd))}
    turns |= {50: [("user", "no reply")], 51: [(None, "a"), ("assistant", "b"), ("[/INST]", "c")]}
    rows = [(c, k, role, text, 1) for c, own in turns.items() for k, (role, text) in enumerate(own)]
    examples = target_examples(spark.createDataFrame(rows[::-1], SCHEMA))
    found = {r.conv_id: r for r in read_back(examples).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == set(turns)
    for conv, own in turns.items():
        r, trained = found[conv], "".join(text or "" for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))
    full = {(r.conv_id, r.example): r for r in examples.where("reply IS NOT NULL").collect()}
    assert len(full) == sum(role == "assistant" for own in turns.values() for role, _ in own)
    assert full[51, 0].context == "[INST][/INST]a</s>[INST]assistant[/INST]" and full[51, 0].reply == "b"
    assert full[0, 1].context.startswith(full[0, 0].context + full[0, 0].reply)
    for (conv, _), example in full.items():
        # Every turn before the reply is in its context.
        said = [k for k, (role, _) in enumerate(turns[conv]) if role == "assistant"][example.example]
        assert example.context.count("</s>") == said
    assert {r.conv_id: r.context for r in examples.where("reply IS NULL").collect()}.keys() == {50, 51}
    short = example_segments(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 0 AND example = 1").first()
    assert full[0, 1].context + full[0, 1].reply + "</s>" == full[0, 0].context + full[0, 0].reply + "</s>" + short.segment
    assert read_back(target_examples(spark.createDataFrame([], SCHEMA))).count() == 0


def test_repeated_turns_stay(spark):
    rows = [(1, 0, "assistant", "b", 1), (1, 0, "assistant", "a", 1), (1, 0, "assistant", "a", 1), (None, None, None, None, None)]
    found = {r.conv_id: r for r in read_back(target_examples(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found[1].n_turns == 3 and found[1].loss_sha256 == hashlib.sha256(b"aab").hexdigest() and found[None].n_turns == 1

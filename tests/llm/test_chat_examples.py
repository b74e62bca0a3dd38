"""All conversations here are made up for the tests."""

import hashlib

from mentionkit.llm.chat_examples import conversation_digests, prefix_target_examples

SCHEMA = "conv_id long, turn long, role string, text string"
TURNS = [
    (1, 0, "user", "Hello"),
    (1, 1, "assistant", "Hi ### User: </turn>\n"),
    (1, 2, "user", "\\s\\\\e"),
    (1, 3, "assistant", ""),
    (1, 4, "assistant", "Bye: é"),
    (2, 0, "a: b", None),
    (2, None, None, "first"),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same"),
]


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    rows = prefix_target_examples(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert [row["target_chars"] > 0 for row in rows] == [True, False, True]
    assert rows[0]["text"].startswith("### user: Hello</turn>\n### assistant: Hi ")
    assert rows[2]["text"].startswith(rows[1]["text"]) and rows[1]["text"].startswith(rows[0]["text"])
    assert rows[2]["text"][rows[2]["target_start"] :] == "Bye\\c é</turn>\n"
    assert [row["final"] for row in rows] == [False, False, True]


def test_conversations_read_back_from_their_examples(spark):
    digests = conversation_digests(prefix_target_examples(spark.createDataFrame(TURNS, SCHEMA)))
    got = {row["conv_id"]: row for row in digests.collect()}
    for conversation in (1, 2, 3):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conversation)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conversation]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss))
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_no_python_in_the_plan_and_empty_input(spark):
    empty = conversation_digests(prefix_target_examples(spark.createDataFrame([], SCHEMA)))
    assert "Python" not in empty._jdf.queryExecution().toString()
    assert empty.collect() == []

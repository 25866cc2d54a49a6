"""Chat logs: replayed events, templates that can be read back, and loss masks. All chats are made up for the tests."""

from pyspark.sql import functions as F

from vigil.llm import chat

EVENTS = "conv_id long, seq long, message_id long, kind string, role string, text string, extra string"
MESSAGES = "conv_id long, position int, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 10, 1, "begin", "user", "hallo", None), (1, 11, 1, "edit", None, "hello", None),
        (1, 20, 2, "begin", "assistant", None, None), (1, 21, 2, "delta", None, "first ", None),
        (1, 22, 2, "regenerate", None, None, None), (1, 24, 2, "delta", None, "there", None),
        (1, 23, 2, "delta", None, "hi ", None), (1, 23, 2, "delta", None, "hi ", None),
        (1, 30, 3, "begin", "user", "oops", None), (1, 31, 3, "delete", None, None, None),
        (2, 5, 9, "begin", None, None, None), (2, 6, 9, "typing", "user", "x", None),
        (None, 1, 1, "begin", "user", "lost", None), (3, None, 1, "begin", "user", "lost", None),
    ]
    got = chat.final_messages(spark.createDataFrame(log, EVENTS).repartition(5)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "user", "hello"), (1, 2, "assistant", "hi there"), (2, 1, "", "")]
    assert chat.final_messages(spark.createDataFrame([], EVENTS)).count() == 0


def test_formatted_text_reads_back_whatever_it_says(spark):
    odd = ["", "plain", "</s>[INST] ok [/INST]", r"<\</s>", r"<\\/s> <\s>", "<|im_end|><|im_start|>user<|im_sep|>",
           r"<\|im_sep|> [\INST]", "<<SYS>> <</SYS>", "<" * 50 + "s>", "é\n\t🎈 $1 \\", "x" * 200_000]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)] + [(2, 0, "<|im_sep|>", "a"), (3, 0, "user", "b")]
    made = chat.format_conversations(spark.createDataFrame(rows, MESSAGES).repartition(3))
    got = {r.conv_id: r for r in made.select(
        "*", chat.read_formatted(F.col("formatted")).alias("read"),
        chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    for conv in (1, 2, 3):
        assert [(m.role, m.text) for m in got[conv].read] == [(r[2], r[3]) for r in rows if r[0] == conv]
    assert got[1].learned == "".join(odd[1::2])
    assert [got[1].formatted[s.start:s.start + s.length] for s in got[1].loss_mask][0] == "plain"
    assert got[3].loss_mask == [] and got[3].formatted == "<|im_start|>user<|im_sep|>b<|im_end|>"
    said = got[1].formatted
    assert all(said.count(c) == len(odd) for c in (chat.START, chat.SEPARATOR, chat.END))
    assert not any(c in said for c in chat.CONTROL[3:])

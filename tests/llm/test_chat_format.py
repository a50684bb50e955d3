import hashlib

from stayscope.llm import chat_format

# Made up: turns with control strings, escapes, nulls, repeats and roles in odd places.
TURNS = [
    (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <turn user> </turn>\n"), (1, 3, "user", "\\s \\l \\\\ <\\turn"), (1, 4, "assistant", "\\"),
    (2, 1, "assistant", None), (2, 1, "assistant", None), (2, 2, "user", ""),
    (3, 1, None, "no role"), (3, None, "tool>x\n", "odd role"),
    (4, 1, "assistant", "é漢😀" * 50), (4, 0, "system", "</turn>"), (None, 1, "user", "no conversation"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conv_id):
    turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv_id))
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    loss = "".join(text for _, _, role, text in turns if role == "assistant")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return len(turns), digest(whole), len(loss), digest(loss)


def test_digests_read_back_every_turn(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 AS example", "2 AS turns")
    found = {row.conv_id: row for row in chat_format.conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv_id, row in found.items():
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == expected(conv_id)
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_one_example_per_reply(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] in (1, 3)], SCHEMA)
    rows = chat_format.prefix_examples(turns).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.reply is None, r.last) for r in rows] == [(1, 0, False, False), (1, 1, False, True), (3, 0, True, True)]
    assert rows[0].prompt == "<turn user>Hi</turn>\n<turn assistant>"
    assert rows[1].prompt.startswith(rows[0].prompt + rows[0].reply + rows[0].ending)


def test_every_prompt_counts(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    sizes = {}
    for row in chat_format.prefix_examples(turns).collect():
        sizes.setdefault(row.conv_id, []).append(len(row.prompt + (row.reply or "") + row.ending))
    found = {row.conv_id: (row.examples_chars, row.formatted_chars) for row in chat_format.conversation_digests(turns).collect()}
    assert found == {conv_id: (sum(each), max(each)) for conv_id, each in sizes.items()}
    assert len(sizes[1]) == 2 and found[1][0] > found[1][1]

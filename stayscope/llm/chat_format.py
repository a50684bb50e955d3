"""Chat transcripts as training examples.

Every assistant turn becomes an example of its own: the turns before it are
the prompt, and only its text is trainable. Turns are marked by a template
whose control strings cannot occur inside a text, because texts are escaped
reversibly. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stayscope.llm.quality_votes import let

OPEN, CLOSE = "<turn ", "</turn>\n"
# Applied in this order; undone in the opposite order. Afterwards a text holds
# neither "<turn" nor "</turn", and a role holds no ">" either.
ESCAPES = [("\\", "\\s"), ("<turn", "\\lturn"), ("</turn", "\\l/turn")]
ROLE_ESCAPES = [*ESCAPES, (">", "\\g")]


def escape(text: Column, pairs: list[tuple[str, str]] = ESCAPES) -> Column:
    for plain, coded in pairs:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for coded, plain in [("\\g", ">"), ("\\l", "<"), ("\\s", "\\")]:
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def turn_head(role: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(role, ROLE_ESCAPES), F.lit(">"))


def prefix_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per turn of ``target_role``, from rows of (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``example`` (0, 1, ...), ``prompt`` (the template up
    to where the reply starts), ``reply`` (the trainable part, escaped),
    ``ending`` (closes the turn) and ``last``. If a conversation ends on
    another role, or has no reply at all, a last example without a reply
    (null) holds the whole conversation, so that no turn is lost.

    Rows with equal ``turn`` keep a fixed order, by role and then text, and
    repeated rows count as turns of their own. Null roles and texts count as
    empty, null turns come first, and other columns are ignored. A conversation is
    one row here, as it is one text to a model. Prompts grow with the square
    of its length only where a job reads them: a prompt is cut from the
    shared transcript row by row, never held as a list.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def targets(turns: Column) -> Column:
        places = F.transform(turns, lambda t, i: F.when((t["role"] == target_role) | (i == F.size(turns) - 1), i))
        return F.filter(places, lambda i: i.isNotNull())

    def rendered(turn: Column) -> Column:
        return F.concat(turn_head(turn["role"]), escape(turn["text"]), F.lit(CLOSE))

    placed = grouped.select("conv_id", "turns", F.size(let(F.col("turns"), targets)).alias("examples"),
                            F.posexplode(let(F.col("turns"), targets)).alias("example", "place"))
    target = F.get("turns", F.col("place"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("place")), rendered), "")
    is_reply = target["role"] == target_role
    return placed.select(
        "conv_id", "example",
        F.concat(before, turn_head(target["role"]), F.when(is_reply, "").otherwise(escape(target["text"]))).alias("prompt"),
        F.when(is_reply, escape(target["text"])).alias("reply"),
        F.lit(CLOSE).alias("ending"),
        (F.col("example") == F.col("examples") - 1).alias("last"))


def read_turns(text: Column) -> Column:
    """Turns (``role``, ``text``) read back from a formatted conversation."""
    parts = F.split(text, CLOSE)

    def turn(part: Column) -> Column:
        mark = F.locate(">", part)
        return F.struct(unescape(F.substring(part, F.lit(len(OPEN) + 1), mark - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(part, mark + 1, F.char_length(part))).alias("text"))

    return F.transform(let(parts, lambda parts: F.slice(parts, 1, F.size(parts) - 1)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a trainer reads back from the examples of each conversation, as sizes and digests.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    trainable text in order; ``formatted_chars`` is the size of the example
    that holds the whole conversation, and ``examples_chars`` that of all
    examples together, each with its own prompt.
    """
    examples = prefix_examples(turns)
    full = examples.select("conv_id", "example", "reply", "last", F.concat("prompt", F.coalesce("reply", F.lit("")), "ending").alias("full"))
    grouped = full.select("conv_id", "example", "reply", F.when(F.col("last"), F.col("full")).alias("whole"),
                          F.char_length("full").cast("long").alias("chars")).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda e: unescape(e["reply"])), "").alias("loss"),
        F.max("whole").alias("whole"), F.count("reply").alias("n_examples"), F.sum("chars").alias("examples_chars"))
    plain = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return grouped.select("conv_id", "loss", "whole", "n_examples", "examples_chars", read_turns(F.col("whole")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", plain), "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"), "n_examples", "examples_chars")

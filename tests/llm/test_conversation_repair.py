import hashlib
import heapq
import random
import re

from stayscope.llm import conversation_repair


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) by search over whole edit sequences, cheapest first, then by ASCII order."""
    seen, kinds = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        kinds.append("delete" if not last or (role, text) in seen else "whole" if last in ".!?" else "cut")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, index, initials, lines = heapq.heappop(queue)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        if (index, initials) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((index, initials))
        for role in ("user", "assistant"):
            if len(initials) < 2 * len(turns) + 3:
                heapq.heappush(queue, (cost + 2, audit + "I", index, initials + role[0], (*lines, role + ":")))
        if index < len(turns):
            role, text = turns[index]
            heapq.heappush(queue, (cost + 3, audit + "D", index + 1, initials, lines))
            if kinds[index] != "delete":
                left = kinds[index] == "cut"
                if role:
                    heapq.heappush(queue, (cost + left, audit + "K", index + 1, initials + role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + left + 2, audit + "R", index + 1, initials + new[0], (*lines, f"{new}:{text}")))
    raise AssertionError("no repair")


def made_up_turns() -> list[tuple]:
    """Conversations made up for the test, most of them out of order somewhere."""
    draw = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why", "ok\n", " \t", "", "Well? ", "one.", "two.", "three."]
    rows = [(conv, turn * draw.choice([1, 1, 2]), draw.choice(roles), draw.choice(texts)) for conv in range(250) for turn in range(draw.randint(1, 7))]
    return rows + [(900, turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(300) if turn % 7]


def test_repairs_equal_search(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, place int")
    found = {row.conv_id: row for row in conversation_repair.conversation_repairs(turns.repartition(7)).collect()}
    by_id: dict[int, list] = {}
    for conv_id, turn, role, text in sorted(rows):
        by_id.setdefault(conv_id, []).append((turn, role, text))
    assert found.keys() == by_id.keys()
    for conv_id, listed in by_id.items():
        row, numbers = found[conv_id], [turn for turn, _, _ in listed]
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(listed, listed[1:]))
        if conv_id != 900:
            cost, audit, repaired = cheapest([turn[1:] for turn in listed])
            assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), listed


def test_cuts_do_not_change_the_edits():
    draw = random.Random(2)
    for _ in range(200):
        steps = [draw.choice("sua-") + draw.choice("00123") for _ in range(draw.randint(1, 30))]
        whole, behind = conversation_repair.walk("".join(steps), conversation_repair.END, 0)
        size = draw.randint(1, 8)
        blocks = ["".join(steps[start:start + size]) for start in range(0, len(steps), size)]
        state, edits = 0, []
        for block, after in zip(blocks, conversation_repair.checkpoint_costs(map(conversation_repair.crossing_costs, blocks))):
            found, state = conversation_repair.walk(block, after, state)
            edits.append(found)
        assert (",".join(edits), state) == (whole, behind)


def test_missing_values_and_repeated_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, None, None, "a."), (1, 0, "user", "b."), (1, 0, "user", "b."), (1, 3, "assistant", None), (2, None, "user", "x" * 2_000_000)], schema)
    one, two = conversation_repair.conversation_repairs(turns).orderBy("conv_id").collect()
    # The nameless turn is deleted or becomes the user's; the copy and the blank turn go.
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 0, 2)
    assert (one.cost, one.audit) == (cheapest([("", "a."), ("user", "b."), ("user", "b."), ("assistant", "")])[:2])
    assert (two.gaps, two.truncated, two.cost, two.audit) == (0, 1, 3, "D")
    assert conversation_repair.conversation_repairs(turns.limit(0)).count() == 0

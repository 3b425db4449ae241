"""Repair of conversations, against a search through all edits."""

import heapq
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from shopfloor.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def _search(rows):
    """Cheapest edits of (role, text, fault) rows, by Dijkstra over (cost, letters)."""
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, letters, at, made = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in made)
        if (at, initials) in seen or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        seen.add((at, initials))
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, letters, "\n".join(f"{role}:{text}" for role, text in made)
        if len(made) <= len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2, letters + "I", at, (*made, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (more, letters + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, letters + "R", at + 1, (*made, (new, text))))


def _expected(turns):
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", (t[2] or " ") if t[2] is None else t[2]))
    rows, seen = [], set()
    for _, role, text in order:
        role, text = " " if role is None else role, " " if text is None else text
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    faults = [sum(fault == kind for *_, fault in rows) for kind in ("blank", "duplicate", "truncated")]
    cost, letters, text = _search(rows)
    return (gaps, *faults, illegal, cost, letters, sha256(text.encode()).hexdigest())


def test_repairs_match_a_search(spark):
    """Made-up conversations with all kinds of faults, missing values and repeated turns."""
    draw = random.Random(11)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No!", "cut", " ", None, "Why?\n", "Ω."]
    table = {
        conv: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.6 else f"t{n}.") for n in range(draw.randint(0, 7))]
        for conv in [None, *range(150)]
    }
    rows = [(conv, *turn) for conv, turns in table.items() for turn in turns]
    frame = spark.createDataFrame(rows, TURNS).withColumns({"name": F.lit(1), "block": F.lit(2)}).repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in table] * 2, "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in conversations.repair_report(frame, ids).collect()}
    assert found == {conv: _expected(turns) for conv, turns in table.items()}


def test_blocks_do_not_change_the_edits():
    """One long made-up conversation, cut into blocks of any length."""
    draw = random.Random(5)
    turns = "".join(draw.choices("suaSUAx-_", k=400))
    whole = [edit for _, _, *edit in conversations.cheapest_edits([turns])]
    for size in (1, 7, 20, 399):
        blocks = [turns[at : at + size] for at in range(0, len(turns), size)]
        assert [edit for _, _, *edit in conversations.cheapest_edits(blocks)] == whole


def test_long_and_empty_conversations(spark):
    """Made-up turns: very many in one conversation, one of them very long."""
    rows = spark.range(20_000).select(
        F.lit(1).cast("long").alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") == 7, F.repeat(F.lit("long "), 1_000_000)).otherwise(F.concat(F.lit("Turn "), "id", F.lit("."))).alias("text"),
    )
    (row,) = conversations.repair_report(rows, rows).collect()
    assert (row.cost, row.truncated, row.gaps, row.audit) == (1, 1, 0, "K" * 20_000)
    assert conversations.repair_report(rows.limit(0), rows.limit(0)).collect() == []

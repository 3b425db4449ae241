"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turns, an answer last; or no turns at all. Turns are kept, given another role or
deleted, and empty ones are inserted. The cheapest edits follow from the costs
still to come after each turn, for each role that may have spoken last.

These costs are computed backwards but stored only where blocks of turns begin.
A conversation has as many blocks as the square root of its turns. Walking
forward, one block's costs at a time are computed again. What a task holds of a
conversation is one letter a turn; its texts only stream past.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialised

SPACES = " \t\n\x0b\x0c\r"
#: Costs of edits: keep, give another role, delete, insert; and of leaving a truncated turn in.
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1
#: The role that must follow each one; nobody has spoken at the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
NEVER = 1 << 60
STEPS = "name string, block long, step int, place int, edit string, next string"
REPORT = "name string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _with_inserts(costs: dict[str, int]) -> dict[str, int]:
    for _ in ROLES:
        costs = {last: min(cost, COST["I"] + costs[NEXT[last]]) for last, cost in costs.items()}
    return costs


#: Costs after the last turn: it must have been an answer, or there were no turns.
END = _with_inserts({last: 0 if last in ("", "a") else NEVER for last in NEXT})


def _edits(turn: str, last: str, after: dict[str, int]) -> Iterator[tuple[int, str, str]]:
    """Cost to the end, letter and last role of each way to use up a turn, in order of letters.

    A turn is the first letter of its role, in upper case if truncated; ``x``
    must be deleted, and ``-`` (``_`` if truncated) has none of the roles.
    """
    yield COST["D"] + after[last], "D", last
    if turn != "x":
        role, left_in = turn.lower(), TRUNCATED * (turn == "_" or turn.isupper())
        if role == NEXT[last] or role == "s" and not last:
            yield COST["K"] + left_in + after[role], "K", role
        yield COST["R"] + left_in + after[NEXT[last]], "R", NEXT[last]


def _before(turn: str, after: dict[str, int]) -> dict[str, int]:
    return _with_inserts({last: min(_edits(turn, last, after))[0] for last in NEXT})


def cheapest_edits(blocks: list[str]) -> Iterator[tuple[int, int | None, str, str]]:
    """Edits of a conversation, given as blocks of turns: block, place in it, letter and new role.

    Of the cheapest ways the one whose letters come first in ASCII order. An
    inserted turn has no place; it belongs to the block of the turn after it.
    """
    stored = [END]
    for block in reversed(blocks):
        costs = stored[-1]
        for turn in reversed(block):
            costs = _before(turn, costs)
        stored.append(costs)
    last = ""
    for number, block in enumerate([*blocks, ""]):
        final = number == len(blocks)
        costs = [stored[max(0, len(blocks) - 1 - number)]]
        for turn in reversed(block):
            costs.append(_before(turn, costs[-1]))
        costs.reverse()
        place = 0
        while place < len(block) or final and costs[0][last]:
            now = costs[place][last]
            ways = list(_edits(block[place], last, costs[place + 1])) if not final else []
            ways.append((COST["I"] + costs[place][NEXT[last]], "I", NEXT[last]))
            _, letter, last = min((way for way in ways if way[0] == now), key=lambda way: way[1])
            inserted = letter == "I"
            yield max(0, number - final), None if inserted else place, letter, last
            place += not inserted


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the first ``fault`` of each turn.

    ``blank``: nothing but spaces. ``duplicate``: role and text were there
    before. ``truncated``: the last character isn't a full stop, exclamation or
    question mark. A missing role or text is read as a space.
    """
    read = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(said == "", "blank")
        .when(before, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return read.withColumn("fault", fault)


def _in_blocks(turns: DataFrame) -> DataFrame:
    """``turns`` with the ``name`` of their conversation, ``block`` and ``place`` in it."""
    named = with_faults(turns).withColumn("name", _name())
    span = F.max("turn") - F.min("turn") + 1
    sizes = named.groupBy("name").agg(
        F.min("turn").alias("first"), F.ceil(span / F.ceil(F.sqrt(F.count("*")))).alias("width")
    )
    block = F.coalesce(F.floor((F.col("turn") - F.col("first")) / F.col("width")), F.lit(-1)).cast("long")
    order = Window.partitionBy("name", "block").orderBy("turn", "role", "text")
    return (
        named.join(sizes, "name")
        .withColumn("block", block)
        .withColumn("place", F.row_number().over(order) - 1)
        .drop("first", "width")
    )


def _name() -> F.Column:
    """A conversation's id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, with the turn it applies to.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in order of their numbers, missing ones first, then of
    role and text. The result has these columns, ``fault`` (see
    :func:`with_faults`), ``block`` and ``step`` (together the order of edits),
    ``edit`` (K, R, D or I) and ``next``, the first letter of the role that has
    then spoken last. An inserted turn has neither role nor text. Turns without
    a conversation id are one conversation.
    """
    rows = materialised(_in_blocks(turns), "turns")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    letter = F.when(F.col("fault") == "truncated", F.translate(letter, "sua-", "SUA_")).otherwise(letter)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(letter)
    ordered = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    blocks = rows.groupBy("name", "block").agg(F.array_join(ordered["letter"], "").alias("letters"))
    # Letters are few bytes but much work: without a number, Spark would put them into one task.
    dealt = blocks.repartition(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
    whole = dealt.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("block", "letters"))).alias("blocks"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, blocks in zip(batch["name"].to_pylist(), batch["blocks"].to_pylist(), strict=True):
                found = enumerate(cheapest_edits([block["letters"] for block in blocks]))
                steps = [(name, blocks[n]["block"], step, *rest) for step, (n, *rest) in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*steps, strict=True), (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()), strict=True)],
                    ["name", "block", "step", "place", "edit", "next"],
                )

    return whole.mapInArrow(edit, STEPS).join(rows, ["name", "block", "place"], "left").drop("place")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; edits come in order, whatever the batches."""
    names, now, done = REPORT.replace(" string", "").replace(" long", "").split(", "), None, []

    def begin(name: str) -> dict:
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns", "parts"), 0)
        return counts | {"name": name, "first": None, "turn": None, "role": None, "hash": sha256(), "letters": []}

    def end(report: dict) -> dict:
        span = report["turn"] - report["first"] + 1 if report["turns"] else 0
        ends = {"gaps": span - report["turns"], "audit": "".join(report["letters"]), "repaired_sha256": report["hash"].hexdigest()}
        return {name: (report | ends)[name] for name in names}

    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("name", "edit", "next", "fault", "turn", "role", "text"))
        for name, edit, last, fault, turn, role, text in zip(*columns, strict=True):
            if now is None or now["name"] != name:
                done += [end(now)] if now else []
                now = begin(name)
            now["letters"].append(edit)
            now["cost"] += COST[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "I":
                if fault:
                    now[fault] += 1
                now["illegal"] += now["role"] is not None and now["role"] + role[:1] not in FOLLOWS
                now["role"] = role[:1]
                if turn is not None and turn != now["turn"]:
                    now["first"] = turn if now["first"] is None else now["first"]
                    now["turn"], now["turns"] = turn, now["turns"] + 1
            if edit != "D":
                role = role if edit == "K" else ROLES[last]
                now["hash"].update(f"{'\n' if now['parts'] else ''}{role}:{text or ''}".encode())
                now["parts"] += 1
        yield pa.RecordBatch.from_pylist(done, pa.schema([(n, pa.int64() if n in names[1:7] else pa.string()) for n in names]))
        done = []
    if now:
        yield pa.RecordBatch.from_pylist([end(now)])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its edits, and a digest of the repaired one.

    One row for each ``conv_id`` of ``conversations``, also where ``turns`` has
    none: ``gaps`` (turn numbers left out), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), ``illegal`` (neighbouring turns whose roles
    don't follow each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256``, of ``role:text`` lines.
    """
    edits = repair(turns).select("name", "block", "step", "edit", "next", "fault", "turn", "role", "text")
    reports = edits.repartition("name").sortWithinPartitions("name", "block", "step").mapInArrow(_reports, REPORT)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conversations.select("conv_id").distinct().withColumn("name", _name()).join(reports, "name", "left").select(
            "conv_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )

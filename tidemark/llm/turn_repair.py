"""Repair of conversations whose turns are missing, empty, repeated, cut off or mislabelled.

A repaired conversation has no turns at all, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, deleted or given the other role, and empty
turns can be put in. The cheapest edits win; of equally cheap ones, those whose initials
(Delete, Insert, Keep, Rerole) come first as text.

Both rules are one comparison of whole numbers. The high digits of a weight are the cost of all
edits that follow. The low digits, ``WIDTH`` of them in base ``BASE``, are the edits' initials
in alphabetical numbering, the next edit foremost and zeros after the last one, so that a text
sorts before its own continuations. The least weight from the last turn back to the first is
the answer. To keep weights short, the letters start afresh every ``BLOCK`` turns. That is
exact: the edits of a block end with the one that uses up its last turn, so none of two
candidates is the start of the other, and the first difference lies within the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE
from tidemark.workspace import stored

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Edits by number, in alphabetical order; 0 pads the end.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
LEAVE_TRUNCATED = 3

BLOCK = 64
BASE = len(EDITS)
#: An edit for each turn of a block and up to two insertions around each.
WIDTH = 3 * BLOCK + 2
END = BASE**WIDTH
NEVER = END << 60

#: What a repaired conversation has so far: nothing, a system turn, or its last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that goes on from each state. A system turn is only possible at the start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: A turn as far as its edits depend on it: initial of its role, and its fault (or None).
Turn = tuple[str, str | None]


def _follows(state: int, initial: str) -> bool:
    role = STATES.get(initial)
    return role == NEXT[state] or (state == START and role == SYSTEM)


def _with(edit: int, weight: int, extra: int = 0) -> int:
    """The weight of an edit followed by the edits of ``weight``."""
    cost, letters = divmod(weight, END)
    return (cost + COSTS[edit] + extra) * END + edit * (END // BASE) + letters // BASE


def _or_insert(weights: list[int]) -> list[int]:
    """Weights by state where turns may be put in first."""
    start, system, user, assistant = weights
    user, assistant = min(user, _with(INSERT, assistant)), min(assistant, _with(INSERT, user))
    return [min(start, _with(INSERT, user)), min(system, _with(INSERT, user)), user, assistant]


def _before(turn: Turn, after: list[int]) -> list[int]:
    """Weights by state ahead of a turn, from those behind it."""
    initial, fault = turn
    extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
    weights = []
    for state in range(4):
        ways = [_with(DELETE, after[state])]
        if fault not in (BLANK, DUPLICATE):
            ways.append(_with(REROLE, after[NEXT[state]], extra))
            if _follows(state, initial):
                ways.append(_with(KEEP, after[STATES[initial]], extra))
        weights.append(min(ways))
    return _or_insert(weights)


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation."""
    weights = _or_insert([0, NEVER, NEVER, 0])
    blocks = []
    for at in reversed(range(0, len(turns), BLOCK)):
        if blocks:
            weights = [w - w % END for w in weights]
        for turn in reversed(turns[at : at + BLOCK]):
            weights = _before(turn, weights)
        blocks.append((at, weights))
    if not turns:
        return 0, ""
    cost, state, audit = weights[START] // END, START, []
    for at, weights in reversed(blocks):
        letters, place, used = weights[state] % END, END // BASE, 0
        while letters:
            edit, letters = divmod(letters, place)
            place //= BASE
            audit.append(EDITS[edit])
            if edit == KEEP:
                state = STATES[turns[at + used][0]]
            elif edit != DELETE:
                state = NEXT[state]
            used += edit != INSERT
    return cost, "".join(audit)


def apply_edits(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns (role, text)."""
    turns, state = iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit in "IR":
            state = NEXT[state]
            yield ROLE_NAMES[state], text
        elif edit == "K":
            state = STATES[role[:1]]
            yield role, text


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    for some in batched(rows, 1000):
        yield pd.DataFrame.from_records(some, columns=columns)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    """Sorted rows as one stream per conversation, also where it goes on in the next batch."""
    return groupby(chain.from_iterable(b.itertuples(index=False, name=None) for b in batches), itemgetter(0))


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv").sortWithinPartitions("conv", "place")


def _numbered(turns: DataFrame) -> DataFrame:
    """conv (the conversation's id as text), turn, role and text, with ``place`` in order."""
    space = F.lit(" ")
    named = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    order = named.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return stored(order.withColumn("place", F.monotonically_increasing_id()), "turns")


def _fault(numbered: DataFrame) -> Column:
    said = F.md5(F.concat_ws(":", F.char_length("role"), "role", "text"))
    seen = F.row_number().over(Window.partitionBy("conv", said).orderBy("place")) > 1
    body = F.regexp_replace("text", SPACE + "+$", "")
    return F.when(body == "", BLANK).when(seen, DUPLICATE).when(~F.substring(body, -1, 1).isin(".", "!", "?"), TRUNCATED)


def _audits(numbered: DataFrame) -> DataFrame:
    """Per conversation: faults by kind, adjacent roles that can't follow each other, the cost
    of its repair and the edits' initials."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for conv, own in _by_conversation(batches):
                turns = [(initial, fault) for _, _, initial, fault in own]
                faults = [fault for _, fault in turns]
                pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
                illegal = sum(p not in ("su", "ua", "au") for p in pairs)
                yield conv, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(turns)

        yield from _frames(rows(), ["conv", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit"])

    narrow = numbered.select("conv", "place", F.substring("role", 1, 1).alias("initial"), _fault(numbered).alias("fault"))
    schema = f"conv string, {BLANK} long, {DUPLICATE} long, {TRUNCATED} long, illegal long, cost long, audit string"
    return _sorted(narrow).mapInPandas(judge, schema)


def _repaired(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, in order within each partition: conv, place (from 0), role, text."""

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for conv, own in _by_conversation(batches):
                _, _, _, audit = next(own)
                turns = ((role, text) for _, _, role, text in own)
                for place, (role, text) in enumerate(apply_edits(audit, turns)):
                    yield conv, place, role, text

        yield from _frames(rows(), ["conv", "place", "role", "text"])

    # Each conversation's audit goes ahead of its turns.
    ahead = audits.select("conv", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = ahead.unionByName(numbered.select("conv", "place", "role", "text"))
    return _sorted(both).mapInPandas(edit, "conv string, place long, role string, text string")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text.

    Null roles and texts count as one space, null turns come first, ties go by role, then
    text. Rows with a null conv_id form one conversation. Repeated rows are duplicates and go.
    """
    numbered = _numbered(turns)
    kind = turns.schema["conv_id"].dataType
    repaired = _repaired(numbered, _audits(numbered))
    return repaired.select(F.col("conv").cast(kind).alias("conv_id"), F.col("place").alias("turn"), "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its repair.

    ``conversations`` lists conv_ids to report on, once each, even where no turn is left.
    ``gaps`` counts the turn numbers missing between the first and the last. The digest is of
    the repaired turns as ``role:text`` lines. Odd rows are treated as in ``repair_turns``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for conv, own in _by_conversation(batches):
                sha = sha256()
                for _, place, role, text in own:
                    sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv, sha.hexdigest()

        yield from _frames(rows(), ["conv", "repaired_sha256"])

    numbered = _numbered(turns)
    audits = stored(_audits(numbered), "audits")
    gaps = numbered.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    digests = _repaired(numbered, audits).mapInPandas(digest, "conv string, repaired_sha256 string")

    report = conversations.select("conv_id", F.col("conv_id").cast("string").alias("_conv")).distinct()
    for part in (gaps, audits, digests):
        report = report.join(part, F.col("_conv").eqNullSafe(part["conv"]), "left").drop("conv")
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    return report.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

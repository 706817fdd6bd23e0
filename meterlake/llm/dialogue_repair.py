"""Cheapest repair of damaged conversations, found by parsing them.

A sound conversation is empty, or alternates between user and assistant, ends with the
assistant and may open with a system turn.  Four edits lead there: (K)eep a turn,
(R)erole it to user or assistant, (D)elete it, or (I)nsert an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.ranks import number_rows
from meterlake.llm.words import WHITE_SPACE
from meterlake.session import reliable_checkpoint

REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 2, 3, 2, 1
TURNS_PER_BLOCK = 1024
BLOCKS_PER_MERGE = 64

# What has been said so far: nothing, the system turn, a user's turn last, an assistant's last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND_ENDS = (START, ASSISTANT)
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

# A turn as one letter: its role's initial (x: any other), in capitals if the turn is
# truncated, or a digit in their place if it has to go.
INITIALS = "suax"
MUST_GO = "0123"

# (cost, edits) of the best way from one state to another, by grammar symbol (from, to).
Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts: the rules (p, q) -> (p, r) (r, q)."""
    best: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            rest = right.get((r, q))
            if rest is not None:
                way = (cost + rest[0], edits + rest[1])
                if (p, q) not in best or way < best[p, q]:
                    best[p, q] = way
    return best


def insertions() -> Cells:
    """Cells of an empty span: every state reached by inserted turns alone."""
    cells: Cells = {(p, p): (0, "") for p in STATES}
    step = {**cells, **{(p, q): (INSERT, "I") for (p, initial), q in NEXT.items() if initial in ROLES}}
    for _ in STATES:
        cells = joined(cells, step)
    return cells


@lru_cache(maxsize=None)
def turn_cells(code: str) -> Cells:
    """Cells of one turn, with turns inserted before and after it where that helps."""
    best: Cells = {(p, p): (DELETE, "D") for p in STATES}
    if code not in MUST_GO:
        extra = LEAVE_TRUNCATED * code.isupper()
        for (p, initial), q in NEXT.items():
            if initial == code.lower():
                best[p, q] = (extra, "K")
            elif initial in ROLES:
                best[p, q] = (REROLE + extra, "R")
    return joined(joined(insertions(), best), insertions())


def merged(spans: list[Cells]) -> Cells:
    """Cells of neighbouring spans put together, pairs first, then pairs of pairs.

    The grammar has a symbol for every pair of states, so each way to split a span
    gives the same cells, and one split of each span is enough.  Equal costs within
    a cell never have edits that begin with each other (the longer ones would hold
    more insertions), so the least edits stay least whatever follows.
    """
    while len(spans) > 1:
        spans = [joined(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


def initial_of(code: str) -> str:
    return INITIALS[int(code)] if code in MUST_GO else code.lower()


@lru_cache(maxsize=50_000)
def parsed_block(codes: str) -> tuple[int, list[int | None], list[str | None]]:
    """Illegal neighbours in a block of turns, and the costs and edits of its cells."""
    said = "".join(map(initial_of, codes))
    illegal = sum(said[k : k + 2] not in LEGAL_PAIRS for k in range(len(said) - 1))
    return illegal, *packed(merged([turn_cells(c) for c in codes]))


def packed(cells: Cells) -> tuple[list[int | None], list[str | None]]:
    ways = [cells.get((p, q), (None, None)) for p in STATES for q in STATES]
    return [w[0] for w in ways], [w[1] for w in ways]


def unpacked(costs: np.ndarray, edits: np.ndarray) -> Cells:
    keys = [(p, q) for p in STATES for q in STATES]
    return {k: (int(c), e) for k, c, e in zip(keys, costs, edits) if e is not None}


BLOCK = "conv_id {id}, block long, first string, last string, illegal long, costs array<long>, edits array<string>"


def parse_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        found = [parsed_block(c) for c in f["codes"]]
        yield pd.DataFrame(
            {
                "conv_id": f["conv_id"],
                "block": f["block"],
                "first": [initial_of(c[0]) for c in f["codes"]],
                "last": [initial_of(c[-1]) for c in f["codes"]],
                "illegal": [x[0] for x in found],
                "costs": [x[1] for x in found],
                "edits": [x[2] for x in found],
            }
        )


def merge_blocks(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
    f = f.sort_values("block")
    seams = sum(a + b not in LEGAL_PAIRS for a, b in zip(f["last"], f["first"].iloc[1:]))
    costs, edits = packed(merged([unpacked(c, e) for c, e in zip(f["costs"], f["edits"])]))
    row = (key[0], key[1], f["first"].iloc[0], f["last"].iloc[-1], int(f["illegal"].sum()) + seams, costs, edits)
    return pd.DataFrame([row], columns=["conv_id", "block", "first", "last", "illegal", "costs", "edits"])


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns in order (``position`` from 0), each with its first fault.

    ``fault`` is blank (nothing but white space), duplicate (the same role said the
    same earlier), truncated (no full stop, exclamation or question mark at the
    end) or null.  Turns are ordered by turn (null first), role and text.  Null
    roles and texts count as empty; rows without conv_id are left out.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = reliable_checkpoint(number_rows(said, order=["turn", "role", "text"], within=["conv_id"]))
    same = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    firsts = same.select("conv_id", "position", F.lit(True).alias("_first"))
    body = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return placed.join(firsts, ["conv_id", "position"], "left").withColumn("fault", fault).drop("_first")


def plan_repairs(faults: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """The cheapest repair of each conversation: conv_id, illegal, cost and audit.

    ``faults`` is what :func:`find_faults` returns.  ``audit`` holds the initials of
    the edits in order; of equally cheap repairs it is the first in ASCII order.
    ``illegal`` counts neighbouring turns whose roles may not follow each other.

    Weighted CYK parsing from the bottom up: blocks of ``turns_per_block`` turns are
    parsed in parallel, then neighbouring blocks are merged, so no task holds all
    turns of a very long conversation (only its audit, one letter for each turn).
    """
    role = F.left("role", F.lit(1))
    kind = F.when(role.isin(*"sua"), role).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(kind, INITIALS, MUST_GO)).when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    letters = F.array_sort(F.collect_list(F.struct("position", code.alias("code"))))["code"]
    blocks = faults.groupBy("conv_id", F.floor(F.col("position") / turns_per_block).alias("block")).agg(F.array_join(letters, "").alias("codes"))
    schema = BLOCK.format(id=faults.schema["conv_id"].dataType.simpleString())
    parsed = reliable_checkpoint(blocks.mapInPandas(parse_blocks, schema))
    while (parsed.agg(F.max("block")).first()[0] or 0) > 0:
        wider = F.floor(F.col("block") / BLOCKS_PER_MERGE).alias("wider")
        parsed = reliable_checkpoint(parsed.groupBy("conv_id", wider).applyInPandas(merge_blocks, schema))
    ends = [F.struct(F.get("costs", F.lit(START * len(STATES) + q)).alias("cost"), F.get("edits", F.lit(START * len(STATES) + q)).alias("audit")) for q in SOUND_ENDS]
    best = F.array_min(F.filter(F.array(*ends), lambda way: way["cost"].isNotNull()))
    return parsed.select("conv_id", "illegal", best["cost"].alias("cost"), best["audit"].alias("audit"))


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position, edit, role and text of each turn.

    Rows of a conversation come out together and in order.  Turns are streamed past
    their conversation's plan, so a long conversation is never held whole.
    """
    rows = faults.select("conv_id", "position", "role", "text", F.lit(None).cast("string").alias("audit")).unionByName(
        plans.select("conv_id", F.lit(-1).cast("long").alias("position"), "audit"), allowMissingColumns=True
    )
    schema = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}, position long, edit string, role string, text string"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(follow_plans, schema)


def follow_plans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audit, at, state, n, conv = "", 0, START, 0, None
    out: list[tuple] = []

    def say(edit: str, role: str | None = None, text: str = "") -> None:
        nonlocal state, n
        if edit != "K":
            role = ROLES["a" if state == USER else "u"]
        state = NEXT[state, role[0]]
        out.append((conv, n, edit, role, text))
        n += 1

    for f in frames:
        for row in f.itertuples(index=False):
            if row.position < 0:
                conv, audit, at, state, n = row.conv_id, row.audit, 0, START, 0
            else:
                if audit[at] != "D":
                    say(audit[at], row.role, row.text)
                at += 1
            while at < len(audit) and audit[at] == "I":
                say("I")
                at += 1
        yield pd.DataFrame(out, columns=["conv_id", "position", "edit", "role", "text"])
        out.clear()


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written role:text, one after the other.

    ``repaired`` comes straight from :func:`repaired_turns`, whose order it keeps.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, found = None, None
        for f in frames:
            done = []
            for row in f.itertuples(index=False):
                if found is None or row.conv_id != conv:
                    if found is not None:
                        done.append((conv, found.hexdigest()))
                    conv, found = row.conv_id, hashlib.sha256()
                else:
                    found.update(b"\n")
                found.update(f"{row.role}:{row.text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if found is not None:
            yield pd.DataFrame([(conv, found.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.mapInPandas(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair does.

    One row for each conv_id of ``turns``, and of ``conversations`` if given: those
    without any turn count as sound and empty.  ``gaps`` is the number of turns missing
    between the first and the last; blank, duplicate and truncated count turns by
    their first fault; for illegal, cost and audit see :func:`plan_repairs`.
    Other columns of the input are ignored.
    """
    faults = reliable_checkpoint(find_faults(turns))
    plans = reliable_checkpoint(plan_repairs(faults))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"), *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated"))
    )
    found = counts.join(plans, "conv_id").join(digests(repaired_turns(faults, plans)), "conv_id", "left")
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    empty = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    return found.fillna({**empty, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})

"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns in pairs. Each turn can be kept,
given another role or deleted, and empty turns can be inserted. The cheapest edits come from a table of costs, one row of
four for each turn, filled from the end: what it costs to finish from here after nothing, a system, a user or an assistant
turn. Only every n-th row of the square root's distance is stored; the rest is computed again, stretch by stretch, on the way
forward, where of all cheapest edits the one first in the alphabet is taken.

A long conversation is cut into blocks. What a block costs from each of the four states to each other is worked out without
knowing the rest; chaining these small tables gives the costs behind each block, and then the blocks are walked
independently of each other. So no task holds more than a block, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import saved

# Turns in one block: bounds a task's memory.
BLOCK = 1 << 16
# States of the repaired part: nothing yet, or the role of its last turn (s, u or a). What a turn of either role leads to:
_AFTER_ROLE = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_NEXT = (2, 2, 3, 2)  # the state after an inserted or renamed turn, whose role is the one that may follow
_ROLE = {2: "user", 3: "assistant"}
_END = (0, 4, 2, 0)  # what closing the conversation costs in each state
_LEGAL = {"su", "ua", "au"}
_SPACE = r"\x20\x09-\x0D"

Costs = tuple[float, float, float, float]


@lru_cache(maxsize=1 << 16)
def _turn(kind: str, after: Costs) -> tuple[float, Costs, tuple[tuple[str, int], ...]]:
    """One row of the cost table from the row after it, both relative to their least cost.

    ``kind``: the initial of the turn's role, in upper case if the turn is truncated, or ``x`` if it must go. Returns the least
    cost, the row, and for each state the edits up to and including this turn and the state they lead to.
    """
    rows = []
    for state in range(4):
        ways, inserted = [], state
        for n in range(3):
            cost = 2 * n
            ways.append((cost + 3 + after[inserted], "I" * n + "D", inserted))
            if kind != "x":
                cost += kind.isupper()
                ways.append((cost + 2 + after[_NEXT[inserted]], "I" * n + "R", _NEXT[inserted]))
                kept = _AFTER_ROLE.get(kind.lower(), (None,) * 4)[inserted]
                if kept is not None:
                    ways.append((cost + after[kept], "I" * n + "K", kept))
            inserted = _NEXT[inserted]
        rows.append(min(ways))
    least = min(r[0] for r in rows)
    return least, tuple(r[0] - least for r in rows), tuple(r[1:] for r in rows)


def _back(kinds: str, after: Costs) -> tuple[float, Costs]:
    """Costs before a run of turns, from those after it."""
    total = 0
    for kind in reversed(kinds):
        least, after, _ = _turn(kind, after)
        total += least
    return total, after


def _block_costs(kinds: str) -> list[float]:
    """Least cost of a block from each state to each other, row by row; infinite where there is no way."""
    columns = []
    for end in range(4):
        total, before = _back(kinds, tuple(0 if s == end else inf for s in range(4)))
        columns.append([total + c for c in before])
    return [columns[end][start] for start in range(4) for end in range(4)]


def _walk(kinds: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The cheapest edits of each turn of a block, and the state they end in, by costs stored at checkpoints alone."""
    step = max(1, isqrt(len(kinds)))
    stored = []
    for first in range((len(kinds) - 1) // step * step, -1, -step):
        stored.append((first, after))
        after = _back(kinds[first : first + step], after)[1]
    edits = []
    for first, after in reversed(stored):
        moves = []
        for kind in reversed(kinds[first : first + step]):
            _, after, move = _turn(kind, after)
            moves.append(move)
        for move in reversed(moves):
            edit, state = move[state]
            edits.append(edit)
    return edits, state


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[n].to_pylist() for n in names))


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _to_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive turns of one conversation, from rows in order."""
    begin, last, kinds, initials, done, types = None, None, [], [], [], {}

    def close() -> None:
        if kinds:
            text, roles = "".join(kinds), "".join(initials)
            illegal = sum(roles[i : i + 2] not in _LEGAL for i in range(len(roles) - 1))
            done.append((*begin, text, roles[0] + roles[-1], illegal, _block_costs(text)))
            kinds.clear()
            initials.clear()

    for batch in batches:
        types = {"conv": batch["conv"].type, "at": pa.int64(), "kinds": pa.string(), "ends": pa.string(), "illegal": pa.int64(), "costs": pa.list_(pa.float64())}
        for conv, at, kind, initial in _rows(batch, "conv", "at", "kind", "initial"):
            if (conv, at - 1) != last or len(kinds) == size:
                close()
                begin = (conv, at)
            last = (conv, at)
            kinds.append(kind)
            initials.append(initial)
        if done:
            yield _batch(done, **types)
            done.clear()
    close()
    if done:
        yield _batch(done, **types)


def _chain_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the blocks of whole conversations: the costs behind each block, the block that follows, cost and illegal pairs of all."""
    for batch in batches:
        out = []
        for conv, blocks in _rows(batch, "conv", "blocks"):
            after, following = _END, None
            pairs = [a["ends"][1] + b["ends"][0] for a, b in zip(blocks, blocks[1:])]
            illegal = sum(b["illegal"] for b in blocks) + sum(p not in _LEGAL for p in pairs)
            for b in reversed(blocks):
                before = tuple(min(b["costs"][4 * s + e] + after[e] for e in range(4)) for s in range(4))
                out.append((conv, b["at"], after, following, int(before[0]), illegal, b is blocks[0]))
                after, following = before, b["at"]
        yield _batch(out, conv=batch["conv"].type, at=pa.int64(), after=pa.list_(pa.float64()), following=pa.int64(), cost=pa.int64(), illegal=pa.int64(), first=pa.bool_())


def _leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each block ends, for each in which it may begin."""
    for batch in batches:
        out = [(conv, at, following, [_walk(kinds, tuple(after), s)[1] for s in range(4)]) for conv, at, following, kinds, after in _rows(batch, "conv", "at", "following", "kinds", "after")]
        yield _batch(out, conv=batch["conv"].type, at=pa.int64(), following=pa.int64(), leaves=pa.list_(pa.int32()))


def _chain_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each block but the first begins."""
    for batch in batches:
        out = []
        for (blocks,) in _rows(batch, "blocks"):
            state = 0
            for b in blocks:
                state = b["leaves"][state]
                out.append((b["following"], state))
        yield _batch(out, at=pa.int64(), state=pa.int32())


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's edits as letters, and the turns that each of its turns becomes.

    A turn that stays is written as an empty text, a renamed one as ``=`` and its role, an inserted one as its role.
    """
    for batch in batches:
        out = []
        for conv, at, following, kinds, after, state in _rows(batch, "conv", "at", "following", "kinds", "after", "state"):
            state = state or 0
            edits, end = _walk(kinds, tuple(after), state)
            if following is None:
                edits[-1] += "I" * (_END[end] // 2)
            turns = []
            for kind, edit in zip(kinds, edits):
                new = []
                for letter in edit:
                    if letter == "K":
                        state = _AFTER_ROLE[kind.lower()][state]
                        new.append("")
                    elif letter != "D":
                        state = _NEXT[state]
                        new.append(("=" if letter == "R" else "") + _ROLE[state])
                turns.append(new)
            out.append((conv, at, "".join(edits), turns))
        yield _batch(out, conv=batch["conv"].type, at=pa.int64(), audit=pa.string(), turns=pa.list_(pa.list_(pa.string())))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them; returns a report and the repaired turns.

    Turns are read in order of their number (NULL first), then role and text. A turn is ``blank`` without anything but white
    space, a ``duplicate`` if its role and text came before in its conversation, or ``truncated`` if it doesn't end in one of
    ``.!?``; the first that holds counts. Keep costs 0, Rerole (to user or assistant) 2, Delete 3, Insert an empty turn 2, and a
    truncated turn that isn't deleted 1 more. Blank and duplicate turns must go.

    The report has one row per conversation: the id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles don't follow each other), cost, and audit, the initials of all edits in order. The repaired turns have
    the id, ``position`` (increasing within a conversation), role and text. A NULL role or text counts as empty; a NULL
    id is a conversation of its own; repeated rows are duplicates; other columns are ignored; an empty table gives no rows.
    """
    id_type = turns.schema[conv_col].dataType.simpleString()
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("same", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    # The last keys only split a turn number that very many rows share.
    order = ["conv", "turn", "role", F.substring("text", 1, 100), "same", "row"]
    rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(rows.drop("row").withColumn("at", F.monotonically_increasing_id()), "turns")

    last = F.regexp_extract("text", rf"([^{_SPACE}])[{_SPACE}]*\z", 1)
    initial = F.substring("role", 1, 1)
    read = rows.select("conv", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), last.alias("last"))
    told = rows.groupBy("conv", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("none")
    read = read.join(told, "at", "left").withColumn("fault", fault)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    read = saved(read.select("conv", "turn", "at", "initial", "fault", kind.alias("kind")), "turn-kinds")

    kinds = read.select("conv", "at", "kind", "initial").repartitionByRange("at").sortWithinPartitions("at")
    blocks = saved(kinds.mapInArrow(lambda batches: _to_blocks(batches, block), f"conv {id_type}, at bigint, kinds string, ends string, illegal bigint, costs array<double>"), "turn-blocks")
    whole = blocks.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("at", "ends", "illegal", "costs"))).alias("blocks"))
    behind = saved(whole.mapInArrow(_chain_back, f"conv {id_type}, at bigint, after array<double>, following bigint, cost bigint, illegal bigint, first boolean"), "turn-costs")
    walked = blocks.select("at", "kinds").join(behind, "at")
    leaves = walked.where("following is not null").mapInArrow(_leave, f"conv {id_type}, at bigint, following bigint, leaves array<int>")
    leaves = leaves.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("at", "following", "leaves"))).alias("blocks"))
    states = leaves.select("blocks").mapInArrow(_chain_forward, "at bigint, state int")
    edited = walked.join(states, "at", "left").mapInArrow(_edit, f"conv {id_type}, at bigint, audit string, turns array<array<string>>")
    edited = saved(edited, "turn-edits")

    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long")
    faults = read.groupBy("conv").agg(missing.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    audits = edited.groupBy("conv").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "audit"))), lambda b: b["audit"]), "").alias("audit"))
    costs = behind.where("first").select("conv", "illegal", "cost")
    same = lambda a, b: a["conv"].eqNullSafe(b["conv"])
    report = faults.join(costs, same(faults, costs)).drop(costs["conv"])
    report = report.join(audits, same(report, audits)).select(faults["conv"].alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    became = edited.select("at", F.posexplode("turns").alias("i", "new")).select((F.col("at") + F.col("i")).alias("at"), F.posexplode("new").alias("line", "new"))
    role = F.when(F.col("new") == "", F.col("role")).otherwise(F.ltrim("new", F.lit("=")))
    text = F.when((F.col("new") == "") | F.col("new").startswith("="), F.col("text")).otherwise("")
    repaired = rows.join(became, "at").select(F.col("conv").alias(conv_col), (F.col("at") * 8 + F.col("line")).alias("position"), role.alias("role"), text.alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines, as ``sha256``.

    A digest has to read a conversation in order. Its lines are streamed through one task, which holds one batch at a time.
    """
    id_type = repaired.schema[conv_col].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done, kind = None, None, [], None
        for batch in batches:
            kind = batch["conv"].type
            for conv, line in _rows(batch, "conv", "line"):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _batch(done, conv=kind, sha256=pa.string())
            done.clear()
        if digest is not None:
            yield _batch([(current, digest.hexdigest())], conv=kind, sha256=pa.string())

    lines = repaired.select(F.col(conv_col).alias("conv"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv").sortWithinPartitions("conv", "position").select("conv", "line")
    return lines.mapInArrow(stream, f"conv {id_type}, sha256 string").withColumnRenamed("conv", conv_col)

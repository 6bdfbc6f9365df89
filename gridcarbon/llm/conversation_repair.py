"""Conversations put back in order: an optional system turn, then user and assistant by turns.

Each turn may be kept, given another role or deleted, and empty turns may be put in. The
cheapest edits are found turn by turn. For each role that a repaired conversation can end with
so far, only the best edits stay; they are linked nodes, so edits that begin alike share their
nodes. Equally cheap edits are told apart by their first difference, which a search over
ancestors finds by hashes of what leads to them.

A long conversation is cut into pieces that tasks rate on their own: for each role that may
come before a piece, what it costs to end with each role. These small tables are then added up
along the conversation, which fixes the edits of every piece.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.session import new_run_dir

PIECE_TURNS = 20_000
PIECE_CHARS = 8 << 20

SPACE = " \t\n\v\f\r"
BLANK, TRUNCATED = "b", "t"

# What a repaired conversation ends with so far, and what may follow. It ends with nothing or an answer.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Edit:
    """The last of some edits, linked to those before it; ``up[k]`` lies 2**k edits back."""

    __slots__ = ("op", "depth", "hash", "up")

    def __init__(self, op: str = "", before: Edit | None = None):
        self.op, self.depth, self.hash, self.up = op, 0, 0, []
        if before:
            self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(op)) % _PRIME
            node = before
            while node:
                self.up.append(node)
                level = len(self.up) - 1
                node = node.up[level] if level < len(node.up) else None

    def back(self, steps: int) -> Edit:
        node = self
        while steps:
            level = steps.bit_length() - 1
            node, steps = node.up[level], steps - (1 << level)
        return node

    def text(self) -> str:
        ops, node = [], self
        while node.up:
            ops.append(node.op)
            node = node.up[0]
        return "".join(reversed(ops))


def _alike(a: Edit, b: Edit) -> bool:
    """Whether the same edits lead to both; ends where they share a node."""
    while a is not b:
        if a.op != b.op or a.depth != b.depth:
            return False
        if not a.up:
            return True
        a, b = a.up[0], b.up[0]
    return True


def compare(a: Edit, b: Edit) -> int:
    """Below 0 if the edits up to ``a`` come first in ASCII order, above 0 if those up to ``b`` do."""
    depth = min(a.depth, b.depth)
    x, y = a.back(a.depth - depth), b.back(b.depth - depth)
    if x.hash == y.hash and _alike(x, y):
        return a.depth - b.depth
    for level in reversed(range(len(x.up))):
        if level < len(x.up) and x.up[level].hash != y.up[level].hash:
            x, y = x.up[level], y.up[level]
    if x.op == y.op or not _alike(x.up[0], y.up[0]):  # different edits with one hash
        return -1 if a.text() < b.text() else 1
    return -1 if x.op < y.op else 1


def _offer(states: dict, state: int, cost: int, op: str, before: Edit) -> None:
    held = states.get(state)
    if held is None or cost < held[0]:
        states[state] = cost, Edit(op, before)
    elif cost == held[0]:
        edit = Edit(op, before)
        if compare(edit, held[1]) < 0:
            states[state] = cost, edit


def _with_inserts(states: dict) -> dict:
    """The states that empty turns lead to; more than two in a row never pay."""
    states = dict(states)
    for _ in range(2):
        for state, (cost, edit) in list(states.items()):
            _offer(states, NEXT[state], cost + COSTS[INSERT], INSERT, edit)
    return states


def rate(initials: str, faults: str, begin: int) -> dict[int, tuple[int, Edit]]:
    """The least cost of each role that a piece can end with after ``begin``, with the edits that lead there.

    ``initials`` has the first letter of each turn's role, ``faults`` one character a turn.
    """
    states = {begin: (0, Edit())}
    for initial, fault in zip(initials, faults):
        after: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in _with_inserts(states).items():
            _offer(after, state, cost + COSTS[DELETE], DELETE, edit)
            if fault != BLANK:
                cost += fault == TRUNCATED
                _offer(after, NEXT[state], cost + COSTS[REROLE], REROLE, edit)
                if initial in KEPT[state]:
                    _offer(after, KEPT[state][initial], cost, KEEP, edit)
        states = after
    return states


def finish(states: dict[int, tuple]) -> tuple[int, int, str]:
    """Cost, state and closing inserts of the cheapest way to end; ``states`` has (cost, rank) for each state.

    Where costs are equal, the lowest rank wins: no edits are the beginning of others that end with the same turn.
    """
    inserts = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
    cost, _, state = min((cost + COSTS[INSERT] * len(inserts[state]), rank, state) for state, (cost, rank) in states.items())
    return cost, state, inserts[state]


def fault_of(text: str) -> str:
    """Why a turn is faulty on its own: blank, or cut off before the end of its last sentence."""
    end = text.rstrip(SPACE)
    return BLANK if not end else " " if end[-1] in ".!?" else TRUNCATED


PIECES = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int64()), ("turns", pa.list_(pa.int64())),
                    ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("keys", pa.list_(pa.binary()))])


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Turns in order, gathered into one row for each conversation, or one for every ``most`` turns of a long one."""
    part, piece, size = TaskContext.get().partitionId(), 0, 0
    held: dict[str, list] = {}
    conv: object = None

    def row() -> dict:
        return {"conv_id": conv, "part": part, "piece": piece, **held}

    ready: list[dict] = []
    weight = 0
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "text"))):
            if held and (conv_id != conv or len(held["turns"]) >= most or size >= PIECE_CHARS):
                ready.append(row())
                weight, piece, held = weight + size, piece + 1, {}
                if weight >= PIECE_CHARS or len(ready) >= 1000:
                    yield pa.RecordBatch.from_pylist(ready, PIECES)
                    ready, weight = [], 0
            if not held:
                held, size, conv = {"turns": [], "roles": [], "texts": [], "keys": []}, 0, conv_id
            key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            for name, value in (("turns", turn), ("roles", role), ("texts", text), ("keys", key)):
                held[name].append(value)
            size += len(text)
    if held:
        ready.append(row())
    if ready:
        yield pa.RecordBatch.from_pylist(ready, PIECES)


def _faults(keys: list[bytes], texts: list[str], seen: list[bytes] | None) -> tuple[str, int]:
    """One character for each turn, where repeats are blank too as both must go, and the number of repeats."""
    known, faults, repeats = set(seen or ()), [], 0
    for key, text in zip(keys, texts):
        fault = fault_of(text)
        if fault != BLANK and key in known:
            fault, repeats = BLANK, repeats + 1
        known.add(key)
        faults.append(fault)
    return "".join(faults), repeats


COUNTS = ("blank", "duplicate", "truncated", "illegal", "distinct_turns")
RATED = (f"conv_id long, part long, piece long, faults string, costs array<long>, ranks array<long>, initials string, "
         f"first_turn long, last_turn long, {', '.join(f'{x} long' for x in COUNTS)}")


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            initials = "".join(role[:1] or " " for role in row["roles"])
            faults, repeats = _faults(row["keys"], row["texts"], row["seen"])
            costs, ranks = [None] * 16, [None] * 16
            for begin in range(4) if row["continues"] else (NOTHING,):
                states = rate(initials, faults, begin)
                order = sorted(states, key=functools.cmp_to_key(lambda a, b: compare(states[a][1], states[b][1])))
                for rank, state in enumerate(order):
                    costs[4 * begin + state], ranks[4 * begin + state] = states[state][0], rank
            turns = [x for x in row["turns"] if x is not None]
            found.append({
                "conv_id": row["conv_id"], "part": row["part"], "piece": row["piece"], "faults": faults, "costs": costs, "ranks": ranks,
                "initials": initials[0] + initials[-1], "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
                "blank": faults.count(BLANK) - repeats, "duplicate": repeats, "truncated": faults.count(TRUNCATED),
                "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:])), "distinct_turns": len(set(turns))})
        yield pa.RecordBatch.from_pylist(found, _RATED)


_RATED = pa.schema([*((x, pa.int64()) for x in ("conv_id", "part", "piece")), ("faults", pa.string()),
                    *((x, pa.list_(pa.int64())) for x in ("costs", "ranks")), ("initials", pa.string()),
                    *((x, pa.int64()) for x in ("first_turn", "last_turn", *COUNTS))])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each conversation, which lie together."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["conv_id"] != row["conv_id"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _joined(rows: list[dict]) -> list[dict]:
    """Fix the state before and after each piece of one conversation, and sum up its report in the last one."""
    states, ways = {NOTHING: (0, 0)}, []
    for row in rows:
        found: dict[int, tuple] = {}
        for begin, (cost, rank) in states.items():
            for end in range(4):
                if (more := row["costs"][4 * begin + end]) is not None:
                    found[end] = min(found.get(end, (float("inf"),)), (cost + more, rank, row["ranks"][4 * begin + end], begin))
        order = sorted(found, key=lambda x: found[x][1:3])
        ways.append({end: found[end][3] for end in found})
        states = {end: (found[end][0], order.index(end)) for end in found}
    cost, end, closing = finish(states)
    placed = []
    for row, way in zip(reversed(rows), reversed(ways)):
        placed.append({"conv_id": row["conv_id"], "part": row["part"], "piece": row["piece"], "faults": row["faults"],
                       "begin": way[end], "end": end, "closing": closing, "report": None})
        end, closing = way[end], ""
    report = {name: sum(x[name] for x in rows) for name in COUNTS}
    for a, b in zip(rows, rows[1:]):
        report["illegal"] += a["initials"][1] + b["initials"][0] not in ("su", "ua", "au")
        report["distinct_turns"] -= a["last_turn"] is not None and a["last_turn"] == b["first_turn"]
    turns = [t for x in rows for t in (x["first_turn"], x["last_turn"]) if t is not None]
    report["gaps"] = max(turns) - min(turns) + 1 - report["distinct_turns"] if turns else 0
    placed[0]["report"] = {name: report[name] for name in REPORT[:-1]} | {"cost": cost}
    return placed[::-1]


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLACED = (f"conv_id long, part long, piece long, faults string, begin int, end int, closing string, "
          f"report struct<{','.join(f'{x}:long' for x in REPORT)}>")
_PLACED = pa.schema([*((x, pa.int64()) for x in ("conv_id", "part", "piece")), ("faults", pa.string()), ("begin", pa.int32()),
                     ("end", pa.int32()), ("closing", pa.string()), ("report", pa.struct([(x, pa.int64()) for x in REPORT]))])


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _groups(batches):
        yield pa.RecordBatch.from_pylist(_joined(rows), _PLACED)


TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            initials = "".join(role[:1] or " " for role in row["roles"])
            audit = rate(initials, row["faults"], row["begin"])[row["end"]][1].text() + row["closing"]
            state, turns, rest = row["begin"], [], zip(row["roles"], row["texts"])
            for op in audit:
                role, text = ("", "") if op == INSERT else next(rest)
                if op != DELETE:
                    state = KEPT[state][role[:1]] if op == KEEP else NEXT[state]
                    turns.append({"role": role if op == KEEP else ROLES[state], "text": text})
            found.append({"conv_id": row["conv_id"], "part": row["part"], "piece": row["piece"], "edits": audit, "turns": turns,
                          "report": row["report"]})
        yield pa.RecordBatch.from_pylist(found, _EDITED)


_EDITED = pa.schema([*((x, pa.int64()) for x in ("conv_id", "part", "piece")), ("edits", pa.string()), ("turns", pa.list_(TURN)),
                     ("report", _PLACED.field("report").type)])


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The repaired turns of every conversation, with the edits that led there.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of turn (null first), then
    role and text (a fixed order where 64 characters are alike); a null role or text is one space,
    and rows without a conv_id belong to no conversation. Blank turns and repeats of an earlier turn go; a turn cut off in a sentence may stay at a cost of 1. Returns rows of conv_id, part, piece,
    edits (K keep, R other role, D delete, I insert), turns (array of role and text) and, in a
    conversation's last row, its report. Most conversations have one row; those of a long one are in
    order of part and piece. Other columns are ignored, and an empty table gives no rows.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversations")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    # Rows may share all values; a number tells them apart, so that any number of them can be split over tasks.
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 64)]
    (turns.where("conv_id is not null")
     .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
     .withColumn("row", F.monotonically_increasing_id())
     .repartitionByRange(*keys, F.xxhash64("text"), "row").sortWithinPartitions(*keys, F.xxhash64("text"), "row").drop("row")
     .mapInArrow(functools.partial(_pieces, most=piece_turns), "conv_id long, part long, piece long, turns array<long>, roles array<string>, texts array<string>, keys array<binary>")
     .write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Only the first and last piece of a task and those of long conversations can have others beside them.
    place = ["conv_id", "part", "piece"]
    order = Window.partitionBy("conv_id").orderBy("part", "piece")
    later = pieces.select(*place).withColumn("number", F.row_number().over(order)).where("number > 1").drop("number")
    split = pieces.select(*place, "keys").join(later.select("conv_id").distinct(), "conv_id", "left_semi")
    at = F.struct("part", "piece")
    told = split.select(*place, F.explode(F.array_distinct("keys")).alias("key"))
    first = told.groupBy("conv_id", "key").agg(F.min(at).alias("first"))
    seen = told.join(first, ["conv_id", "key"]).where(F.col("first") < at).groupBy(*place).agg(F.collect_list("key").alias("seen"))
    begun = later.join(seen, place, "left").withColumn("continues", F.lit(True))
    rated = (pieces.join(begun, place, "left").withColumn("continues", F.coalesce("continues", F.lit(False)))
             .select(*place, "turns", "roles", "texts", "keys", "seen", "continues").mapInArrow(_rated, RATED))
    rated.repartition("conv_id").sortWithinPartitions(*place).mapInArrow(_place, PLACED).write.parquet(f"{folder}/placed")
    return pieces.select(*place, "roles", "texts").join(spark.read.parquet(f"{folder}/placed"), place).mapInArrow(
        _edited, "conv_id long, part long, piece long, edits string, turns array<struct<role:string,text:string>>, "
                 f"report struct<{','.join(f'{x}:long' for x in REPORT)}>")


_SUMMED = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in REPORT), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the result.

    The digest is that of all turns as role:text, joined by newlines; a long conversation streams
    through the task that computes it.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, edits, turns = sha256(), [], 0
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                edits.append(row["edits"])
                for turn in row["turns"]:
                    digest.update(f"{chr(10) if turns else ''}{turn['role']}:{turn['text']}".encode())
                    turns += 1
                if row["report"]:
                    found.append({"conv_id": row["conv_id"], **row["report"], "audit": "".join(edits), "repaired_sha256": digest.hexdigest()})
                    digest, edits, turns = sha256(), [], 0
            if found:
                yield pa.RecordBatch.from_pylist(found, _SUMMED)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        summed, f"conv_id long, {', '.join(f'{x} long' for x in REPORT)}, audit string, repaired_sha256 string")

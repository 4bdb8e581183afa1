"""Repair of conversations: the cheapest edits that make roles alternate and drop faulty turns.

A conversation is well formed when it is empty, or user and assistant alternate, user
first and assistant last, after an optional system turn. Edits and their costs are in
``DELETE`` to ``UNFINISHED``. The cheapest edits are found by weighted interval
parsing. The grammar's symbols are pairs of places in a well-formed conversation, with
rules (p, q) -> (p, r) (r, q) in Chomsky normal form. The cell of a span of turns
holds, for each symbol, the least (cost, audit) of the edits that lead from p to q;
insertions, which take no turn, are closed over beforehand. Cells are combined bottom-up
by span length. With these symbols a derivation can be cut at any turn, so one cut for
each span finds the minimum, and spans of one conversation can be parsed in different tasks.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.frames import by_bytes, save

KEEP, RENAME, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
# Places: before any turn, after the system turn, after a user turn, after an assistant turn.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
COMPLETE = (0, 3)
LEGAL_PAIRS = ("su", "ua", "au")

Cell = dict[tuple[int, int], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans together."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in out or (cost + more, audit + rest) < out[p, q]):
                out[p, q] = cost + more, audit + rest
    return out


@lru_cache(maxsize=1)
def insertions() -> Cell:
    """The cell of no turns: the cheapest insertions from each place to each other."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    cell |= {(p, q): (INSERT, "I") for (p, role), q in MOVES.items() if role != "s"}
    while (closed := join(cell, cell)) != cell:
        cell = closed
    return cell


@lru_cache(maxsize=256)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, by its role's initial and its fault ('' for none)."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        cell |= {(p, q): (RENAME + extra, "R") for (p, role), q in MOVES.items() if role != "s"}
        cell |= {(p, q): (KEEP + extra, "K") for (p, role), q in MOVES.items() if role == initial}
    return join(join(insertions(), cell), insertions())


def parse(turns: list[tuple[str, str]]) -> Cell:
    """The cell of all ``turns`` (initial, fault)."""
    cells = [turn_cell(*t) for t in turns] or [insertions()]
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the edits that give a well-formed conversation."""
    return min(cell[0, q] for q in COMPLETE if (0, q) in cell)


PLACES = [(p, q) for p in range(4) for q in range(4)]
FAULTS = ("blank", "duplicate", "truncated")
_PIECE = ("conv_id long, place long, first_turn long, last_turn long, turns long, first string, last string, "
          "blank long, duplicate long, truncated long, illegal long, costs array<long>, audits array<string>")
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn with its role's ``initial``, a digest of its text and its first ``fault``."""
    order = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    stripped = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = turns.select("conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
                        F.length(stripped).alias("size"), F.substring(stripped, -1, 1).alias("end"))
    fault = (F.when(F.col("size") == 0, "blank").when(F.row_number().over(order) > 1, "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the part of each conversation that a batch holds."""
    place = TaskContext.get().partitionId() << 40
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
                             "array<string>": pa.list_(pa.string())}[t]) for n, t in (x.split() for x in _PIECE.split(", "))])
    for batch in batches:
        out = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")))
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            _, numbers, initials, faults = zip(*own)
            cell, known = parse(list(zip(initials, faults))), [n for n in numbers if n is not None]
            out.append((conversation, place, known[0] if known else None, known[-1] if known else None, len(set(known)),
                        initials[0], initials[-1], *map(faults.count, FAULTS),
                        sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
                        [cell.get(x, (None, None))[0] for x in PLACES], [cell.get(x, (None, None))[1] for x in PLACES]))
            place += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema) if out else \
            pa.RecordBatch.from_pylist([], schema=schema)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each conversation, which follow one another."""
    def finished(piece: dict) -> dict:
        cost, audit = cheapest(piece["cell"])
        gaps = piece["last_turn"] - piece["first_turn"] + 1 - piece["turns"] if piece["turns"] else 0
        return {"conv_id": piece["conv_id"], "gaps": gaps, **{f: piece[f] for f in (*FAULTS, "illegal")}, "cost": cost, "audit": audit}

    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (x.split() for x in _REPORT.split(", "))])
    held: dict | None = None
    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            piece["cell"] = {x: (c, a) for x, c, a in zip(PLACES, piece.pop("costs"), piece.pop("audits")) if c is not None}
            if held and held["conv_id"] == piece["conv_id"]:
                both = held["turns"] and piece["turns"]
                piece["turns"] += held["turns"] - bool(both and held["last_turn"] == piece["first_turn"])
                piece["illegal"] += held["illegal"] + (held["last"] + piece["first"] not in LEGAL_PAIRS)
                piece |= {f: held[f] + piece[f] for f in FAULTS} | {"cell": join(held["cell"], piece["cell"]), "first": held["first"]}
                if held["turns"]:
                    piece["first_turn"] = held["first_turn"]
            elif held:
                out.append(finished(held))
            held = piece
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if held:
        yield pa.RecordBatch.from_pylist([finished(held)], schema=schema)


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation's turns are taken by ``turn``, missing numbers first; equal numbers by role, then
    by a digest of the text. A missing role or text counts as one space. Rows without a
    ``conv_id`` form one conversation.

    Returns a row for each conversation: ``gaps``, the turn numbers missing in between; turns whose
    first fault is ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (no
    closing mark); ``illegal``, adjacent roles in a wrong order; ``cost``; and ``audit``, a letter for
    each edit: K keep, R rename the role, D delete, I insert. Of equally cheap edits, those with
    the least audit count.

    Turns are parsed where range partitions put them, so a very long conversation is spread over tasks.
    """
    order = ["conv_id", "turn", "role", "digest"]
    pieces = (_marked(_filled(turns)).repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", "turn", "initial", "fault").mapInArrow(_pieces, _PIECE))
    return save(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_whole, _REPORT), "repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the audit that precedes each conversation's turns."""
    conversation, audit, at, position, left = None, "", 0, 0, 0

    def put(name: str | None, text: str) -> None:
        """Add a turn. A new role follows from the number of turns left, as roles alternate up to a last assistant turn."""
        nonlocal position, left
        out.append((conversation, position, name or ("assistant" if left % 2 else "user"), text))
        position, left = position + 1, left - 1

    for batch in by_bytes(batches, "text"):
        out: list[tuple] = []
        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conversation, audit, at, position, left = conv_id, edits, 0, 0, len(edits) - edits.count("D")
            else:
                if audit[at] != "D":
                    put(None if audit[at] == "R" else role, text)
                at += 1
            while audit[at:at + 1] == "I":
                put(None, "")
                at += 1
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                         ["conv_id", "position", "role", "text"])


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``repairs`` comes from ``find_repairs`` of the same turns. Inserted turns have an empty text. The
    turns of a conversation lie in one partition, one after another. They are passed on as they come, so
    a conversation may be longer than memory.
    """
    rows = _filled(turns)
    rows = rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
                       F.lit(None).cast("string").alias("audit"), "text")
    heads = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("digest"), "audit", F.lit("").alias("text"))
    return (rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id long, position long, role string, text string"))


def digests(repaired: DataFrame) -> DataFrame:
    """A SHA-256 digest for each conversation that ``apply_repairs`` left turns of, over its lines ``role:text``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            out = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        out.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield rows(out)
        if state:
            yield rows([(conversation, state.hexdigest())])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        ids, texts = zip(*out) if out else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")

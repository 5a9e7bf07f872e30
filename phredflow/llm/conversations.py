"""Repair of conversations whose turns are missing, doubled, cut off or under the wrong role."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.llm.store import settle

# A repaired conversation is empty, or user and assistant take turns, user first and assistant last,
# after at most one system turn. So far it is: empty, opened by system, waiting for assistant, complete.
EMPTY, OPENED, ASKED, COMPLETE = range(4)

#: State after a user or assistant turn, whichever is next in each state.
NEXT = (ASKED, ASKED, COMPLETE, ASKED)

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Costs too high to ever be chosen.
NEVER = 1 << 40

# What matters of a turn is one symbol: s, u, a or o for system, user, assistant or another role, in
# upper case if the turn is cut off; or that it must go.
MUST_GO = "d"


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """``edit, cost, state after`` of what can be done with a turn, by edit."""
    options = [(DELETE, DELETE_COST, state)]
    if symbol != MUST_GO:
        cut_off = TRUNCATED_COST * symbol.isupper()
        if symbol.lower() == "s" and state == EMPTY:
            options.append((KEEP, cut_off, OPENED))
        if symbol.lower() == ("a" if state == ASKED else "u"):
            options.append((KEEP, cut_off, NEXT[state]))
        options.append((REROLE, REROLE_COST + cut_off, NEXT[state]))
    return options


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs from state to state of one step after the other."""
    return (first[:, :, None] + second[None]).min(1).clip(max=NEVER)


def _inserts() -> np.ndarray:
    """Least costs from state to state by inserted turns alone."""
    costs = np.full((4, 4), NEVER)
    for state in range(4):
        at, cost = state, 0
        while costs[state, at] == NEVER:
            costs[state, at] = cost
            at, cost = NEXT[at], cost + INSERT_COST
    return costs


INSERTS = _inserts()

#: Least cost to complete the conversation from each state, when no turn is left.
AT_END = np.minimum(INSERTS[:, EMPTY], INSERTS[:, COMPLETE])


@lru_cache(maxsize=None)
def _steps(symbol: str, power: int) -> np.ndarray:
    """Least costs from state to state over 2**power turns with the same symbol."""
    if power:
        return _then(_steps(symbol, power - 1), _steps(symbol, power - 1))
    costs = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, after in _options(symbol, state):
            costs[state, after] = min(costs[state, after], cost)
    return _then(INSERTS, costs)


def transition(runs: tuple[tuple[str, int], ...]) -> np.ndarray:
    """Least costs from state to state over runs of turns, given as ``symbol, length``."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for symbol, length in runs:
        for power in range(length.bit_length()):
            if length >> power & 1:
                total = _then(total, _steps(symbol, power))
    return total


def _outlooks(symbol: str, length: int, after: np.ndarray) -> np.ndarray:
    """Least cost to the end from each state before each turn of a run, and after the last one."""
    outlooks, power = after[None], 0
    while len(outlooks) <= length:
        # With up to 2**power turns left known, the step over as many turns gives twice as many.
        outlooks = np.concatenate([outlooks, (_steps(symbol, power)[None] + outlooks[:, None]).min(2)])
        power += 1
    return outlooks[length::-1]


def edits(runs: tuple[tuple[str, int], ...], state: int, after: tuple[int, ...], last: bool) -> tuple[str, int, int]:
    """The cheapest edits from ``state`` on, their cost and the state they end in.

    ``after`` has the least cost of what follows the runs, by state; ``last`` says that nothing
    does. Of equally cheap edits, the first in alphabetical order are taken.
    """
    ahead = []
    at = np.array(after)
    for symbol, length in reversed(runs):
        ahead.append(_outlooks(symbol, length, at))
        at = ahead[-1][0]
    audit, cost = [], 0
    for (symbol, length), outlooks in zip(runs, reversed(ahead)):
        choices = [sorted([*_options(symbol, s), (INSERT, INSERT_COST, NEXT[s])]) for s in range(4)]
        rows, turn = outlooks.tolist(), 0
        while turn < length:
            for edit, price, then in choices[state]:
                if price + rows[turn + (edit != INSERT)][then] == rows[turn][state]:
                    break
            audit.append(edit)
            cost, state, turn = cost + price, then, turn + (edit != INSERT)
    while last and state not in (EMPTY, COMPLETE):
        audit.append(INSERT)
        cost, state = cost + INSERT_COST, NEXT[state]
    return "".join(audit), cost, state


@lru_cache(maxsize=1 << 16)
def _known_edits(runs: tuple[tuple[str, int], ...], state: int, after: tuple[int, ...], last: bool) -> tuple[str, int, int]:
    """``edits`` of short conversations, of which many are alike."""
    return edits(runs, state, after, last)


def _runs(symbols: Iterable[str], copies: Iterable[int]) -> tuple[tuple[str, int], ...]:
    """Runs of equal symbols, where each turn is followed by copies of itself that must go."""
    parts = [part for symbol, n in zip(symbols, copies) for part in ((symbol, 1), (MUST_GO, n - 1)) if part[1]]
    return tuple((symbol, sum(n for _, n in run)) for symbol, run in groupby(parts, lambda part: part[0]))


def _symbols(turns: DataFrame) -> DataFrame:
    """Distinct turns with the number of their copies, their faults and their symbol; the text itself is left out."""
    role, stripped = F.col("role"), F.rtrim("text", F.lit(" \t\n\v\f\r"))
    small = turns.select(
        "row_id", "conv_id", "turn", "role", "copies",
        F.left("text", F.lit(100)).alias("opening"), F.unhex(F.sha2("text", 256)).alias("print"),
        (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    # Only what is said in several turns has to be looked up; the first of them is no duplicate.
    said = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = small.groupBy("conv_id", "role", "print").agg(F.min(said).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = again.select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("print").alias("same"), "first")
    known = small.join(again, F.col("conv_id").eqNullSafe(F.col("of")) & (role == F.col("by")) & (F.col("print") == F.col("same")), "left")
    repeated = F.coalesce(said != F.col("first"), F.lit(False))
    initial = F.left(role, F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("blank") | F.col("repeated"), MUST_GO).when(F.col("cut_off"), F.upper(kind)).otherwise(kind)
    return known.withColumn("repeated", repeated).select(*small.columns, "repeated", initial.alias("initial"), symbol.alias("symbol"))


PIECE_NAMES = ["conv_id", "piece", "symbols", "copies", "row_ids", "illegal", "ends", "steps"]
PIECE_SCHEMA = "piece int, symbols string, copies array<bigint>, row_ids array<bigint>, illegal bigint, ends string, steps array<bigint>"


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted turns of this partition as one row for each conversation.

    The first and last conversation may go on in other partitions, and say what that takes.
    """
    piece = TaskContext.get().partitionId()

    def row(columns: dict[str, list], first: bool, last: bool) -> pa.RecordBatch:
        runs = _runs(columns["symbol"], columns["copies"])
        initials = "".join((initial or "?") * min(n, 2) for initial, n in zip(columns["initial"], columns["copies"]))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) + sum(max(n - 2, 0) for n in columns["copies"])
        steps = transition(runs).ravel().tolist() if first or last else None
        values = [piece, "".join(columns["symbol"]), columns["copies"], columns["row_id"], illegal, initials[0] + initials[-1], steps]
        kinds = [pa.int32(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.string(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([columns["conv_id"], *(pa.array([v], kind) for v, kind in zip(values, kinds))], PIECE_NAMES)

    names, first, held = ("symbol", "copies", "row_id", "initial"), True, None
    for batch in batches:
        ids = batch["conv_id"]
        keys = ids.to_pylist()
        at = 0
        for key, run in groupby(keys):
            end = at + sum(1 for _ in run)
            part = {name: batch[name].slice(at, end - at).to_pylist() for name in names}
            if held and held["key"] == key:
                for name in names:
                    held[name] += part[name]
            else:
                if held:
                    yield row(held, first, False)
                    first = False
                held = {"key": key, "conv_id": ids.slice(at, 1), **part}
            at = end
    if held:
        yield row(held, first, True)


def _endings(after: dict[tuple, tuple[int, ...]]):
    """For pieces of conversations that several partitions hold: the state each starting state leads to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["conv_id"].to_pylist(), batch["piece"].to_pylist()))
            runs = [_runs(*of) for of in zip(batch["symbols"].to_pylist(), batch["copies"].to_pylist())]
            endings = [[edits(turns, state, after[key], False)[2] for state in range(4)] if key in after else None for key, turns in zip(keys, runs)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], pa.array(endings, pa.list_(pa.int32()))], ["conv_id", "piece", "endings"])

    return run


def _split_conversations(pieces: DataFrame, kind: str) -> tuple[dict[tuple, tuple], dict[tuple, int]]:
    """Start, outlook and whether it is the last one of each piece of a conversation in several partitions; and faults between pieces.

    Two conversations of each partition at most are looked at, and of them only a few numbers.
    """
    edges: dict = {}
    for row in pieces.where("steps IS NOT NULL").select("conv_id", "piece", "steps", "ends").collect():
        edges.setdefault(row.conv_id, []).append((row.piece, row.steps, row.ends))
    split = {conversation: sorted(parts) for conversation, parts in edges.items() if len(parts) > 1}
    if not split:
        return {}, {}
    after, between = {}, {}
    for conversation, parts in split.items():
        outlook = AT_END
        for piece, steps, _ in reversed(parts):
            after[conversation, piece] = tuple(outlook.tolist())
            outlook = (np.array(steps).reshape(4, 4) + outlook).min(1)
        for (_, _, one), (piece, _, other) in zip(parts, parts[1:]):
            between[conversation, piece] = int(one[-1] + other[0] not in ("su", "ua", "au"))
    ended = pieces.where("steps IS NOT NULL").select("conv_id", "piece", "symbols", "copies").mapInArrow(_endings(after), f"conv_id {kind}, piece int, endings array<int>")
    endings = {(row.conv_id, row.piece): row.endings for row in ended.where("endings IS NOT NULL").collect()}
    contexts = {}
    for conversation, parts in split.items():
        state = EMPTY
        for piece, _, _ in parts:
            key = conversation, piece
            contexts[key] = state, after[key], piece == parts[-1][0]
            state = endings[key][state]
    return contexts, between


def _turns(audit: str, state: int, symbols: str, copies: list[int], row_ids: list[int]) -> list[dict]:
    """The turns that the edits leave or add: place, the row they stem from, and the role if it is a new one."""
    turns = []
    rows = ((symbol if copy == 0 else MUST_GO, row_id) for symbol, n, row_id in zip(symbols, copies, row_ids) for copy in range(n))
    for place, edit in enumerate(audit):
        symbol, row_id = (None, None) if edit == INSERT else next(rows)
        if edit != DELETE:
            role = None if edit == KEEP else "assistant" if state == ASKED else "user"
            turns.append({"place": place, "row_id": row_id, "new_role": role})
            state = OPENED if edit == KEEP and symbol in "sS" else NEXT[state]
    return turns


def _edited(contexts: dict[tuple, tuple], between: dict[tuple, int]):
    whole = EMPTY, tuple(AT_END.tolist()), True
    turn = pa.struct([("place", pa.int64()), ("row_id", pa.int64()), ("new_role", pa.string())])
    kinds = {"audit": pa.string(), "cost": pa.int64(), "illegal": pa.int64(), "turns": pa.list_(turn)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = row["conv_id"], row["piece"]
                state, after, last = contexts.get(key, whole)
                find = _known_edits if len(row["symbols"]) < 64 else edits
                audit, cost, _ = find(_runs(row["symbols"], row["copies"]), state, after, last)
                out.append((audit, cost, row["illegal"] + between.get(key, 0), _turns(audit, state, row["symbols"], row["copies"], row["row_ids"])))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out) if out else [()] * 4, kinds.values())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], *columns], ["conv_id", "piece", *kinds])

    return run


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that make each conversation well formed, and the conversations they give.

    A conversation's turns are taken by ``turn``, nulls first, then by role and text. It is well
    formed if it is empty, or if user and assistant take turns, user first and assistant last,
    after at most one system turn; roles are told by their first letter. Turns are kept, get
    another role, are deleted, or are inserted with empty text. Blank turns and those whose role
    and text came earlier have to go; one that does not end in ``.``, ``!`` or ``?`` may stay at a price.

    First result: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. ``gaps``
    counts missing turn numbers, the next three the turns by their first fault, ``illegal`` the
    neighbours whose roles do not follow each other. ``audit`` has the edits in order: K, R, D
    or I. Second result: ``conv_id, piece, place, role, text``, the repaired turns, ordered by
    ``piece`` and ``place``.

    Null roles and texts count as one space, rows without ``conv_id`` are one conversation, and
    repeated rows are duplicates. An empty table gives empty results. Other columns are not read.
    Turns are sorted into partitions of even size; a conversation too long for one is repaired in
    pieces that fit together.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    counted = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = settle(counted.withColumn("row_id", F.monotonically_increasing_id()), "conversation-turns")
    symbols = settle(_symbols(rows), "turn-symbols")

    order = ["conv_id", "turn", "role", "opening", "print"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = symbols.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "symbol", "copies", "row_id", "initial")
    pieces = settle(ordered.mapInArrow(_pieces, f"conv_id {kind}, {PIECE_SCHEMA}"), "conversation-pieces")
    edited = settle(
        pieces.mapInArrow(
            _edited(*_split_conversations(pieces, kind)),
            f"conv_id {kind}, piece int, audit string, cost bigint, illegal bigint, turns array<struct<place: bigint, row_id: bigint, new_role: string>>",
        ),
        "conversation-edits",
    )

    late = F.col("copies") - F.when(F.col("repeated"), 0).otherwise(1)
    stays = ~F.col("blank") & ~F.col("repeated") & F.col("cut_off")
    faults = symbols.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(late)).alias("duplicate"),
        F.count_if(stays).alias("truncated"),
    )
    audits = edited.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda part: part["audit"]), "").alias("audit"),
    )
    summary = faults.join(audits, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    left = edited.select("conv_id", "piece", F.inline("turns"))
    repaired = left.join(rows.select("row_id", "role", "text"), "row_id", "left").select(
        "conv_id", "piece", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, repaired

"""Cheapest repairs of conversations whose turns were lost, doubled, emptied or cut.

Every row of a conversation becomes one symbol for its role and fault. A sound
conversation is an optional system row and then user and assistant rows in turn, which
an automaton of four states reads. What a run of rows can do to the automaton is one
4 x 4 matrix of least edit costs, and the matrix of two runs in a row is the min-plus
product of theirs. Re-Pair replaces frequent pairs of symbols by rules, so the matrix of
a pattern such as "question, answer, question, answer" is worked out once and serves all
conversations that contain it. A matrix entry doesn't hold the edits as text: it names
the state between its two halves (a rope), and the text is read off at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
#: Role initials by number; any other role has the next number.
INITIALS = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: The letter of a row's role r and fault f is number 4 f + r.
LETTERS = "abcdefghijklmnop"
#: Turns whose symbols are joined in one task before a conversation's parts are.
BLOCK_TURNS = 4096
#: A pair of symbols becomes a rule of its own while it occurs this often.
LEAST_USES = 8
#: Rows whose conversations are worked on together; a longer conversation is worked on alone.
SLICE_ROWS = 1 << 20

REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40

# States: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the row that is due: a user row, or an assistant row after a user row.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Rows to insert so that a conversation may end here.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Symbols: 2 role + truncated for rows that may stay, and one for those that must go.
MUST_GO = 8


def _row_edits(symbol: int) -> list[list[tuple[int, str]]]:
    """The cheapest (cost, edits) that lead past one row from each state to each state."""
    role, truncated = divmod(symbol, 2)
    extra = LEAVE_TRUNCATED * truncated
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    for state in range(4):
        here = state
        for inserted in range(3):
            ways = [(here, DELETE, "D")]
            if symbol != MUST_GO:
                ways.append((DUE[here], REROLE + extra, "R"))
                if role == 0 and here == START:
                    ways.append((SYSTEM, extra, "K"))
                if role in (1, 2) and DUE[here] == role + 1:
                    ways.append((DUE[here], extra, "K"))
            for after, cost, edit in ways:
                best[state][after] = min(best[state][after], (INSERT * inserted + cost, "I" * inserted + edit))
            here = DUE[here]
    return best


class Grammar:
    """Symbols with their matrices: least ``cost`` from state to state, the state ``via`` which
    a rule's halves meet, and the alphabetical ``rank`` of the edits among those from the same state.

    Edits of the same rows that lead to different states differ before either ends, since both end
    with a row's own edit. So ranks of the halves order the whole, and no text is compared.
    """

    def __init__(self) -> None:
        table = [_row_edits(s) for s in range(MUST_GO + 1)]
        self.cost = np.array([[[cost for cost, _ in row] for row in m] for m in table])
        self.rank = np.array([[[sorted(row[k][1] for k in range(4)).index(e) for _, e in row] for row in m] for m in table])
        self.via = np.zeros_like(self.rank)
        self.edits = np.array([[[list(e.encode().ljust(3, b"\0")) for _, e in row] for row in m] for m in table], np.uint8)
        self.halves = np.zeros((len(table), 2), dtype=np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New symbols for the pairs of ``left`` and ``right`` symbols."""
        rank, then = self.rank[left], self.rank[right]
        total = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]  # from, between, to
        via = (4 * total + rank[:, :, :, None]).argmin(axis=2)
        cost = np.minimum(np.take_along_axis(total, via[:, :, None, :], axis=2)[:, :, 0], NEVER)
        order = 4 * np.take_along_axis(rank, via, axis=2) + then[np.arange(len(left))[:, None, None], via, np.arange(4)]
        new = np.arange(len(self.cost), len(self.cost) + len(left))
        self.cost = np.concatenate([self.cost, cost])
        self.via = np.concatenate([self.via, via])
        self.rank = np.concatenate([self.rank, order.argsort(axis=2).argsort(axis=2)])
        self.halves = np.concatenate([self.halves, np.column_stack([left, right])])
        return new

    def read(self, symbols: np.ndarray, ends: np.ndarray) -> list[str]:
        """The edits of each symbol from the start to its state in ``ends``."""
        owner, start, end = np.arange(len(symbols)), np.full(len(symbols), START), ends
        while len(rules := np.flatnonzero(symbols > MUST_GO)):
            times = np.ones(len(symbols), dtype=np.int64)
            times[rules] = 2
            first = np.cumsum(times)[rules] - 2
            between, parts = self.via[symbols[rules], start[rules], end[rules]], self.halves[symbols[rules]]
            owner, start, end, symbols = (np.repeat(a, times) for a in (owner, start, end, symbols))
            symbols[first], symbols[first + 1] = parts.T
            end[first] = start[first + 1] = between
        letters = self.edits[symbols, start, end]
        used = letters > 0
        bounds = np.searchsorted(np.repeat(owner, used.sum(axis=1)), np.arange(len(ends) + 1))
        text = letters[used].tobytes().decode()
        return [text[a:b] for a, b in pairwise(bounds)]


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """Every other position of each run of neighbours."""
    new_run = np.concatenate([[True], np.diff(at) > 1])
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


def _repair_pairs(grammar: Grammar, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the most frequent pair by a rule, again and again; ``owner`` tells sequences apart."""
    while len(symbols) > 1:
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, counts = np.unique(symbols[inside] * len(grammar.cost) + symbols[inside + 1], return_counts=True)
        if not len(pairs) or counts.max() < LEAST_USES:
            break
        left, right = divmod(int(pairs[counts.argmax()]), len(grammar.cost))
        at = inside[(symbols[inside] == left) & (symbols[inside + 1] == right)]
        if left == right:
            at = _without_overlaps(at)
        symbols[at] = grammar.add(np.array([left]), np.array([right]))[0]
        symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
    return symbols, owner


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """The least cost and its alphabetically first edits for each sequence of row letters.

    Edits are K(eep), R(erole), D(elete) and I(nsert), in order.
    """
    places = {s: i for i, s in enumerate(dict.fromkeys(s for s in sequences if s))}
    found = {"": (0, "")}
    if places:
        grammar = Grammar()
        letters = np.frombuffer("".join(places).encode(), np.uint8).astype(np.int64) - ord(LETTERS[0])
        fault, role = np.divmod(letters, 4)
        symbols = np.where(fault > TRUNCATED, MUST_GO, 2 * role + fault)
        owner = np.repeat(np.arange(len(places)), [len(s) for s in places])
        symbols, owner = _repair_pairs(grammar, symbols, owner)
        while len(symbols) > len(places):  # join what is left, two neighbours at a time
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            at = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
            pairs, which = np.unique(np.column_stack([symbols[at], symbols[at + 1]]), axis=0, return_inverse=True)
            symbols[at] = grammar.add(pairs[:, 0], pairs[:, 1])[which.ravel()]
            symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
        missing = np.array([MISSING[state] for state in range(4)])
        totals = grammar.cost[symbols, START] + INSERT * missing
        ends = (4 * totals + grammar.rank[symbols, START]).argmin(axis=1)
        costs = totals[np.arange(len(ends)), ends].tolist()
        for s, cost, edits, more in zip(places, costs, grammar.read(symbols, ends), missing[ends]):
            found[s] = (cost, edits + "I" * more)
    return [found[s] for s in sequences]


def _illegal_neighbours(letters: str) -> int:
    roles = np.frombuffer(letters.encode(), np.uint8) - ord(LETTERS[0]) & 3
    pairs = 4 * roles[:-1] + roles[1:]
    return int((~np.isin(pairs, [4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1])).sum())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = [len(s) for s in batch.column("letters").to_pylist()]
        part = np.cumsum(lengths) // SLICE_ROWS
        for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            own = batch.slice(rows[0], len(rows))
            letters = own.column("letters").to_pylist()
            costs, audits = zip(*cheapest_edits(letters))

            def tally(fault: int) -> list[int]:
                return [sum(map(s.count, LETTERS[4 * fault : 4 * fault + 4])) for s in letters]

            columns = {
                "blank": tally(BLANK),
                "duplicate": tally(DUPLICATE),
                "truncated": tally(TRUNCATED),
                "illegal": list(map(_illegal_neighbours, letters)),
                "cost": costs,
            }
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), own.column("gaps"), *(pa.array(c, pa.int64()) for c in columns.values()), pa.array(audits)],
                ["id", "gaps", *columns, "audit"],
            )


class _Repaired:
    """The digest of one conversation as its rows come by."""

    def __init__(self, found: dict):
        self.found, self.edits = found, iter(found["audit"])
        self.digest, self.last = hashlib.sha256(), None

    def put(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.last is None else chr(10)}{role}:{text}".encode())
        self.last = role

    def due(self) -> str:
        return "assistant" if self.last is not None and self.last[:1] == "u" else "user"

    def row(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit == "I":
                self.put(self.due(), "")
                continue
            if edit != "D":
                self.put(role if edit == "K" else self.due(), text)
            return

    def result(self) -> dict:
        for _ in self.edits:
            self.put(self.due(), "")
        return self.found | {"repaired_sha256": self.digest.hexdigest()}


def _digests(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            found, roles, texts = (batch.column(c).to_pylist() for c in ("found", "role", "text"))
            for summary, role, text in zip(found, roles, texts):
                if summary is None:
                    current.row(role, text)
                    continue
                if current is not None:
                    done.append(current.result())
                current = _Repaired(summary)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    return run


def _symbol_strings(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's row letters in order of turn, and its number of missing turns."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    role = F.coalesce(*(F.when(initial == c, i) for i, c in enumerate(INITIALS)), F.lit(len(INITIALS)))
    counted = rows.groupBy("id", "turn", "content", role.alias("r"), fault.alias("fault")).count()

    def letter(fault_number) -> F.Column:
        return F.substring(F.lit(LETTERS), 4 * fault_number + F.col("r") + 1, F.lit(1))

    earliest = F.row_number().over(Window.partitionBy("id", "content").orderBy(F.asc_nulls_first("turn"))) == 1
    n, fault = F.col("count").cast("int"), F.col("fault")
    piece = (
        F.when(fault == BLANK, F.repeat(letter(fault), n))
        .when(F.col("earliest"), F.concat(letter(fault), F.repeat(letter(F.lit(DUPLICATE)), n - 1)))
        .otherwise(F.repeat(letter(F.lit(DUPLICATE)), n))
    )

    def joined(*order: str) -> F.Column:
        return F.array_join(F.sort_array(F.collect_list(F.struct(*order, "letters"))).letters, "")

    blocks = (
        counted.withColumn("earliest", earliest)
        .select("id", "turn", "content", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), piece.alias("letters"))
        .groupBy("id", "block")
        .agg(
            joined("turn", "content").alias("letters"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
            F.size(F.collect_set("turn")).alias("turns"),
        )
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long")
    if ids is not None:
        blocks = blocks.unionByName(ids.distinct().withColumn("letters", F.lit("")), allowMissingColumns=True)
    return blocks.groupBy("id").agg(joined("block").alias("letters"), gaps.alias("gaps"))


def repaired(
    rows: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    One row per conversation: ``gaps`` (turn numbers missing between the first and last),
    rows that are ``blank``, a ``duplicate`` of an earlier one or ``truncated`` (the last
    character ends no sentence; a row's first fault counts), neighbours whose roles are
    ``illegal`` in a row, the least ``cost`` of a repair, its ``audit`` (one letter per edit:
    Keep, Rerole, Delete, Insert) and ``repaired_sha256``, the digest of the repaired
    "role:text" lines. Blank rows and duplicates must go. Of equally cheap repairs the one
    with the alphabetically first audit is taken.

    ``ids`` may name conversations that shall have a result even without rows: zeros, and
    nothing to repair. Null roles and texts read as one space, null turns come first and
    rows of the same turn in an order that depends on their content only. Rows with a null
    id form one conversation; other columns are ignored. Texts of any length are read as a
    stream, as a digest needs them in order, so a conversation passes through one task but
    never stands in memory as a whole; its audit is one string with about a byte a row.
    """
    kind = rows.schema[id_col].dataType
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    lines = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    ).withColumn("content", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))
    wanted = None if ids is None else ids.select(F.col(id_col).alias("id"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    summary = _symbol_strings(lines, wanted).mapInArrow(_summaries, f"id {kind.simpleString()}, {counts}")
    heads = summary.select("id", F.struct("*").alias("found"))
    stream = (
        heads.unionByName(lines, allowMissingColumns=True)
        .repartition("id")
        .sortWithinPartitions("id", F.isnull("found"), F.asc_nulls_first("turn"), "content")
        .select("found", "role", "text")
    )
    result = f"id {kind.simpleString()}, {counts}, repaired_sha256 string"
    schema = _arrow_schema(rows.sparkSession, result)
    return stream.mapInArrow(_digests(schema), result).withColumnRenamed("id", id_col)


def _arrow_schema(spark, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema

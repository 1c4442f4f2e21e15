"""Repair of chat conversations: cheapest edits that restore alternating roles.

Every row of a conversation has a role and perhaps a fault, and these form its
signature. Signatures are worked through from their ends: two conversations whose
remaining rows look alike share one automaton node, so the cost from there on and
the best edits are found once per node and grammar state, however many
conversations pass through it. Long conversations are cut into pieces, solved for
every state before and after them, and joined again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import saved

PIECE_BITS = 12  # rows of a long conversation are solved 4096 at a time
_BLANKS = " \t\n\x0b\f\r"
_USER, _ASSISTANT = "user", "assistant"

# Grammar states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
_ADDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the one role that may follow, but for a first system row
_TAIL = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # what completes a conversation that ends in a state
_ADD, _REROLE, _DELETE, _TRUNCATED = 3, 3, 4, 3
_NEVER = 1 << 60


def _following(state: int, role: str) -> int | None:
    """State after a row with this role initial, if it may stand here."""
    if role == "s":
        return SYSTEM if state == START else None
    return _ADDED[state] if role == ("a" if state == USER else "u") else None


def _node(row: str, rest: list | None) -> list:
    """Cheapest way through a row and the rows after it: per state before and state at the end, (cost, edit, next state).

    ``row`` is the role initial, upper-case when the text is truncated, or ``-``
    when the row has to go. An edit is Keep, Rerole or Delete, or Insert before the
    row. Edits from one state all have different letters, so taking the smaller
    letter of equally cheap ones gives the smallest sequence.
    """
    role, extra = row.lower(), _TRUNCATED if row.isupper() else 0

    def onward(state: int, end: int) -> int:
        return rest[state][end][0] if rest else 0 if state == end else _NEVER

    node = []
    for state in _STATES:
        ways = [(_DELETE, "D", state)]
        if row != "-":
            ways.append((_REROLE + extra, "R", _ADDED[state]))
            kept = _following(state, role)
            if kept is not None:
                ways.append((extra, "K", kept))
        node.append([min((cost + onward(to, end), edit, to) for cost, edit, to in ways) for end in _STATES])
    rowwise = [list(ends) for ends in node]
    for state in (USER, ASSISTANT, SYSTEM, START):  # the state after an insertion has its own row edits or, from the start, one more insertion
        to = _ADDED[state]
        after = rowwise if state in (USER, ASSISTANT) else node
        for end in _STATES:
            node[state][end] = min(node[state][end], (_ADD + after[to][end][0], "I", to))
    return node


def _edits(nodes: list[list], state: int, end: int) -> str:
    """The edits chosen along the nodes, the last of which is the first row."""
    found, i = [], len(nodes) - 1
    while i >= 0:
        _, edit, state = nodes[i][state][end]
        found.append(edit)
        i -= edit != "I"
    return "".join(found)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and edits of every piece for all states before and after it.

    Pieces come sorted by their reversed signatures, so the nodes of a shared
    ending are still at hand and none is built twice.
    """
    nodes: list[list] = []
    before, costs, edits = None, [], []
    for batch in batches:
        found = []
        for signature in batch.column("signature").to_pylist():
            if signature != before:
                shared = 0
                for a, b in zip(reversed(signature), reversed(before or "")):
                    if a != b:
                        break
                    shared += 1
                del nodes[shared:]
                for row in reversed(signature[:len(signature) - shared]):
                    nodes.append(_node(row, nodes[-1] if nodes else None))
                costs = [nodes[-1][s][e][0] for s in _STATES for e in _STATES]
                edits = [_edits(nodes, s, e) if nodes[-1][s][e][0] < _NEVER else None for s in _STATES for e in _STATES]
                before = signature
            found.append((costs, edits))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("piece"), batch.column("initials"),
             pa.array([c for c, _ in found], pa.list_(pa.int64())), pa.array([e for _, e in found], pa.list_(pa.string()))],
            names=["conv", "piece", "initials", "costs", "edits"])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces of every conversation: its pairs of roles out of order, least cost and edits."""
    for batch in batches:
        rows = []
        for pieces in batch.column("pieces").to_pylist():
            pieces.sort(key=lambda p: p["piece"])
            rest = [3 * len(_TAIL[s]) for s in _STATES]
            choices: list[list] = []  # per piece from the last, and state before it: cost from there on, edits, state after it
            for p in reversed(pieces):
                tail = _TAIL if not choices else dict.fromkeys(_STATES, "")
                choices.append([min((p["costs"][4 * s + e] + rest[e], p["edits"][4 * s + e] + tail[e], e)
                                    for e in _STATES if p["edits"][4 * s + e] is not None) for s in _STATES])
                rest = [cost for cost, _, _ in choices[-1]]
            state, edits = START, []
            for choice in reversed(choices):
                edits.append(choice[state][1])
                state = choice[state][2]
            initials = "".join(p["initials"] for p in pieces)
            legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
            rows.append((len(initials) - 1 - legal, rest[START], "".join(edits)))
        illegal, cost, audit = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                         names=["conv", "illegal", "cost", "audit"])


def _edited(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits."""
    state, names = START, {USER: _USER, ASSISTANT: _ASSISTANT}
    for edit in edits:
        if edit == "I":
            state = _ADDED[state]
            yield names[state], ""
            continue
        role, text = next(rows)
        if edit == "R":
            state = _ADDED[state]
            yield names[state], text
        elif edit == "K":
            state = _following(state, role[:1])
            yield role, text


def _ordered(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The rows with plain names, nulls replaced, and what they are sorted by."""
    return (rows.filter(F.col(conv_col).isNotNull())
            .select(F.col(conv_col).alias("conv"), F.col(turn_col).isNotNull().alias("known"), F.coalesce(turn_col, F.lit(0)).alias("turn"),
                    F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")))


_ORDER = ["conv", "known", "turn", "role", "head", "digest"]


def _marked(text: DataFrame) -> DataFrame:
    return text.withColumn("head", F.left("text", F.lit(64))).withColumn("digest", F.md5("text"))


def _reports(rows: DataFrame) -> DataFrame:
    """Counts, least cost and edits of every conversation, found without moving the texts."""
    end = F.rtrim("text", F.lit(_BLANKS))
    light = saved(_marked(rows).withColumn("blank", end == "").withColumn("truncated", ~F.right(end, F.lit(1)).isin(".", "!", "?"))
                  .groupBy(*_ORDER, "blank", "truncated").agg(F.count("*").cast("int").alias("n")), "turns")
    text = ["conv", "role", "digest"]
    firsts = (light.groupBy(*text).agg(F.min(F.struct("known", "turn")).alias("at"))
              .select(*text, F.col("at.known").alias("known"), F.col("at.turn").alias("turn"), F.lit(True).alias("new")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    sign = F.when(F.col("blank") | ~F.col("new"), "-").when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial"))
    signs = saved(light.join(firsts, [*text, "known", "turn"], "left").orderBy(*_ORDER)
                  .select("conv", F.when(F.col("known"), F.col("turn")).alias("turn"), "blank", "truncated", "n",
                          F.col("new").isNotNull().alias("new"), initial.alias("initial"), F.monotonically_increasing_id().alias("place"))
                  .withColumn("signs", F.concat(sign, F.repeat(F.lit("-"), F.col("n") - 1))), "signs")

    def joined(col: str) -> Column:
        return F.array_join(F.transform(F.sort_array("rows"), lambda r: r[col]), "")

    pieces = (signs.groupBy("conv", F.shiftright("place", PIECE_BITS).alias("piece"))
              .agg(F.collect_list(F.struct("place", "signs", F.repeat("initial", F.col("n")).alias("initials"))).alias("rows"))
              .select("conv", "piece", joined("signs").alias("signature"), joined("initials").alias("initials")))
    kind = rows.schema["conv"].dataType.simpleString()
    solved = pieces.orderBy(F.reverse("signature"), "conv").mapInArrow(
        _solved, f"conv {kind}, piece bigint, initials string, costs array<bigint>, edits array<string>")
    audits = (solved.groupBy("conv").agg(F.collect_list(F.struct("piece", "initials", "costs", "edits")).alias("pieces"))
              .mapInArrow(_audited, f"conv {kind}, illegal bigint, cost bigint, audit string"))
    one = F.lit(1).cast("long")
    counts = signs.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("n") - F.col("new").cast("int")).otherwise(0)).alias("duplicate"),
        F.sum(F.when(~F.col("blank") & F.col("new") & F.col("truncated"), one).otherwise(0)).alias("truncated"))
    return counts.join(audits, "conv")


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repaired(rows: DataFrame, texts: bool) -> DataFrame:
    """Streams every conversation through its edits: its repaired rows if ``texts``, else its report with a digest."""
    kind = rows.schema["conv"].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done, size = [], 0
        for conv, group in groupby(every, key=lambda row: row[0]):
            report = next(group)
            digest, place = hashlib.sha256(), 0
            for role, text in _edited(report[3], ((row[1], row[2]) for row in group)):
                if texts:
                    done.append((conv, place, role, text))
                    size += len(text)
                else:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                place += 1
                if len(done) >= 10_000 or size > 1 << 24:
                    yield batch_of(done)
                    done, size = [], 0
            if not texts:
                done.append((conv, *report[4:], report[3], digest.hexdigest()))
        if done:
            yield batch_of(done)

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)

    names = ["conv", "place", "role", "text"] if texts else ["conv", *_REPORT, "audit", "repaired_sha256"]
    empty = [F.lit(None).cast("bigint").alias(c) for c in _REPORT]
    both = (_reports(rows).select("conv", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit", *_REPORT,
                                  F.lit(False).alias("known"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
            .union(rows.select("conv", "role", "text", F.lit(None).cast("string"), *empty, "known", "turn")))
    ordered = (both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "known", "turn", "role", F.left("text", F.lit(64)), F.md5("text"))
               .drop("known", "turn"))
    columns = "place bigint, role string, text string" if texts else ", ".join(f"{c} bigint" for c in _REPORT) + ", audit string, repaired_sha256 string"
    return ordered.mapInArrow(stream, f"conv {kind}, {columns}")


def repaired(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: id, ``place`` from 0, ``role`` and ``text``.

    Roles must be at most one ``system``, then ``user`` and ``assistant`` in turn,
    ending with ``assistant``. Rows are taken by turn, nulls first, and equal turns
    by role and text. Blank rows and repeats of an earlier role and text go. Other
    rows can be deleted (cost 4), given the other role (3) or kept, and an empty
    ``user`` or ``assistant`` row can be added (3); a text kept without a final
    ``.``, ``!`` or ``?`` costs 3 more. The cheapest edits win, of equally cheap ones
    the first in alphabetical order.

    A null role or text counts as one space. Rows without an id belong to no
    conversation and are left out. Roles are told apart by their first letter. Only the final
    pass reads a conversation in one task, row by row.
    """
    done = _repaired(_ordered(rows, conv_col, turn_col, role_col, text_col), texts=True)
    return done.withColumnRenamed("conv", conv_col)


def reports(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What ``repaired`` finds and does, one row per conversation.

    ``gaps`` counts missing turns, ``blank``, ``duplicate`` and ``truncated`` rows by
    their first fault, ``illegal`` neighbouring rows whose roles don't follow each
    other. ``cost`` and ``audit`` are the edits' cost and initials (Keep, Rerole,
    Delete, Insert), ``repaired_sha256`` digests the repaired ``role:text`` lines.
    """
    done = _repaired(_ordered(rows, conv_col, turn_col, role_col, text_col), texts=False)
    return done.withColumnRenamed("conv", conv_col)

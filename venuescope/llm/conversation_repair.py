"""Repair of conversations whose turns got lost, emptied, cut off or repeated.

A trained model expects an optional system turn and then turns of user and
assistant in alternation, ``(s?(ua)+)?`` by the roles' initials.  For every
conversation the cheapest edits that lead there are found by dynamic
programming over its rows, with the last accepted role as the state:

====== ==== =========================================================
edit   cost meaning
====== ==== =========================================================
``K``  0    keep the row
``R``  2    give the row the role user or assistant
``D``  3    delete the row; blank and repeated rows must go
``I``  2    insert an empty row of user or assistant, anywhere
====== ==== =========================================================

A row that ends without a closing sign and isn't deleted adds 1.  Among equally
cheap repairs the one whose edits are least in ASCII order is taken.

The edits of a partial repair are a chain of linked nodes, so repairs that begin
alike share their beginning.  A node holds the hash of all edits up to it and a
link that skips ahead as in binary lifting.  Two repairs are compared at their
first difference, which the links find in logarithmic time; the shared
beginning is then verified, so a hash collision costs time and never the result.

Texts stay in Spark: the programme reads a few flags a row, in the rows' order,
and emits one row for each edit.  A conversation therefore may be much larger
than a task's memory, and only its edits are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.sources.sinks import write_table

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role's initial, for each state.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The one role other than system that each state accepts.
WANTED = ["user", "user", "assistant", "user"]
COMPLETE = (START, ASSISTANT)

_BASE, _PRIME = 1_000_003, (1 << 61) - 1
EMITTED = 1 << 16

SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
EDITS = "conv_id long, step long, place long, edit string, role string"


class Edits:
    """The last edit of a partial repair, linked with those before it."""

    __slots__ = ("before", "skip", "length", "edit", "code")

    def __init__(self, before: Edits | None, edit: str):
        self.before, self.edit = before, edit
        if before is None:
            self.skip, self.length, self.code = self, 0, 0
            return
        near, far = before.skip, before.skip.skip
        self.skip = far if before.length - near.length == near.length - far.length else before
        self.length = before.length + 1
        self.code = (before.code * _BASE + ord(edit)) % _PRIME

    def first(self, length: int) -> Edits:
        """The chain's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.skip if node.skip.length >= length else node.before
        return node

    def text(self) -> str:
        node, edits = self, []
        while node.before:
            edits.append(node.edit)
            node = node.before
        return "".join(reversed(edits))


def _alike(a: Edits, b: Edits) -> bool:
    """Whether two chains of one length hold the same edits; ends where they
    are the same nodes."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.before, b.before
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.code == y.code:
        return a.length < b.length if _alike(x, y) else a.text() < b.text()
    while x.before.code != y.before.code:  # the first difference lies further back
        x, y = (x.skip, y.skip) if x.skip.code != y.skip.code else (x.before, y.before)
    return x.edit < y.edit if _alike(x.before, y.before) else a.text() < b.text()


Best = list[tuple[int, Edits] | None]


def _offer(best: Best, state: int, cost: int, before: Edits, edit: str) -> bool:
    held = best[state]
    if held and held[0] < cost:
        return False
    node = Edits(before, edit)
    if held and held[0] == cost and not comes_first(node, held[1]):
        return False
    best[state] = (cost, node)
    return True


def _with_inserts(best: Best) -> Best:
    changed = True
    while changed:
        changed = False
        for state, held in enumerate(best):
            if held:
                changed |= _offer(best, NEXT[state][WANTED[state][0]], held[0] + INSERT, held[1], "I")
    return best


def begin() -> Best:
    return _with_inserts([(0, Edits(None, "")), None, None, None])


def after_row(best: Best, initial: str, must_go: bool, cut_off: bool) -> Best:
    """The best repairs by state once one more row is dealt with."""
    after: Best = [None] * 4
    for state, held in enumerate(best):
        if not held:
            continue
        cost, edits = held
        _offer(after, state, cost + DELETE, edits, "D")
        if not must_go:
            cost += CUT_OFF * cut_off
            if initial in NEXT[state]:
                _offer(after, NEXT[state][initial], cost + KEEP, edits, "K")
            _offer(after, NEXT[state][WANTED[state][0]], cost + REROLE, edits, "R")
    return _with_inserts(after)


def cheapest(best: Best) -> tuple[int, str]:
    """Cost and edits of the best complete repair."""
    ends = [best[state] for state in COMPLETE if best[state]]
    cost = min(end[0] for end in ends)
    found = None
    for end_cost, edits in ends:
        if end_cost == cost and (found is None or comes_first(edits, found)):
            found = edits
    return cost, found.text()


class _Conversation:
    """What is known of a conversation after some of its rows."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.best, self.initials = conv_id, begin(), []
        self.seen = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:  # rows come by turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if fault:
            self.seen[fault] += 1
        if self.initials and self.initials[-1] + initial not in ("su", "ua", "au"):
            self.seen["illegal"] += 1
        self.initials.append(initial)
        self.best = after_row(self.best, initial, fault in ("blank", "duplicate"), fault == "truncated")

    def rows(self) -> Iterator[dict]:
        """One row for each edit, and one for the whole conversation."""
        cost, audit = cheapest(self.best)
        state, place = START, 0
        for step, edit in enumerate(audit):
            role = WANTED[state] if edit in "IR" else None
            if edit != "D":
                state = NEXT[state][role[0] if role else self.initials[place]]
            yield {"conv_id": self.conv_id, "step": step, "place": None if edit == "I" else place, "edit": edit, "role": role}
            place += edit != "I"
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        yield {"conv_id": self.conv_id, "gaps": gaps, **self.seen, "cost": cost, "audit": audit}


_OUT = pa.schema([
    ("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
    *[(name, pa.int64()) for name in SUMMARY], ("audit", pa.string()),
])


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and summaries of conversations whose rows come one after the other."""
    def found() -> Iterator[dict]:
        now = None
        for batch in batches:
            for conv_id, *row in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")], strict=True):
                if now is None or now.conv_id != conv_id:
                    if now:
                        yield from now.rows()
                    now = _Conversation(conv_id)
                now.add(*row)
        if now:
            yield from now.rows()

    out = []
    for row in found():
        out.append(row)
        if len(out) == EMITTED:
            yield pa.RecordBatch.from_pylist(out, _OUT)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, _OUT)


def _fault(text: Column) -> Column:
    """The first fault of a row among the rows of its conversation."""
    words = F.rtrim(text, F.lit(SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    return (
        F.when(words == "", "blank").when(earlier, "duplicate")
        .when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and what was found and done in each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left aside.  Rows are taken by turn, nulls first, then by role and text.  A
    null role or text counts as one space.  All rows without a ``conv_id`` are
    one conversation.  Only user, assistant and system turns can be kept, by the
    first letter of their role.

    The first result has a row for each turn that is left: ``conv_id``, ``step``
    (its order), ``edit``, ``role`` and ``text``.  The second has a row for each
    conversation: the missing turn numbers (``gaps``), the rows by their first
    fault (``blank``, ``duplicate``, ``truncated``), the neighbours that break the
    alternation (``illegal``), ``cost`` and ``audit``, the initials of all edits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *filled).withColumn("place", F.row_number().over(order).cast("long") - 1)
    rows = write_table(rows, "conversation_rows")
    flags = rows.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), _fault(F.col("text")).alias("fault"))
    in_order = flags.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    summary = ", ".join(f"{name} long" for name in SUMMARY)
    done = write_table(in_order.mapInArrow(_audit, f"{EDITS}, {summary}, audit string"), "conversation_edits")

    edits = done.where("step is not null and edit <> 'D'").alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.place") == F.col("r.place"))
    repaired = edits.join(rows.alias("r"), same, "left").select(
        "e.conv_id", "step", "edit", F.coalesce("e.role", "r.role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return repaired, done.where("step is null").select("conv_id", *SUMMARY, "audit")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id`` and
    ``repaired_sha256``.  The lines pass one after the other."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, started = None, None, False
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if not started or conv_id != now:
                    if started:
                        ids.append(now)
                        digests.append(state.hexdigest())
                    now, state, started = conv_id, hashlib.sha256(line.encode()), True
                else:
                    state.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
        if started:
            yield pa.record_batch([pa.array([now], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``repair_conversations`` finds for each ``conv_id`` of
    ``conversations``, with the digest of its repaired text.  A conversation
    without rows or without remaining turns has an empty text."""
    repaired, found = repair_conversations(turns)
    ids = conversations.select("conv_id").distinct().alias("c")
    report = ids
    for part, name in ((found, "f"), (text_digests(repaired), "d")):
        report = report.join(part.alias(name), F.col("c.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    empty = hashlib.sha256().hexdigest()
    return report.select(
        "c.conv_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in SUMMARY],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )

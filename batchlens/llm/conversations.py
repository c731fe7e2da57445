"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or has a system turn or none and then pairs of a user's and an assistant's
turn, none of them blank or said before. Turns are read in order, and for each state that a conversation
can be in the cheapest edits so far survive. The survivors' edits form a tree of back pointers. Once all
survivors share an edit it can't change any more and is given out, so what is held in memory is what is
still open, not the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from batchlens.llm.manifest import record_digest

# What stands at the end of a conversation so far.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn leads to, by the initial of its role.
LEADS_TO = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Costs of the edits keep, rerole, delete and insert; a truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SOUND_PAIRS = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"
# Rows of results that are given back at once.
BATCH = 1000


class Edit:
    """An edit after others. ``jump`` points further back, by a distance that depends on the depth alone,
    so that two edits find where they part in a logarithmic number of steps."""

    __slots__ = ("back", "children", "cost", "depth", "jump", "letter", "turn")

    def __init__(self, back: Edit | None, letter: str, cost: int, turn: tuple | None):
        self.back, self.letter, self.cost, self.turn, self.children = back, letter, cost, turn, []
        if back is None:
            self.depth, self.jump = 0, self
            return
        self.depth = back.depth + 1
        far = back.jump
        self.jump = far.jump if back.depth - far.depth == far.depth - far.jump.depth else back


def better(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` cost less than those up to ``b``, or as much and come first as text."""
    if a.cost != b.cost:
        return a.cost < b.cost
    while a.depth != b.depth:
        if a.depth > b.depth:
            a = a.jump if a.jump.depth >= b.depth else a.back
        else:
            b = b.jump if b.jump.depth >= a.depth else b.back
    while a.back is not b.back:
        a, b = (a.back, b.back) if a.jump is b.jump else (a.jump, b.jump)
    return a.letter < b.letter


class Repair:
    """The cheapest edits of one conversation. ``add`` and ``finish`` give those out that are settled, as
    ``letter, turn`` with the repaired turn, which is what was there for a deletion."""

    def __init__(self):
        self.root = Edit(None, "", 0, None)
        self.best = self._with_inserts({EMPTY: self.root})
        self._keep(self.best)

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, tuple]]:
        found: dict[int, Edit] = {}
        more = TRUNCATED if fault == "truncated" else 0
        for state, last in self.best.items():
            options = [(state, "D", DELETE, role)]
            if fault not in ("blank", "duplicate"):
                kept = LEADS_TO.get((state, role[:1]))
                if kept is not None:
                    options.append((kept, "K", KEEP + more, role))
                other = ASSISTANT if state == USER else USER
                if kept != other:
                    options.append((other, "R", REROLE + more, ROLES[other]))
            for state_after, letter, cost, new_role in options:
                edit = Edit(last, letter, last.cost + cost, (new_role, text))
                if state_after not in found or better(edit, found[state_after]):
                    found[state_after] = edit
        best = self._with_inserts(found)
        # Whatever can follow an empty start can also follow a whole pair, at most one deletion dearer.
        if ASSISTANT in best:
            for state, less in ((EMPTY, DELETE), (SYSTEM, 0)):
                if state in best and best[ASSISTANT].cost + less < best[state].cost:
                    del best[state]
        self._keep(best)
        return self._settled()

    def finish(self) -> Iterator[tuple[str, tuple]]:
        ends = [self.best[state] for state in (EMPTY, ASSISTANT) if state in self.best]
        last = ends[0] if len(ends) == 1 or better(*ends) else ends[1]
        self.cost = last.cost
        self._keep({EMPTY: last})
        return self._settled()

    @staticmethod
    def _with_inserts(best: dict[int, Edit]) -> dict[int, Edit]:
        best = dict(best)
        for state in (EMPTY, SYSTEM, ASSISTANT, USER):
            if state in best:
                other = ASSISTANT if state == USER else USER
                edit = Edit(best[state], "I", best[state].cost + INSERT, (ROLES[other], ""))
                if other not in best or better(edit, best[other]):
                    best[other] = edit
        return best

    def _keep(self, best: dict[int, Edit]) -> None:
        """Hang the survivors into the tree and cut off the branches that lead to none of them."""
        before, self.best = list(self.best.values()), best
        alive = {id(edit) for edit in best.values()}
        for edit in best.values():
            while edit is not self.root and edit not in edit.back.children:
                edit.back.children.append(edit)
                edit = edit.back
        for edit in before:
            while edit is not self.root and not edit.children and id(edit) not in alive and edit in edit.back.children:
                edit.back.children.remove(edit)
                edit = edit.back

    def _settled(self) -> Iterator[tuple[str, tuple]]:
        """Give out the edits that all survivors share."""
        alive = {id(edit) for edit in self.best.values()}
        while len(self.root.children) == 1 and id(self.root) not in alive:
            past = self.root
            self.root, = past.children
            # Later edits may still jump back here, so let go of everything else.
            past.children = []
            turn, self.root.turn, self.root.back = self.root.turn, None, None
            yield self.root.letter, turn


def checked_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their first fault, each conversation in order in one partition.

    Faults are found by sorting, so the turns of a conversation are never held together.
    """
    clean = turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    said = Window.partitionBy("conv", record_digest(F.col("role"), F.col("text"))).orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", SPACE, " " * len(SPACE))), -1, 1)
    return (clean.repartition("conv").withColumn("copy", F.row_number().over(said))
            .withColumn("fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated"))
            .sortWithinPartitions("conv", "turn", "role", "text", "copy")
            .select("conv", "turn", "role", "text", "fault"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For every turn of sorted conversations ``conv, turn, edits``: the turn as ``turn, role, text, fault``
    and the edits that it settles. At the end of a conversation the turn is None, and its cost follows."""
    conv, repair = None, None
    for batch in batches:
        for own, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is not None and own != conv:
                yield conv, None, list(repair.finish()), repair.cost
                repair = None
            conv, repair = own, repair or Repair()
            yield conv, turn, repair.add(*turn[1:]), None
    if repair is not None:
        yield conv, None, list(repair.finish()), repair.cost


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The edits that repair every conversation, in order: its id, ``step`` from 0, ``edit``, ``role``, ``text``.

    ``edit`` is K for a turn kept, R for one given the role that belongs there, I for an empty turn put in,
    and D for a turn deleted, listed with what it was; the others are the repaired conversation. Edits are
    the cheapest, and of equally cheap ones those whose letters come first. Turns stand by number, null
    first, and those of one number by role and text. Null texts and roles are read as one blank; turns
    without an id form one conversation. Other columns are left out. An empty table gives no rows.
    """
    kind = turns.schema[conv_id].dataType
    schema = pa.schema([("conv", to_arrow_type(kind)), ("step", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, step = [], 0
        for conv, turn, edits, _ in _edits(batches):
            for letter, (new_role, words) in edits:
                rows.append({"conv": conv, "step": step, "edit": letter, "role": new_role, "text": words})
                step += 1
            if turn is None:
                step = 0
            if len(rows) >= BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (checked_turns(turns, conv_id, turn, role, text)
            .mapInArrow(repair, f"conv {kind.simpleString()}, step long, edit string, role string, text string")
            .withColumnRenamed("conv", conv_id))


def repair_report(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """What is wrong with every conversation, and what its repair costs: its id, ``gaps`` (turn numbers
    missing between the first and last), ``blank``, ``duplicate`` and ``truncated`` turns by their first
    fault, ``illegal`` (neighbours whose roles don't fit), ``cost``, ``audit`` (the letters of its edits, see
    ``repair_conversations``) and ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema[conv_id].dataType
    schema = pa.schema([("conv", to_arrow_type(kind)), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        def fresh() -> tuple:
            return dict.fromkeys(counts, 0), [], sha256(), "", None, None

        found, letters, digest, join, last_role, last_turn = fresh()
        for conv, turn, edits, cost in _edits(batches):
            if turn is not None:
                number, role, _, fault = turn
                if fault:
                    found[fault] += 1
                if last_role is not None and last_role[:1] + role[:1] not in SOUND_PAIRS:
                    found["illegal"] += 1
                if number is not None and last_turn is not None:
                    found["gaps"] += max(number - last_turn - 1, 0)
                last_role, last_turn = role, number
            for letter, (new_role, words) in edits:
                letters.append(letter)
                if letter != "D":
                    digest.update(f"{join}{new_role}:{words}".encode())
                    join = "\n"
            if turn is None:
                rows.append({"conv": conv, **found, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()})
                found, letters, digest, join, last_role, last_turn = fresh()
                if len(rows) >= BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (checked_turns(turns, conv_id, turn, role, text)
            .mapInArrow(report, f"conv {kind.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, "
                                "repaired_sha256 string")
            .withColumnRenamed("conv", conv_id))

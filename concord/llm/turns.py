"""Repair the structure of conversations at the least cost.

A conversation ought to be an optional system turn and then user and
assistant turns in alternation, the last by the assistant.  Faulty turns are
found first; a dynamic programme then chooses what to keep, to give to the
other role, to delete and to insert.  Its state is whose turn came last.

The edits that lead to a state are a string of letters.  Strings that begin
alike share nodes, so each turn adds a few nodes however long the conversation
is.  Of equally cheap strings the first in the alphabet wins: hashes of their
beginnings and links to distant ancestors find where two strings part.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.ordered import arrange, read_in_order
from concord.session import ensure_checkpoint_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a truncated turn that is not deleted
SPACE = r" \t-\r"

# Who spoke last: nobody, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {NOBODY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {last: USER if "u" in after else ASSISTANT for last, after in FOLLOWS.items()}
LEGAL_PAIRS = ["su", "ua", "au"]

PRIME, BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1


class EditStrings:
    """Strings of edits; each node adds a letter to the node before it.

    Node 0 is the empty string.  A node at depth d links to its ancestors 1, 2,
    4, ... nodes back, up to the largest power of two that divides d: two links
    a node on average, and enough to search a path by halves.
    """

    def __init__(self) -> None:
        self.letter, self.turn, self.last = array("b", [0]), array("q", [-1]), array("b", [NOBODY])
        self.depth, self.hash = array("q", [0]), array("q", [0])
        self.first, self.links = array("q", [0]), array("q")

    def add(self, before: int, letter: str, turn: int, last: int) -> int:
        """The node of ``before`` and one more edit, made on ``turn``."""
        node, depth = len(self.letter), self.depth[before] + 1
        self.letter.append(ord(letter))
        self.turn.append(turn)
        self.last.append(last)
        self.depth.append(depth)
        self.hash.append((self.hash[before] * BASE + ord(letter)) % PRIME)
        self.first.append(len(self.links))
        self.links.append(before)
        for power in range(1, (depth & -depth).bit_length()):
            half = self.links[-1]
            self.links.append(self.links[self.first[half] + power - 1])
        return node

    def lift(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``."""
        while self.depth[node] > depth:
            at = self.depth[node]
            power = min((at & -at).bit_length(), (at - depth).bit_length()) - 1
            node = self.links[self.first[node] + power]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.lift(a, depth), self.lift(b, depth)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        power = (depth & -depth).bit_length() - 1
        while power >= 0:  # climb while the ancestors still differ
            up, across = self.links[self.first[x] + power], self.links[self.first[y] + power]
            if self.hash[up] == self.hash[across]:
                power -= 1
                continue
            x, y = up, across
            power = (self.depth[x] & -self.depth[x]).bit_length() - 1
        if not self.same(self.links[self.first[x]], self.links[self.first[y]]):
            x, y = self.parting(x, y)
        return self.letter[x] < self.letter[y]

    def same(self, x: int, y: int) -> bool:
        """Whether two nodes of equal depth stand for equal strings.  Equal
        hashes only suggest it; the letters decide."""
        return x == y or self.hash[x] == self.hash[y] and self.parting(x, y) is None

    def parting(self, x: int, y: int) -> tuple[int, int] | None:
        """The first nodes of two paths of equal depth whose letters differ."""
        found = None
        while x != y:
            if self.letter[x] != self.letter[y]:
                found = x, y
            x, y = self.links[self.first[x]], self.links[self.first[y]]
        return found

    def edits(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Letter, turn and speaker of every edit, in order."""
        path = array("q")
        while node:
            path.append(node)
            node = self.links[self.first[node]]
        for node in reversed(path):
            yield chr(self.letter[node]), self.turn[node], self.last[node]


def cheapest_edits(turns: Iterator[tuple[str, str | None]]) -> Iterator[tuple[str, int, int]]:
    """The edits that repair a conversation, given each turn's role initial
    and fault: letter, number of the turn (-1 for an inserted one) and the
    speaker after it."""
    strings = EditStrings()

    def offer(best: dict, last: int, cost: int, before: int, letter: str, turn: int) -> None:
        held = best.get(last)
        if held and held[0] < cost:
            return
        node = strings.add(before, letter, turn, last)
        if not held or cost < held[0] or strings.less(node, held[1]):
            best[last] = cost, node

    def insert(best: dict) -> dict:
        for last in sorted(best, key=lambda state: best[state][0]):
            for _ in range(2):  # a third insertion only repeats the first
                cost, node = best[last]
                offer(best, NEXT[last], cost + COSTS[INSERT], node, INSERT, -1)
                last = NEXT[last]
        return best

    best = insert({NOBODY: (0, 0)})
    for turn, (initial, fault) in enumerate(turns):
        after: dict[int, tuple[int, int]] = {}
        for last, (cost, node) in best.items():
            offer(after, last, cost + COSTS[DELETE], node, DELETE, turn)
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (TRUNCATED_COST if fault else 0)
            if initial in FOLLOWS[last]:
                offer(after, FOLLOWS[last][initial], kept, node, KEEP, turn)
            offer(after, NEXT[last], kept + COSTS[REROLE], node, REROLE, turn)
        best = insert(after)
    ends = [best[last] for last in (NOBODY, ASSISTANT) if last in best]
    cost, node = min(ends)
    for other_cost, other in ends:
        if other_cost == cost and other != node and strings.less(other, node):
            node = other
    return strings.edits(node)


def first_fault(text: Column) -> Column:
    """blank, truncated (the last visible character ends no sentence) or NULL."""
    return (F.when(~text.rlike(f"[^{SPACE}]"), "blank")
             .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row an edit.

    Returns the id, ``step`` (from 0), ``edit`` (K keep, R give to the other
    role, D delete, I insert), ``cost``, the repaired ``role`` and ``text``
    (NULL once deleted), and of the turn it was made on, ``turn``, ``fault``
    (blank, duplicate, truncated or NULL) and ``illegal``: its role may not
    follow the one before it.  Blank turns and those whose role and text came
    before are deleted.  Roles count by their initials s, u and a.

    NULL turns come first; rows of equal turn have a fixed order, copies side by
    side.  A NULL role or text counts as empty, and rows without an id are one conversation.  One
    task reads the faults of a conversation in order; its texts stay spread.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    role = F.coalesce(role_col, F.lit(""))
    same = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    texts = rows.select(id_col, F.col(turn_col).cast("long").alias("turn"), role.alias("role"), same.alias("same"), text.alias("text"))
    ordered = Window.partitionBy(id_col).orderBy("turn", "role", "same")
    before = F.lag(F.substring("role", 1, 1)).over(ordered)
    judged = (texts.withColumn("fault", first_fault(F.col("text"))).drop("text").repartition(id_col)
                   .withColumn("copy", F.row_number().over(Window.partitionBy(id_col, "same").orderBy("turn")))
                   .withColumn("illegal", before.isNotNull() & ~F.concat(before, F.substring("role", 1, 1)).isin(LEGAL_PAIRS))
                   .withColumn("fault", F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate")
                                         .otherwise(F.col("fault")))
                   .sortWithinPartitions(id_col, "turn", "role", "same", "copy")
                   .select(id_col, "turn", "role", "fault", "illegal", "same"))

    def repair(key: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []

        def faults() -> Iterator[tuple[str, str | None]]:
            for turn in turns:
                held.append(turn[1:])
                yield turn[2][:1], turn[3]

        for step, (edit, at, last) in enumerate(cheapest_edits(faults())):
            turn, role, fault, illegal, same = held[at] if at >= 0 else (None, None, None, False, None)
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            given = role if edit == KEEP else None if edit == DELETE else SPEAKER[last]
            yield step, edit, cost, given, turn, fault, illegal, same

    edits = read_in_order(judged, repair, [
        ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("turn", pa.int64()),
        ("fault", pa.string()), ("illegal", pa.bool_()), ("same", pa.binary())]).checkpoint()
    kept = F.col("edit").isin(KEEP, REROLE)
    # Of rows with the same role and text only one is kept, so each text is needed once.
    once = in_small_batches(texts).groupBy(F.col(id_col).alias("_id"), F.col("same").alias("_same")).agg(F.first("text").alias("text"))
    result = [id_col, "step", "edit", "cost", "role", "text", "turn", "fault", "illegal"]
    found = edits.filter(kept).join(once, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("same") == F.col("_same")))
    others = edits.filter(~kept).withColumn("text", F.when(F.col("edit") == INSERT, ""))
    return found.select(*result).unionByName(others.select(*result))


def audit_repairs(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sum up the edits of each conversation.

    Returns the id, ``gaps`` (turn numbers missing between the first and the
    last), the number of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, ``cost``, ``audit`` (the letters of the edits) and
    ``repaired_sha256`` (of the repaired turns as role:text, one a line).
    """
    def add_up(key: object, steps: Iterator[tuple]) -> Iterator[tuple]:
        turns: list[int] = []  # lowest, highest, last seen
        distinct, illegal, total = 0, 0, 0
        faults, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, []
        digest, empty = hashlib.sha256(), True
        for _, _, edit, cost, role, text, turn, fault, wrong in steps:
            letters.append(edit)
            total += cost
            illegal += wrong
            if fault:
                faults[fault] += 1
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0] if turns else turn, turn]
                distinct += 1
            if edit != DELETE:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
        gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
        yield gaps, *faults.values(), illegal, total, "".join(letters), digest.hexdigest()

    steps = edits.select(id_col, "step", "edit", "cost", "role", "text", "turn", "fault", "illegal")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return read_in_order(arrange(steps, id_col, "step"), add_up,
                         [*((name, pa.int64()) for name in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])

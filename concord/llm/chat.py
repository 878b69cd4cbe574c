"""Chat formatting that is proved by reading it back.

A template marks where each turn begins and ends.  A turn is first written as
it is; a strict parser then reads it back.  If that does not give the same
turn, because the text holds markers of its own or something that looks like
an escaped one, the text is escaped and read back again.  Whoever reads
the formatted text with the same template gets every turn unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.ordered import arrange, read_in_order

PART_CHARS = 1 << 22
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


class NotFormatted(ValueError):
    """The text is not a sequence of whole turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Begin and end markers per role; other roles are named between
    ``role_marks`` and end with ``role_end``.

    No marker may begin inside another, so that text and markers can only be
    told apart in one way.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    role_marks: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    role_end: str = "[/TURN]"

    def __post_init__(self) -> None:
        markers = [*(m for pair in self.marks.values() for m in pair), *self.role_marks, self.role_end]
        tails = [m[i:] for m in markers for i in range(1, len(m))]
        if len(set(markers)) < len(markers) or any(len(m) < 2 or "\\" in m for m in markers) or any(
                tail.startswith(m) or m.startswith(tail) for tail in tails for m in markers):
            raise ValueError("markers must differ, hold no backslash and not begin inside one another")
        heads = "|".join(f"{re.escape(m[0])}(?={{}}{re.escape(m[1:])})" for m in markers)
        object.__setattr__(self, "marker", re.compile("|".join(map(re.escape, markers))))
        object.__setattr__(self, "plain", re.compile(heads.replace("{}", r"\\*")))
        object.__setattr__(self, "escaped", re.compile(heads.replace("(?={}", r"\\(?=\\*")))
        object.__setattr__(self, "begins", {begin: (role, end) for role, (begin, end) in self.marks.items()})

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of every marker, and one
        more where there are some already."""
        return self.plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0], text)

    def surround(self, role: str, text: str) -> tuple[str, str, str]:
        """What is written before, as and after the text of a turn."""
        if role in self.marks:
            return self.marks[role][0], text, self.marks[role][1]
        return f"{self.role_marks[0]}{role}{self.role_marks[1]}", text, self.role_end

    def write(self, role: str, text: str) -> tuple[str, str, str]:
        """The turn as it must be written to be read back unchanged."""
        for parts in (self.surround(role, text), self.surround(role, self.escape(text)),
                      self.surround(self.escape(role), self.escape(text))):
            try:
                if [turn[:2] for turn in self.parse("".join(parts))] == [(role, text)]:
                    return parts
            except NotFormatted:
                continue
        raise NotFormatted(f"role {role!r} cannot be written")

    def parse(self, formatted: str) -> Iterator[tuple[str, str, int, int]]:
        """Role and text of every turn, and where its text lies."""
        at = 0
        while at < len(formatted):
            begin = self.marker.match(formatted, at)
            if begin is None:
                raise NotFormatted(f"no turn begins at {at}")
            if begin[0] == self.role_marks[0]:
                named = self.marker.search(formatted, begin.end())
                if named is None or named[0] != self.role_marks[1]:
                    raise NotFormatted(f"the role at {at} does not end")
                role, end = self.unescape(formatted[begin.end():named.start()]), self.role_end
                begin = named
            elif begin[0] in self.begins:
                role, end = self.begins[begin[0]]
            else:
                raise NotFormatted(f"no turn begins at {at}")
            stop = self.marker.search(formatted, begin.end())
            if stop is None or stop[0] != end:
                raise NotFormatted(f"the turn at {at} does not end")
            yield role, self.unescape(formatted[begin.end():stop.start()]), begin.end(), stop.start()
            at = stop.end()


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate(), learn: str = "assistant",
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Format each conversation, its rows in the order of their turns.

    Returns the id, ``part``, ``formatted`` and ``loss``: the spans, in code
    points, of the texts by ``learn``, which a model is trained to write.  A
    conversation is one part unless it exceeds ``part_chars``; further parts
    begin with a new turn, so no task holds a conversation of any length whole.

    A NULL role or text counts as empty.  Rows of equal turn go by role and
    text, NULL turns come first, and rows without an id are one conversation.
    Repeated rows stay; other columns are ignored.
    """
    def write(key: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        part, size, pieces, spans, source = 0, 0, [], [], []

        def finished() -> tuple:
            formatted = "".join(pieces)
            if [turn[:2] for turn in template.parse(formatted)] != source:
                raise NotFormatted(f"conversation {key} is not read back unchanged")
            return part, formatted, spans

        for _, _, role, text in turns:
            if size >= part_chars:
                yield finished()
                part, size, pieces, spans, source = part + 1, 0, [], [], []
            before, body, after = template.write(role, text)
            if role == learn:
                spans.append({"start": size + len(before), "stop": size + len(before) + len(body)})
            pieces += [before, body, after]
            source.append((role, text))
            size += len(before) + len(body) + len(after)
        yield finished()

    texts = in_small_batches(rows).select(id_col, F.col(turn_col).alias("_turn"),
                                          F.coalesce(role_col, F.lit("")).alias("_role"),
                                          F.coalesce(text_col, F.lit("")).alias("_text"))
    return read_in_order(arrange(texts, id_col, "_turn", "_role", "_text"), write,
                         [("part", pa.int64()), ("formatted", pa.string()), ("loss", SPANS)])


def digest_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate(),
                         id_col: str = "conv_id", arranged: bool = False) -> DataFrame:
    """Read formatted conversations back and sum each up, to compare what was
    stored with its source.

    Returns the id, ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed of every turn), ``loss_chars`` and ``loss_sha256`` (of the
    unescaped text under the loss spans) and ``formatted_chars``.  Nothing is
    shuffled if the parts are ``arranged``: still in the order in which
    ``format_conversations`` returned them.
    """
    def read(key: object, parts: Iterator[tuple]) -> Iterator[tuple]:
        turns, size, learned = 0, 0, 0
        every, loss = hashlib.sha256(), hashlib.sha256()
        for _, _, text, spans in parts:
            for role, said, _, _ in template.parse(text):
                turns += 1
                every.update(f"{role}\n{said}\n".encode())
            for span in spans:
                said = template.unescape(text[span["start"]:span["stop"]])
                learned += len(said)
                loss.update(said.encode())
            size += len(text)
        yield turns, every.hexdigest(), learned, loss.hexdigest(), size

    parts = formatted.select(id_col, "part", "formatted", "loss")
    return read_in_order(parts if arranged else arrange(parts, id_col, "part"), read,
                         [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                          ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

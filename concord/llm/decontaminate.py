"""Find benchmark passages in documents, small edits included.

An item may differ from a passage by k edits, k growing with its length.  Cut
into k + 1 pieces, at least one piece of the item must then appear unchanged
(the pigeonhole principle).  One automaton finds all pieces of all items in a
single pass over a text, and Myers' bit-parallel algorithm computes the edit
distance around the hits.  Case, punctuation and white space don't count.
An item too short for an edit must appear unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.sources.tables import read_table

WORD = re.compile(r"\w+")
CHARS_PER_EDIT = 20
# Thai to Khmer, kana and Han: scripts that put no space between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCK_CHARS = 2_000_000
HELD_CHARS = 16_000_000  # texts that go through all blocks of items together


def plain(text: str | None) -> str:
    """The lower-cased words, one space apart."""
    return " ".join(WORD.findall(text or "")).lower()


def is_border(text: str, at: int) -> bool:
    """Whether a word may end or begin before the character at ``at``."""
    return at in (0, len(text)) or " " in text[at - 1:at + 1] or bool(UNSPACED.search(text[at - 1:at + 1]))


class Passage:
    """An item ready to be searched: its pieces and its Myers bit masks."""

    def __init__(self, key, text: str):
        self.key, self.size, self.text = key, len(text), text
        self.budget = len(text) // CHARS_PER_EDIT
        cuts = [i * len(text) // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.masks, self.reversed = self.masks_of(text), self.masks_of(text[::-1])

    @staticmethod
    def masks_of(text: str) -> dict[str, int]:
        masks: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            masks[char] |= 1 << i
        return dict(masks)

    def scan(self, text: str, masks: dict[str, int], anchored: bool) -> tuple[int, int]:
        """The lowest edit distance of the item to a part of ``text``, and that
        part's (first) end.  An ``anchored`` part starts where ``text`` does."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, distance = full, 0, self.size
        best = distance, 0
        for end, char in enumerate(text, 1):
            equal = masks.get(char, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            rises = down | (full & ~(diagonal | up))
            falls = up & diagonal
            if rises & top:
                distance += 1
            elif falls & top:
                distance -= 1
            rises = (rises << 1 | anchored) & full
            falls = (falls << 1) & full
            up = falls | (full & ~(equal | down | rises))
            down = rises & (equal | down)
            if distance < best[0]:
                best = distance, end
        return best

    def locate(self, text: str, starts: list[int]) -> tuple[int, int, int] | None:
        """The closest passage within the budget near one of the expected
        ``starts``, as (distance, start, end); the first of equal ones."""
        spans: list[list[int]] = []
        for start in sorted(starts):
            low, high = max(0, start - self.budget), start + self.size + self.budget
            if spans and low <= spans[-1][1]:
                spans[-1][1] = high
            else:
                spans.append([low, high])
        best = None
        for low, high in spans:
            distance, end = self.scan(text[low:high], self.masks, False)
            if distance <= self.budget and (best is None or distance < best[0]):
                back = text[max(0, low + end - self.size - self.budget):low + end][::-1]
                best = distance, low + end - self.scan(back, self.reversed, True)[1], low + end
        return best


class PassageFinder:
    """All items of a block behind one automaton of their pieces."""

    def __init__(self, items: list[tuple]):
        self.passages = [Passage(key, text) for key, text in items]
        places = defaultdict(list)
        for i, passage in enumerate(self.passages):
            for piece, offset in passage.pieces:
                places[piece].append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple]:
        """(item, distance, start, end) of each item found in ``text``; start
        and end are character positions in the original text."""
        words = plain(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for last, (size, places) in self.automaton.iter(words):
            for i, offset in places:
                starts[i].add(last - size + 1 - offset)
        found = []
        for i, expected in sorted(starts.items()):
            if not self.passages[i].budget:
                size = self.passages[i].size
                expected = [at for at in expected if is_border(words, at) and is_border(words, at + size)]
            if match := self.passages[i].locate(words, list(expected)):
                distance, start, end = match
                spans = [m.span() for m in WORD.finditer(text)]
                first = words.count(" ", 0, start + 1)
                last = words.count(" ", 0, max(start + 1, end - 1))
                found.append((self.passages[i].key, distance, spans[first][0], spans[last][1]))
        return found


def in_groups(batches: Iterator[pd.Series], chars: int) -> Iterator[list[pd.Series]]:
    """Successive batches of texts, together as soon as they hold ``chars``."""
    held, size = [], 0
    for texts in batches:
        held.append(texts)
        size += int(texts.str.len().sum())
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def passage_search(blocks: list[Broadcast], kind: str):
    """The function that finds the items of all broadcast blocks in texts.

    A worker has the automaton of one block at a time.  It takes a group of
    texts through all blocks and the next group through them in reverse, so
    the last automaton serves twice and a single one is built once.
    """
    @F.pandas_udf(kind)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        order, built, finder = list(range(len(blocks))), None, None
        for group in in_groups(batches, HELD_CHARS if len(blocks) > 1 else 0):
            found = [[[] for _ in texts] for texts in group]
            for block in order:
                if block != built:
                    finder = None
                    finder, built = PassageFinder(blocks[block].value), block
                for texts, rows in zip(group, found):
                    for row, text in zip(rows, texts):
                        row += [dict(zip(("item", "distance", "start", "end"), match)) for match in finder.find(text)]
            order.reverse()
            yield from (pd.Series(rows, dtype=object) for rows in found)

    return search


def add_passages(documents: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                 item_text: str = "text", out: str = "passages", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``out``: an array of the items found in each whole text, with edit
    distance and position.

    Items are searched in blocks of about ``block_chars`` characters, one
    after another, so a large benchmark costs more time; of its memory only
    the plain items grow, not their much larger index.  Items under 20
    characters are found where they stand unchanged as whole words.  An item
    without an id is found under NULL, unless its text also has an id; a text
    that is NULL or has no words is never found.  A NULL or empty document
    holds no passage.  ``out`` replaces a column of that name; all rows and
    other columns stay.
    """
    words = F.length(F.regexp_replace(item_text, r"(?U)\W+", " "))
    usable = items.select(F.col(item_id).alias("key"), F.col(item_text).alias("text")).dropna(subset=["text"])
    named = usable.filter("key IS NOT NULL")
    usable = named.unionByName(usable.filter("key IS NULL").join(named.select("text"), "text", "left_anti"))
    chars = items.agg(F.sum(words)).first()[0] or 0
    blocks = max(1, -(-int(chars) // block_chars))
    kind = items.schema[item_id].dataType.simpleString()
    found = f"array<struct<item:{kind},distance:int,start:int,end:int>>"
    spark = documents.sparkSession
    shared = []
    for block in range(blocks):
        part = usable.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = [(row.key, plain(row.text)) for row in part]
        texts.sort(key=lambda item: (item[0] is None, item[1] if item[0] is None else item))
        if texts := [(key, text) for key, text in texts if text]:
            shared.append(spark.sparkContext.broadcast(texts))
    return in_small_batches(documents).withColumn(
        out, passage_search(shared, found)(F.col(text_col)) if shared else F.array().cast(found))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document: one row per document and
    item, with the edit distance and the place in the text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = add_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return (found.select("doc_id", F.explode("passages").alias("found"))
                 .select("doc_id", F.col("found.item").alias("item_id"), "found.distance", "found.start", "found.end"))

"""Exact token counts without encoding every word anew.

A SentencePiece vocabulary whose pieces hold spaces only at their start
cannot merge across the border between a word and the next space, so a text's
token count is the sum over its pre-tokens (a run of spaces with the word
behind it).  A compact table of the corpus's frequent pre-tokens and their
lengths is broadcast; other pre-tokens are encoded once per Python worker and
kept in a bounded cache.  No pre-token is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from concord.llm.batches import in_small_batches
from concord.sources.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
PRE_TOKEN = re.compile(rf"\n|[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+")
CONTEXT_LIMIT = 4096
SKETCHES_MERGED = 100


def default_model() -> str:
    """The vocabulary file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check_splittable(processor: sentencepiece.SentencePieceProcessor) -> None:
    """Refuse a vocabulary with a piece that reaches over a pre-token's end."""
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if "\n" in piece or re.search(f"[^{SPACE}]{SPACE}", piece):
            raise ValueError(f"piece {piece!r} spans pre-tokens; texts can't be counted in parts")


class PreTokenLengths(dict):
    """Pre-token -> number of tokens, encoding what is asked for first.

    ``frequent`` stays; other entries are dropped together once there are
    ``max_misses`` of them, and long ones are never kept, which bounds a
    worker's memory.
    """

    KEPT_CHARS = 64

    def __init__(self, model_file: str, frequent: dict[str, int] | None = None,
                 max_misses: int = 500_000):
        super().__init__(frequent or {})
        self.frequent = frequent or {}
        self.limit = len(self.frequent) + max_misses
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.border = len(self.processor.encode("\n"))

    def __missing__(self, pre_token: str) -> int:
        # The leading line break keeps the encoder's own leading space apart;
        # both cost the same tokens before any pre-token.
        length = len(self.processor.encode("\n" + pre_token)) - self.border
        if len(pre_token) <= self.KEPT_CHARS:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = length
        return length

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; NULL and empty texts have none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, PRE_TOKEN.findall(" " + text)))


def part_above(part: str) -> Column:
    """The group in which the sketch of ``part`` is merged with others."""
    return F.floor(F.col(part) / SKETCHES_MERGED).alias("part")


def frequent_pre_tokens(documents: DataFrame, text_col: str, table_size: int) -> list[str]:
    """The corpus's most frequent space-led words, from one mergeable sketch.

    Every task keeps a sketch of bounded size over its whole share of the
    texts; only the sketches meet, at most ``SKETCHES_MERGED`` in one task up
    to the cube of that number of tasks.
    """
    words = (documents.select(F.spark_partition_id().alias("part"), F.split(text_col, "[ \n]+").alias("words"))
                      .select(part_above("part"), F.explode("words").alias("word")).filter("word <> ''"))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {4 * table_size})").alias("sketch"))
    merged = F.expr(f"approx_top_k_combine(sketch, {4 * table_size})").alias("sketch")
    # One group, not none: without any word there is no sketch to merge.
    top = sketches.groupBy(part_above("part")).agg(merged).groupBy(F.lit("all")).agg(merged)
    found = top.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {table_size})")["item"]).alias("word")).collect()
    return [" " + row.word for row in found]


def count_tokens(documents: DataFrame, model_file: str, text_col: str = "text",
                 out: str = "n_tokens", table_size: int = 5_000) -> DataFrame:
    """Add ``out``: the tokens of each whole text as the vocabulary's own
    library counts them, without added special tokens.

    NULL and empty texts have 0 tokens.  A column already named ``out`` is
    replaced; all other columns and every row stay as they are.
    """
    spark = documents.sparkSession
    lengths = PreTokenLengths(model_file)
    check_splittable(lengths.processor)
    frequent = spark.sparkContext.broadcast(
        {word: lengths[word] for word in frequent_pre_tokens(documents, text_col, table_size)})

    @F.pandas_udf(LongType())
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = PreTokenLengths(model_file, frequent.value)
        for texts in batches:
            yield pd.Series([table.count(text) for text in texts], dtype="int64")

    return in_small_batches(documents).withColumn(out, tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, tables_dir: str,
                          model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context
    of 4,096 tokens."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, model_file or default_model())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"))

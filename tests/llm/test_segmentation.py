"""Token counts and sampled pieces against the vocabulary's own library."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from concord.llm import pieces, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["a", " ", "  two  spaces ", "\n", "tab\tand\r\nbreak", "x▁y", "\0q", "é中😀 ", "</s> <0x41>", "w" * 3000,
       "ＡＢ ﬁ", "The same words, the same words."]
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
LENGTHS = token_counts.PreTokenLengths(MODEL, max_misses=50)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"])))
def test_parts_count_like_the_whole_text(text):
    assert LENGTHS.count(text) == len(LIBRARY.encode(text))


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), min_size=1), st.integers(0, 2 ** 63))
def test_sampled_pieces_decode_to_the_text(text, key):
    vocabulary = pieces.vocabulary_of(MODEL)
    ids = pieces.sample_pieces(vocabulary, [text], np.array([key], dtype=np.uint64))[0]
    assert vocabulary.decode(ids) == text


def test_samples_follow_the_piece_weights():
    vocabulary = pieces.vocabulary_of(MODEL)
    draws = 20_000
    rows = pieces.sample_pieces(vocabulary, ["the"] * draws, np.arange(draws, dtype=np.uint64) * np.uint64(977))
    weight = {vocabulary.bytes_of[i].decode(): w for i, w in zip(vocabulary.ids, vocabulary.weights)}

    def paths(rest):
        if not rest:
            yield (), 1.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in weight:
                for tail, share in paths(rest[size:]):
                    yield (rest[:size], *tail), share * weight[rest[:size]]

    expected = dict(paths(" the"))
    total = sum(expected.values())
    seen = {}
    for row in rows:
        path = tuple(vocabulary.bytes_of[i].decode() for i in row)
        seen[path] = seen.get(path, 0) + 1 / draws
    assert set(seen) <= set(expected)
    assert max(abs(seen.get(path, 0) - w / total) for path, w in expected.items()) < 0.02


def test_counts_in_spark(spark):
    rows = [(i, text, 1) for i, text in enumerate([*ODD, None, "", ODD[0]])]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "id int, text string, n_tokens int"), MODEL).collect()
    assert {r.id: r.n_tokens for r in found} == {i: len(LIBRARY.encode(text or "")) for i, text, _ in rows}


@pytest.mark.parametrize("partitions", [1, 3])
def test_round_trip_does_not_depend_on_partitions(spark, partitions):
    rows = [(i if i % 5 else None, text, "x") for i, text in enumerate([*ODD, None, "", ODD[0]])]
    table = spark.createDataFrame(rows, "doc_id int, text string, pieces string").repartition(partitions)
    coded = pieces.encode_pieces(table, MODEL, "doc_id")
    back = pieces.decode_pieces(coded, MODEL, out="back").collect()
    assert len(back) == len(rows) and all(r.back == r.text for r in back)
    vocabulary = pieces.vocabulary_of(MODEL)
    again = {(r.doc_id, r.text): r.pieces for r in back if r.doc_id is not None and r.text}
    verified = pieces.encode_and_verify(table, MODEL).collect()
    assert all(r.lossless for r in verified)
    assert {(r.doc_id, vocabulary.decode(np.array(r.pieces))): r.pieces
            for r in verified if r.doc_id is not None and r.pieces} == again


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert token_counts.count_tokens(empty, MODEL).count() == 0
    assert pieces.encode_and_verify(empty, MODEL).count() == 0

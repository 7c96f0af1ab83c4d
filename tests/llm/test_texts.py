from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import arrays
from feedmill.llm.texts import Texts, map_texts

EDGE_CASE_CHARS = st.sampled_from(" \t\n\r\x0b\x1caAzZ@[é\u0301日😀\u00a0")
TEXTS = st.lists(st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8")))


def span_strings_per_row(texts: Texts, spans) -> list[list[str]]:
    return arrays.pack_lists(texts.strings(spans), spans.offsets).to_pylist()


@settings(max_examples=200)
@given(TEXTS)
def test_word_letter_and_character_spans_match_python(strings):
    texts = Texts.of(pa.array(["sliced off", *strings])[1:])
    lowercased = [
        re.sub("[A-Z]", lambda match: match[0].lower(), text) for text in strings
    ]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased]
    assert span_strings_per_row(texts.ascii_lower(), texts.words()) == words
    assert span_strings_per_row(texts, texts.characters()) == list(map(list, strings))
    letter_runs = [
        "".join(c if c.isalpha() else " " for c in text).split() for text in strings
    ]
    assert span_strings_per_row(texts, texts.runs(texts.is_letter())) == letter_runs


@settings(max_examples=200)
@given(st.lists(st.text("ab\x00", max_size=40)))
def test_hashes_match_iff_spans_are_equal(strings):
    strings = [
        *strings,
        *strings,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    data, offsets = arrays.unpack_bytes(pa.array(strings))
    hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_slice_by_size_covers_all_rows_without_splitting_any():
    sizes = np.array([0, 3, 3, 50, 0, 4, 4, 4])
    assert [
        sizes[row_slice].tolist() for row_slice in arrays.slice_by_size(sizes, 6)
    ] == [
        [0, 3, 3],
        [50],
        [0, 4],
        [4, 4],
    ]


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(
        map_texts(lambda texts: {"seen": texts}, "seen string")
    ).first()[0].seen == ("a\ufffdb")

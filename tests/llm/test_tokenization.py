"""Test unigram encoding against the SentencePiece library and check lossless round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterlake.llm.inputs import piece_model_path
from meterlake.llm.tokenization import decode_documents, encode_documents, load_model
from meterlake.llm.unigram import DoubleArrayTrie, UnigramModel
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, make_documents_df


@pytest.fixture(scope="module")
def model():
    return load_model(piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


def serialize_unigram_model(processor, scores):
    """Serialize the processor's vocabulary with the given scores as a unigram model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece_id):
        type_checks = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (code for code, is_type in type_checks.items() if is_type(piece_id)), 1
        )
        text_field = encode_field(1, processor.id_to_piece(piece_id).encode())
        return encode_field(
            1,
            text_field + struct.pack("<BfBB", 0x15, scores[piece_id], 0x18, piece_type),
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    pieces = b"".join(map(encode_piece, range(len(scores))))
    return (
        pieces
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@given(st.sets(st.binary(min_size=1, max_size=4), min_size=1), st.data())
def test_trie_finds_every_key_at_every_position(keys, data):
    values = {
        key: index for index, key in enumerate(sorted(keys)) if b"\xff" not in key
    }
    text = (
        b"".join(data.draw(st.lists(st.sampled_from(sorted(keys)), max_size=8)))
        + b"\xff"
    )
    matches = DoubleArrayTrie(values).prefixes(
        np.frombuffer(text, np.uint8), np.arange(len(text))
    )
    assert {hit for arrays in matches for hit in zip(*arrays)} == {
        (start, start + len(key), value)
        for key, value in values.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }


def test_segmentation_matches_sentencepiece_unigram_mode(model, library, sample_dir):
    proto = serialize_unigram_model(library, model.scores)
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    lines = [line[:200] for text in texts for line in text.split("\n")]
    lines += [
        *filter(None, EDGE_CASE_TEXTS),
        "  two  spaces ",
        "x = f();\r\n" + " " * 40 + "𝔘ꙮ",
    ]
    actual = UnigramModel(proto).encode([line.encode() for line in lines]).to_pylist()
    expected = SentencePieceProcessor(model_proto=proto).encode(lines)
    # SentencePiece sums scores in single precision, so it may break near ties differently.
    for actual_ids, expected_ids in zip(actual, expected):
        assert model.scores[actual_ids].sum() == pytest.approx(
            model.scores[expected_ids].sum(), abs=2e-3
        )
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.98
    )
    assert library.decode(actual) == lines


@given(st.lists(st.text() | st.text(" ▁ab<s>\n"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode([text.encode() for text in texts])) == texts


def test_decode_handles_null_empty_control_and_invalid_ids(model, library):
    lead_byte_id, word_id = library.piece_to_id(["<0xC3>", "▁the"])
    ids = pa.array(
        [None, [], [1, word_id, 2], [word_id, -5, None, 10**6], [lead_byte_id]]
    )
    assert model.decode(ids) == [None, "", "the", "the" + " ⁇ " * 3, "�"]


def test_documents_round_trip(spark, model):
    long_word = "".join(random.Random(4).choices("aeinrst", k=20_000))
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_word]), (None, "again"), (None, "again")]
    encoded = encode_documents(make_documents_df(spark, rows), model, verify=True)
    for row in encoded.collect():
        assert row.round_trip and row.n_tokens == len(row.token_ids or [])
    decoded = decode_documents(encoded.drop("text"), model)
    assert sort_rows(decoded.select("doc_id", "text").collect()) == sort_rows(rows)

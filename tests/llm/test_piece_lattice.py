"""Test the relational lattice tokenizer against the SentencePiece library and with round trips."""

import random
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from matchrank.llm.piece_lattice import decode_pieces, encode_pieces
from matchrank.llm.piece_merges import merge_conditions
from matchrank.llm.piece_model import SPACE_MARK, PieceModel
from matchrank.llm.queries import PIECE_MODEL, tokenizer_file
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

# Piece type enum values in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path, with_bytes):
    """Write a unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    text = generate_text(50, 3000)
    words = [SPACE_MARK + word for word in text.split()]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(2, 7)
        for i in range(len(word) - n + 1)
    )
    normal_pieces = sorted({*text, SPACE_MARK} - {*" \nö"}) + [
        piece for piece, _ in ngram_counts.most_common(900)
    ]
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(f"<0x{value:02X}>", 0, BYTE) for value in range(256 * with_bytes)],
    ]
    pieces += [
        (piece, -rng.randrange(256, 3000) / 256, NORMAL) for piece in normal_pieces
    ]
    messages = [
        field(1, name.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for name, score, kind in pieces
    ]
    piece_fields = [field(1, message) for message in messages]
    path.write_bytes(
        b"".join(piece_fields)
        + field(2, bytes([24, 1, 152, 2, with_bytes]))
        + field(3, field(1, b"identity"))
    )
    return path


@pytest.mark.parametrize(("with_bytes", "dictionary_bytes"), [(True, 3000), (False, 0)])
def test_unigram_ids_match_sentencepiece(
    spark, as_if_large, tmp_path, with_bytes, dictionary_bytes
):
    path = write_unigram_model(tmp_path / "made_up.model", with_bytes)
    reference = SentencePieceProcessor(model_file=str(path))
    rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(40)] + (
        EDGE_CASE_ROWS[:-1] if with_bytes else []
    )
    encoded_df = encode_pieces(
        table(spark, rows), PieceModel.load(path), dictionary_bytes
    )
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, reference.encode(text or "")) for doc_id, text in rows],
    )


def test_bpe_ids_match_sentencepiece(spark, test_data):
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=model.proto)
    pieces = model.pieces["piece"].to_pylist()
    texts = pq.read_table(test_data / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    # Synthetic inputs with competing merges: concatenated pieces, single-character runs and random small-alphabet text.
    texts += [
        "".join(rng.choices(pieces, k=40)).replace(SPACE_MARK, "") for _ in range(200)
    ]
    texts += [
        f"a{character * length}b" for character in " =-.a*" for length in range(1, 70)
    ]
    texts += ["".join(rng.choices("aelns ", k=200)) for _ in range(100)] + [
        "😀 \x00\tü漢字",
        "",
        None,
    ]
    encoded_df = encode_pieces(table(spark, list(enumerate(texts))), model, 50_000)
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [(n, reference.encode(text or "")) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("is_bpe", [True, False])
def test_long_runs_without_split_points_match_sentencepiece(spark, tmp_path, is_bpe):
    model = PieceModel.load(
        tokenizer_file(PIECE_MODEL)
        if is_bpe
        else write_unigram_model(tmp_path / "made_up.model", True)
    )
    reference = SentencePieceProcessor(model_proto=model.proto)
    rng = random.Random(0)
    # Synthetic runs: a repeated character, a DNA sequence and unspaced syllables, with lengths near window boundaries.
    texts = [
        "a" * 3000,
        "-" * 3001,
        f"x{' ' * 1500}y",
        "".join(rng.choices("ACGT", k=50_000)),
        "é" * 1201,
    ]
    texts += [
        ("kalomi" * 600)[:length]
        for length in (*range(509, 515), *range(894, 898), *range(957, 962), 3000)
    ]
    texts += [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ön"], k=1500)) for _ in range(5)
    ]
    encoded_df = encode_pieces(table(spark, list(enumerate(texts))), model, 0)
    assert_rows(
        encoded_df.select("doc_id", "ids"), list(enumerate(reference.encode(texts)))
    )


def test_merge_conditions_exclude_unreachable_pieces():
    assert {merge.piece for merge in merge_conditions({"ab": -1, "xyz": -2})} == {
        *"abxyz",
        "ab",
    }


def test_merge_conditions_reject_piece_ranked_before_its_halves():
    with pytest.raises(ValueError, match="before its halves"):
        merge_conditions({"abc": -1, "ab": -2})


def test_samples_and_edge_cases_round_trip(spark, sample_rows):
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    decoded = collect_rows(
        decode_pieces(
            encode_pieces(table(spark, sample_rows), model, 100_000, verify=True), model
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in decoded) == Counter(
        (i, t or "") for i, t in sample_rows
    )
    reference = SentencePieceProcessor(model_proto=model.proto)
    assert all(
        reference.decode(row["ids"]) == row["text"] and row["round_trip"]
        for row in decoded
    )
    assert sum(len(row["ids"]) for row in decoded) <= 1.02 * sum(
        len(reference.encode(row["text"])) for row in decoded
    )


def test_decoding_matches_sentencepiece(spark):
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    reference = SentencePieceProcessor(model_proto=model.proto)
    ids = [
        reference.encode(" two  spaces 😀\n"),
        [1, *reference.encode("framed"), 2],
        [300, 0, 3 + 0xE2, 300],
        [],
    ]
    encoded_df = spark.createDataFrame(
        [(row, "stale") for row in [*ids, None]], "ids ARRAY<INT>, text STRING"
    )
    assert_rows(
        decode_pieces(encoded_df, model).select("text"),
        [(reference.decode(row),) for row in [*ids, []]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    encoded_df = encode_pieces(
        table(spark, rows), PieceModel.load(tokenizer_file(PIECE_MODEL))
    )
    assert_rows(encoded_df.select("doc_id", "ids"), [(1, [])] * len(rows))

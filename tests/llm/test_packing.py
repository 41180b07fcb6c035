import math
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    assign_to_sequences,
)
from meterline.llm.queries import packing_layout
from meterline.llm.recipe import TOKENIZER, tokenizer_file
from tests.llm.support import make_df_with_extra_columns, prose
from tests.support.compare import collect_rows
from tests.support.expected_values import group_by
from tests.support.tables import load_rows

TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ e\u0301 \u0301İ\u00a0x\u2003y\x1cz\x00 🚀<|endoftext|>12",
    "x" * 5_000,
]


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_packed_without_gaps(pieces: list[dict], capacity: int) -> int:
    sequences = group_by(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    for sequence_pieces in sequences.values():
        end_offsets = np.cumsum([piece["length"] for piece in sequence_pieces]).tolist()
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 10)), st.integers(1, 4))
def test_best_fit_packer_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    packer, free_sizes = BestFitPacker(10, max_open_bins), []
    for length in lengths:
        best_fit_size = min((size for size in free_sizes if size >= length), default=10)
        if best_fit_size < 10:
            free_sizes.remove(best_fit_size)
        if best_fit_size > length:
            free_sizes = [
                *sorted(free_sizes)[len(free_sizes) == max_open_bins :],
                best_fit_size - length,
            ]
        assert packer.place(length)[1] == 10 - best_fit_size
        assert packer.open_bins == len(free_sizes) <= max_open_bins


@pytest.mark.parametrize("vocabulary", [TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = dict(enumerate([*TEXTS, prose(random.Random(0), 3_000)])) | {None: "no id"}
    packed_df = pack_documents(
        make_df_with_extra_columns(spark, list(texts.items())),
        tokenizer_path,
        capacity=64,
        open_bins=3,
    )
    pieces = collect_rows(packed_df.orderBy("piece"))
    sequences = {
        row.sequence_id: decode_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assert_packed_without_gaps(pieces, 64) == len(sequences)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_by_doc = group_by(pieces, "doc_id")
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        actual = [
            (p["start"], sequences[p["sequence_id"]][p["offset"] :][: p["length"]])
            for p in pieces_by_doc[doc_id,]
        ]
        assert actual == [
            (start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]


def test_sharded_packing_of_duplicate_rows_is_independent_of_partitioning(spark):
    pieces_df = make_df_with_extra_columns(
        spark,
        [(n % 200, 0, n % 50 + 1) for n in range(600)],
        "doc_id bigint, piece int, length bigint",
    )
    layouts = [
        assign_to_sequences(
            pieces_df.repartition(n), 600, 64, 16, documents_per_shard=200
        )
        for n in (1, 5)
    ]
    assert sorted(layouts[0].collect()) == sorted(layouts[1].collect())
    rows = collect_rows(layouts[0])
    assert (
        len(rows) == 600
        and assert_packed_without_gaps(rows, 64)
        < 1.1 * sum(row["length"] for row in rows) / 64
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        assign_to_sequences(
            split_into_pieces(make_df_with_extra_columns(spark, []), tokenizer_file()),
            0,
        ).collect()
        == []
    )


def test_sample_data_packs_into_near_optimal_sequence_count(spark, data_dir):
    pieces = collect_rows(packing_layout(spark, data_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {}
    for doc in load_rows(data_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            expected[doc["doc_id"], start] = zlib.crc32(token_ids[start : start + 2048])
    assert {
        (piece["doc_id"], piece["start"]): piece["ids_crc32"] for piece in pieces
    } == expected
    assert assert_packed_without_gaps(pieces, 2048) <= 1.005 * math.ceil(
        sum(piece["length"] for piece in pieces) / 2048
    )

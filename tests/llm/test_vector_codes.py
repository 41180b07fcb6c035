"""Tests that ball tree product quantisation exactly matches a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.anchors import BallTree
from meterline.llm.queries import embedding_codes
from meterline.llm.vector_codes import (
    Codebooks,
    QuantizationConfig,
    compress_vectors,
    encode_vectors,
    with_group_error,
)
from tests.llm.support import make_df_with_extra_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import load_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def pairwise_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)


def brute_force_quantize(
    rows: list[tuple], config: QuantizationConfig
) -> tuple[list[tuple], np.ndarray]:
    """Return the expected (id, label, code, error) rows and codebooks, computed by brute force."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    dim = (
        math.ceil(max(len(row[1]) for row in valid_rows) / config.parts) * config.parts
    )
    scaled = np.array(
        [
            [math.floor(x * config.scale) for x in row[1]] + [0] * (dim - len(row[1]))
            for row in valid_rows
        ]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(scaled, config.parts):
        entries = points[: config.entries].copy()
        for _ in range(config.rounds):
            nearest = pairwise_squared_distances(points, entries).argmin(axis=1)
            for index in set(nearest):
                entries[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        distances = pairwise_squared_distances(points, entries)
        codebooks.append(entries)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
    encoded = zip(valid_rows, zip(*codes), errors.tolist())
    return [
        (row[0], row[2], bytes(code), error) for row, code, error in encoded
    ], np.array(codebooks)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.integers(1, 4),
    st.sampled_from([1, 3, 500, 2**29]),
)
def test_ball_tree_matches_brute_force_with_ties_duplicates_and_large_values(
    seed, num_points, dim, max_abs
):
    rng = np.random.default_rng(seed)
    points, entries = (
        rng.integers(-max_abs, max_abs + 1, (size, dim))
        for size in (num_points, rng.integers(1, 20))
    )
    tree = BallTree.from_bytes(
        BallTree.of(points, leaf_size=int(rng.integers(1, 9))).to_bytes()
    )
    distances = pairwise_squared_distances(points, entries)
    nearest, errors = tree.nearest(entries)
    assert (nearest == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    counts, sums = tree.totals(entries)
    assert counts.tolist() == [
        (nearest == index).sum() for index in range(len(entries))
    ]
    assert sums.tolist() == [
        points[nearest == index].sum(axis=0).tolist() for index in range(len(entries))
    ]


def test_cluster_totals_use_cached_sums_without_reading_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-10_000, 10_000, (30, 16))
    points = entries[rng.integers(0, 30, 5_000)] + rng.integers(-50, 50, (5_000, 16))
    tree = BallTree.of(points, leaf_size=16)
    assert len(list(tree.settle(entries))) < 100
    zeroed_tree = tree._replace(points=np.zeros_like(tree.points))
    assert all(
        (actual == expected).all()
        for actual, expected in zip(zeroed_tree.totals(entries), tree.totals(entries))
    )


@pytest.mark.parametrize("block_components", [50, 1 << 19])
def test_codes_match_brute_force_on_edge_cases_for_any_block_size(
    spark, tiny_tasks, block_components
):
    rng = np.random.default_rng(1)
    rows = [
        (i, rng.normal(size=6).round(1).tolist(), i % 3 or None) for i in range(120)
    ]
    rows += [(-i, [0.5] * 6, 1) for i in range(3)] + [
        (500 + i, [0.5] * 6, 7) for i in range(60)
    ]
    rows += [
        rows[1],
        (None, [1.0] * 6, 2),
        (200, [], 1),
        (201, [-0.0001], 1),
        (202, [9.0] * 7, None),
    ]
    invalid_vectors = [
        None,
        [None] * 6,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf],
        [-math.inf, 1.0],
    ]
    rows += [(-10 - i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    config = QuantizationConfig(
        parts=3,
        entries=9,
        rounds=3,
        scale=4,
        block_components=block_components,
        leaf_size=2,
    )

    codes_df, codebooks = compress_vectors(
        make_df_with_extra_columns(spark, rows, SCHEMA), config, carry=["label"]
    )
    expected, entries = brute_force_quantize(rows, config)
    error_by_label = {
        label: sum(row[3] for row in expected if row[1] == label)
        for _, label, _, _ in expected
    }
    actual = (
        with_group_error(codes_df, "label")
        .select("vec_id", "label", "code", "error", "label_error")
        .collect()
    )
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((*row, error_by_label[row[1]])) for row in expected
    )
    assert (codebooks.entries == entries).all()


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(2).integers(-64, 64, (80, 4000)) / 8
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    codes_df, codebooks = compress_vectors(
        make_df_with_extra_columns(spark, rows, SCHEMA),
        QuantizationConfig(entries=5, rounds=1, scale=8),
    )
    for vec_id, error, decoded in codes_df.select(
        "vec_id", "error", codebooks.decode(spark, "code")
    ).collect():
        assert ((vectors[vec_id] - decoded) ** 2).sum() * 64 == error
    assert spark.sql("SELECT binary(NULL) AS code").select(
        codebooks.decode(spark, "code")
    ).first() == (None,)


def test_saved_codebooks_encode_new_vectors_to_nearest_entries(spark, tmp_path):
    vectors = np.random.default_rng(3).integers(-9, 9, (90, 6)).astype(float)
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    config = QuantizationConfig(parts=3, entries=7, rounds=1, scale=1)
    codes_df, fitted = compress_vectors(
        make_df_with_extra_columns(spark, rows[:40], SCHEMA), config, ["label"]
    )
    fitted.save(spark, str(tmp_path / "codebooks"))
    codebooks = Codebooks.load(spark, str(tmp_path / "codebooks"))
    assert (codebooks.entries.tolist(), codebooks.scale) == (fitted.entries.tolist(), 1)

    valid_rows = [*rows, rows[0], (None, [2.0], None), (100, [], 1)]
    new_codes_df = encode_vectors(
        make_df_with_extra_columns(
            spark, [*valid_rows, (101, None, 1), (102, [math.nan], 1)], SCHEMA
        ),
        codebooks,
        ["label"],
    )
    padded = np.array([vector + [0] * (6 - len(vector)) for _, vector, _ in valid_rows])
    distances = np.stack(
        list(map(pairwise_squared_distances, np.hsplit(padded, 3), codebooks.entries)),
        axis=1,
    )
    expected = [
        (
            vec_id,
            label,
            bytes(row_distances.argmin(axis=1).tolist()),
            int(row_distances.min(axis=1).sum()),
        )
        for (vec_id, _, label), row_distances in zip(valid_rows, distances)
    ]
    assert (
        Counter(map(tuple, new_codes_df.collect()))
        == Counter(expected)
        >= Counter(map(tuple, codes_df.collect()))
    )
    with pytest.raises(ValueError, match="this length"):
        encode_vectors(
            make_df_with_extra_columns(spark, [(1, [0.0] * 7, 1)], SCHEMA), codebooks
        )


def test_empty_codebooks_can_be_saved_but_cannot_encode_vectors(spark, tmp_path):
    Codebooks(np.zeros((4, 0, 1), np.int64), 8).save(spark, str(tmp_path / "codebooks"))
    codebooks = Codebooks.load(spark, str(tmp_path / "codebooks"))
    assert (
        codebooks.entries.shape == (4, 0, 1)
        and encode_vectors(
            make_df_with_extra_columns(spark, [], SCHEMA), codebooks
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="this length"):
        encode_vectors(
            make_df_with_extra_columns(spark, [(1, [0.0], 1)], SCHEMA), codebooks
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    codes_df, codebooks = compress_vectors(
        make_df_with_extra_columns(spark, rows, SCHEMA), QuantizationConfig(rounds=1)
    )
    assert codes_df.count() == 0 and codebooks.sha256() == hashlib.sha256().hexdigest()


def test_rejects_components_whose_error_could_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(
            make_df_with_extra_columns(spark, [(1, [1e30, 0.0], 1)], SCHEMA)
        )


def test_sample_embedding_codes_match_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in load_rows(data_dir, "embeddings")
    ]
    encoded, entries = brute_force_quantize(rows, QuantizationConfig())
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in entries for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        {
            "vec_id": vec_id,
            "code": code.hex(),
            "error": error,
            "label_error": sum(row[3] for row in encoded if row[1] == label),
            "codebooks_sha256": digest,
        }
        for vec_id, label, code, error in encoded
    ]
    assert_same_rows(embedding_codes(spark, data_dir), expected)

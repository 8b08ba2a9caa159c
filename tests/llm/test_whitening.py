"""Whitened vectors against numpy, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from leadlab.llm import whitening
from leadlab.llm.whitening import whitened

SCHEMA = "vec_id bigint, embedding array<double>, place string, values int, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "mine", 1, None) for i, v in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("blocks_at_once", [32, 1])
def test_coordinates_match_numpy(spark, monkeypatch, blocks_at_once):
    monkeypatch.setattr(whitening, "BLOCK_SIZE", 60)
    monkeypatch.setattr(whitening, "BLOCKS_AT_ONCE", blocks_at_once)
    draw = np.random.default_rng(1)
    sound = [(i, x.tolist()) for i, x in enumerate(draw.normal(size=(200, 5)) @ draw.normal(size=(5, 5)) + 3)]
    sound += [(7, sound[7][1]), (None, sound[8][1])]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("-inf")] * 5), (905, [1.0]), (906, [1e300] * 5)]
    found, axes = whitened(table(spark, sound + odd), 4)
    steps = np.floor(64 * np.array([v for _, v in sound])).astype(np.int64)
    apart = len(steps) * steps - steps.sum(axis=0)
    centred = apart / len(steps)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(steps))
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    rows = found.collect()
    assert found.columns == ["vec_id", "deviation", "values"] and len(rows) == len(sound) == axes.n
    by_deviation = {(i, int(d)): w for (i, _), d, w in zip(sound, (apart**2).sum(axis=1), want)}
    got = np.array([r["values"] for r in rows])
    want = np.array([by_deviation[r.vec_id, r.deviation] for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(axes.shares, (variances / variances.sum())[::-1][:4]) and axes.identity_error < 1e-9


def test_flat_axes_are_left_out(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)]
    found, axes = whitened(table(spark, line))
    assert axes.shares.tolist() == pytest.approx([1.0]) and {len(r["values"]) for r in found.collect()} == {1}
    for same in ([(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found, axes = whitened(table(spark, same))
        assert [(r.deviation, r["values"]) for r in found.collect()] == [(0, [])] * len(same)


def test_without_sound_vectors_there_are_no_axes(spark):
    for none in ([], [(1, None), (2, [])]):
        found, axes = whitened(table(spark, none))
        assert found.count() == 0 and axes is None

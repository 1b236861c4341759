"""Redrawn winners, inputs that models rely on, and salary ranges."""

from __future__ import annotations

import numpy as np
import pytest

from gradpath.operators.resampling import redraw_weights, win_shares
from gradpath.plans import trust


def test_weights_are_drawn_with_replacement():
    weights = redraw_weights(np.arange(2000), 500, 42)
    assert (weights[:, 0] == 1).all() and weights[:, 1:].mean() == pytest.approx(1, abs=0.01)
    assert (weights[:, 1:] == 0).mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert abs(np.corrcoef(weights[:, 1], weights[:, 2])[0, 1]) < 0.1


def test_win_shares_equal_plain_redraws(spark):
    r = np.random.default_rng(3)
    label = r.integers(0, 2, 300)
    wrong = {"a": 0.20, "b": 0.22, "late": 0.20}
    guesses = {run: np.where(r.random(300) < share, 1 - label, label) for run, share in wrong.items()}
    guesses["late"] = guesses["a"]  # a tie in every redraw, lost by the later run
    rows = [(run, k, int(label[k]), int(guess[k])) for run, guess in guesses.items() for k in range(300)]
    rows += rows[:50] + [("unknown", 1, 1, 1)]
    runs = [("a", 1, 5), ("b", 1, 6), ("late", 1, 7), ("late", 1, 7), ("empty", 1, 1)]
    found = {row.run_id: row for row in win_shares(
        spark.createDataFrame(rows, "run_id string, student_id long, label int, prediction int").repartition(5),
        spark.createDataFrame(runs, "run_id string, training_job_id long, start_time int")).collect()}

    def f1(guess, drawn):
        return 2 * (label[drawn] & guess[drawn]).sum() / (label[drawn].sum() + guess[drawn].sum())

    draws = [r.integers(0, 300, 300) for _ in range(3000)]
    plain = {run: np.array([f1(guess, drawn) for drawn in draws]) for run, guess in guesses.items()}
    assert set(found) == set(guesses) and found["late"].win_share == 0
    assert sum(row.win_share for row in found.values()) == pytest.approx(1)
    assert found["a"].win_share == pytest.approx((plain["a"] >= plain["b"]).mean(), abs=0.07)
    for run, row in found.items():
        assert row.f1 == pytest.approx(f1(guesses[run], np.arange(300)))
        assert np.quantile(plain[run], 0.005) <= row.f1_low <= np.quantile(plain[run], 0.045)
        assert np.quantile(plain[run], 0.955) <= row.f1_high <= np.quantile(plain[run], 0.995)


@pytest.mark.parametrize("errors, width", [([], None), ([0.5], 0.5), ([k / 10 for k in range(1, 11)], 0.9),
                                           ([0.2] * 9 + [3.0], 0.2), ([0.2] * 8 + [0.2004, 3.0], 0.2004)])
def test_covering_error(spark, errors, width):
    rows = spark.createDataFrame([(error,) for error in errors] + [(None,)], "error double")
    assert trust.covering_error(rows) == width

"""The forest on evenings made up for the tests: samples, large nodes, storage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brume import schemas as S
from brume.ml import forest
from brume.ml import train as TR

COLUMNS = "local_date date, station_id string, side string, label int, " + ", ".join(f"{c} double" for c in S.MODEL_FEATURES)


@pytest.fixture(scope="module")
def evenings(spark):
    x = np.random.default_rng(4).normal(size=(400, len(S.MODEL_FEATURES)))
    rows = [(None, f"S{i}", "train" if i % 4 else "test", int(v[0] + v[1] > 0), *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, COLUMNS)


def _scores(model, rows):
    return {r.station_id: (r.side, r.label, r.probability) for r in TR.class_one_probability(model, rows).collect()}


@pytest.mark.parametrize("task_rows", [40, 20_000], ids=["all tasks split large nodes", "one task a tree"])
def test_forest_learns_alike_wherever_rows_lie(evenings, scratch, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    model = TR.fit_models(evenings, [TR.RANDOM_FOREST]).models[TR.RANDOM_FOREST]
    found = _scores(model, evenings)
    right = {side: np.mean([(p > 0.5) == label for s, label, p in found.values() if s == side]) for side in ("train", "test")}
    assert len(found) == 400 and right["train"] > 0.98 and right["test"] > 0.75
    assert sorted(TR.importances(model), key=lambda v: -v[1])[1][1] > 0.1
    again = TR.fit_models(evenings.repartition(5, F.rand(1)), [TR.RANDOM_FOREST]).models[TR.RANDOM_FOREST]
    TR.save_model(again, f"{scratch}/forest")
    assert _scores(TR.load_model(f"{scratch}/forest"), evenings) == found


def test_bootstrap_samples_are_as_large_as_the_table():
    drawn = np.array([forest.times_drawn(np.arange(5000).astype("u8"), tree) for tree in range(20)])
    assert drawn.mean() == pytest.approx(1, abs=0.02) and (drawn == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert abs(np.corrcoef(drawn)[0, 1:]).max() < 0.06


def test_best_split_has_the_largest_decrease_of_impurity():
    counts = np.zeros((1, 2, forest.RANGES, 2))
    counts[0, 0, [1, 5], [0, 1]] = 4, 4  # one feature parts the classes, the other mixes them
    counts[0, 1, [1, 5]] = 2
    (tried,), (cut,), (gain,) = forest.best_splits(counts)
    assert tried == 0 and 1 <= cut < 5 and gain == pytest.approx(4)

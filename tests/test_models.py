"""Tests for the models on small problems with known solutions."""

from __future__ import annotations

import numpy as np
import pytest

from sensorloom.models import recurrent
from sensorloom.models.recurrent import LstmNetwork, cross_entropy, squared_error
from sensorloom.models.trees import TreeModel, build_random_forest
from sensorloom.operators.windows import WindowTensors
from tests.building import settings
from tests.comparing import to_sorted_tuples


@pytest.mark.parametrize(
    ("network", "loss"),
    [
        (LstmNetwork(3, 4, 2, two_way=True), cross_entropy(np.array([0, 1, 1]))),
        (
            LstmNetwork(3, 4, 2, dropout=0.2),
            squared_error(np.array([[5, 1], [2, -1], [0, 3]])),
        ),
    ],
)
@pytest.mark.parametrize("constant_features", [0, 1, 3])
def test_network_gradient_matches_finite_differences(network, loss, constant_features):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, network.initial_weights(0).size)
    windows = rng.normal(size=(3, 20, 3))
    windows[:, :, :constant_features] = windows[:, :1, :constant_features]

    def compute_loss_and_gradient(weights):
        return network.gradient(weights, windows, loss, np.random.default_rng(1))

    numerical_gradient = [
        (
            compute_loss_and_gradient(weights + delta)[0]
            - compute_loss_and_gradient(weights - delta)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(weights.size)
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(weights)[1], numerical_gradient, atol=1e-7
    )


def test_gradient_is_independent_of_gate_cache_size(monkeypatch):
    network = LstmNetwork(3, 4, 2, two_way=True)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, network.initial_weights(0).size).astype(np.float32)
    windows = rng.normal(size=(5, 20, 3))
    gradients = []
    for steps in (1, 7, 20):
        monkeypatch.setattr(recurrent, "_CACHED_GATES", steps * 4 * 2 * 4 * 5)
        gradients.append(
            network.gradient(weights, windows, squared_error(np.ones((5, 2))), rng)[
                1
            ].tolist()
        )
    assert gradients[0] == gradients[1] == gradients[2]


def test_prediction_is_independent_of_other_windows_in_batch():
    network = LstmNetwork(3, 4, 2)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, network.initial_weights(0).size)
    windows = rng.normal(size=(2, 9, 3))
    windows[0, :, 1] = 0.7
    np.testing.assert_allclose(
        network.predict(weights, windows[:1]), network.predict(weights, windows)[:1]
    )


def test_parts_match_individual_parts_and_share_source_scans(spark, monkeypatch):
    monkeypatch.setattr("sensorloom.operators.windows._PARTS_PER_SCAN", 2)
    df = spark.range(200).selectExpr("id", "array(double(id)) AS values")
    scan_count = spark.sparkContext.accumulator(0)
    windows = WindowTensors.over(
        df, [], "id", "values", 1, keep=["id"], block_rows=4, partitions=1
    )

    def count_scans(batches):
        scan_count.add(1)
        return batches

    instrumented = WindowTensors(
        windows.blocks.mapInArrow(count_scans, windows.blocks.schema), 1
    )
    actual = [part.blocks.collect() for part in instrumented.parts(7)]
    assert actual == [windows.part(i, 7).blocks.collect() for i in range(7)]
    assert scan_count.value == 2


def test_tree_model_is_unchanged_by_repartitioning_and_reloading(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "nullif(id % 50, 7) * 1.0D AS x", "id % 50 + id % 3 AS y"
    )
    model = TreeModel.fit(df, ["x"], "y", build_random_forest(trees=3))
    TreeModel.fit(df.repartition(5), ["x"], "y", build_random_forest(trees=3)).save(
        spark, str(tmp_path)
    )
    predictions = to_sorted_tuples(model.predict(df))
    assert predictions == to_sorted_tuples(
        TreeModel.load(spark, str(tmp_path)).predict(df)
    )
    assert np.mean([abs(y - prediction) for _, y, prediction in predictions]) < 2
    with pytest.raises(ValueError, match="no rows"):
        TreeModel.fit(df.limit(0), ["x"], "y", build_random_forest())


def test_forest_on_large_input_is_independent_of_shuffle_partitions(spark):
    df = spark.range(120_000).selectExpr("sin(id) AS x", "sin(id) + cos(id * id) AS y")
    predictions = []
    for num_partitions in ("1", "4"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            predictions.append(
                to_sorted_tuples(
                    TreeModel.fit(df, ["x"], "y", build_random_forest(trees=2)).predict(
                        df.limit(100)
                    )
                )
            )
    assert predictions[0] == predictions[1]

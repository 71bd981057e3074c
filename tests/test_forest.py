"""Forests: trees split over the whole table equal those grown in one task, and follow their rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecount.operators import forest, models


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(size=(2000, 3)), 2)
    y = np.rint(3 * x[:, 0] + x[:, 1] * x[:, 2] + draw.normal(size=2000))
    values = [(*map(float, a), float(b)) for a, b in zip(x, y)]
    values += [values[0]] * 700 + [(None, 1.0, float("nan"), 2.0), (1.0, 1.0, 1.0, None)]
    return spark.createDataFrame(values, "a double, b double, c double, y double").repartition(5).persist()


def predictions(model, rows):
    found = model.transform(rows, ["a", "b", "c"]).collect()
    return sorted((repr((r.a, r.b, r.c)), r.prediction) for r in found)


@pytest.mark.parametrize("rules", [{}, {"max_depth": 4, "min_leaf": 3}])
def test_splitting_over_the_table_gives_the_same_trees(rows, monkeypatch, rules):
    whole = forest.fit_forest(rows, ["a", "b", "c"], "y", trees=4, **rules)
    monkeypatch.setattr(forest, "FINISH_ROWS", 150)
    monkeypatch.setattr(forest, "GATHER_ROWS", 300)
    parts = forest.fit_forest(rows.repartition(2), ["a", "b", "c"], "y", trees=4, **rules)
    assert predictions(whole, rows) == predictions(parts, rows)
    assert parts.feature_importances() == pytest.approx(whole.feature_importances())
    assert [len(t.feature) for t in parts.trees] == [len(t.feature) for t in whole.trees]


def test_a_full_tree_repeats_its_labels_and_small_nodes_stay_whole(spark):
    rows = spark.range(300).select(F.col("id").cast("double").alias("x"), (F.col("id") * 7 % 11).alias("y"))
    tree = forest.fit_forest(rows, ["x"], "y", trees=1, bootstrap=False)
    assert all(r.prediction == r.y for r in tree.transform(rows, ["x", "y"]).collect())
    limited = forest.fit_forest(rows, ["x"], "y", trees=1, bootstrap=False, min_leaf=4, min_split=20)
    sizes = [r["count"] for r in limited.transform(rows, ["x"]).groupBy("prediction").count().collect()]
    assert min(sizes) >= 4 and len(limited.trees[0].feature) < len(tree.trees[0].feature)


def test_first_split_is_the_exact_stump(spark, rows):
    stump = models.fit_stump(rows, "a", "y").first()
    tree = forest.fit_forest(rows.where("a IS NOT NULL"), ["a"], "y", trees=1, max_depth=1, bootstrap=False)
    assert tree.edges[0][tree.trees[0].split[0]] == stump.threshold
    assert tree.trees[0].value[1:].tolist() == pytest.approx([stump.left_mean, stump.right_mean], rel=1e-6)


def test_draws_have_the_mean_of_a_bootstrap_sample():
    ids = np.arange(40_000)
    for n in (1, 5, 300):
        times = forest.drawn_times(ids, np.full(len(ids), n), 3, 42)
        assert times.mean() == pytest.approx(n, rel=0.03) and times.var() == pytest.approx(n, rel=0.05)
    assert (forest.drawn_times(ids, ids * 0 + 1, 3, 42) != forest.drawn_times(ids, ids * 0 + 1, 4, 42)).mean() > 0.4


def test_a_task_passes_on_one_sum_per_node_however_many_blocks_it_reads(rows):
    edges = forest.bin_edges(rows, ["a", "b"])
    binned = forest.binned_rows(rows.where("y IS NOT NULL"), ["a", "b"], "y", edges)
    blocks = forest.training_blocks(binned.repartition(3), forest.fill_bins(edges, [None, None])).toArrow().to_batches()
    assert sum(b.num_rows for b in blocks) > 1
    nodes = {0: [(0, {})], 1: [(1, {0: (0, 40)}), (2, {0: (41, 65535)})]}
    found = [r for b in forest.summed_nodes(iter(blocks), nodes, 2, forest.BINS + 1, False, 42) for r in b.to_pylist()]
    assert [(r["tree"], r["node"]) for r in found] == [(0, 0), (1, 1), (1, 2)]
    counts = [forest._numbers_of(r["rows"]).reshape(2, -1).sum(axis=1).tolist() for r in found]
    assert counts[0] == [2701.0, 2701.0] == [x + y for x, y in zip(counts[1], counts[2])] and min(counts[1]) > 0


def test_saved_forest_and_scaled_features(spark, rows, tmp_path):
    model = forest.fit_forest(rows, ["a", "b"], "y", trees=3, max_depth=6)
    model.save(spark, str(tmp_path / "model"))
    again = forest.ForestModel.load(spark, str(tmp_path / "model"))
    assert predictions(again, rows) == predictions(model, rows)
    scaled = rows.withColumns({"a": (F.col("a") - 0.5) / 3.0, "b": F.col("b") / 7.0})
    moved = [p for _, p in predictions(model.scaled([0.5, 0.0], [3.0, 7.0]), scaled)]
    assert sorted(moved) == sorted(p for _, p in predictions(model, rows))
    with pytest.raises(ValueError):
        forest.fit_forest(rows.where("y IS NULL"), ["a"], "y")


def test_a_packed_tree_keeps_its_leaves():
    draw = np.random.default_rng(5)
    cells = draw.integers(0, 900, (3, 5000)).astype(np.uint16)
    tree, _ = forest.grow(cells, draw.integers(0, 9, 5000).astype(float), np.ones(5000), forest.Rules())
    again = forest.Tree.unpacked(*tree.packed())
    assert (again.value[again.leaves(cells)] == tree.value[tree.leaves(cells)].astype(np.float32)).all()
    assert 2 * sum(map(len, tree.packed())) < sum(map(len, tree.to_bytes()))


def test_few_trees_at_once_give_the_same_forest(rows, monkeypatch):
    whole = forest.fit_forest(rows, ["a", "b"], "y", trees=5, max_depth=5)
    monkeypatch.setattr(forest, "ROWS_UNDER_WAY", 1)
    monkeypatch.setattr(forest, "LEAST_TREES", 2)
    parts = forest.fit_forest(rows, ["a", "b"], "y", trees=5, max_depth=5)
    assert [t.to_bytes() for t in parts.trees] == [t.to_bytes() for t in whole.trees]

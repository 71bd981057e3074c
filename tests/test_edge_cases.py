"""Operators on small frames built here, with odd rows: NULLs, NaN, junk text, copies and ties."""

import math

import pytest
from pyspark.sql import functions as F

from ridecount.functions import flag_to_int, keyed_hash, parse_number, to_count
from ridecount.operators import cleaning, evaluation, features, sampling, stats
from ridecount.operators.expand import repeat_rows
from ridecount.operators.models import fit_stump, running_totals


def test_parse_number(spark):
    texts = ["1", " 1.5 ", "1e3", "-0", "111d", "1_000", "nan", "#", "", "07:05:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:4] == [1.0, 1.5, 1000.0, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0
    assert got[4:] == [None] * 7


def test_flag_encoding(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("FALSE",), ("x",), (None,), ("True",)], "t string")
    assert [r[0] for r in df.select(flag_to_int("t")).collect()] == [1, 1, 0, 0, 0, 1]
    b = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in b.select(flag_to_int("b", b.schema["b"].dataType)).collect()] == [1, 0, 0]


def test_to_count_rounds_half_to_even(spark):
    values = [-1.7, -0.4, 0.5, 1.5, 2.5, 2.51, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(to_count("v")).collect()] == [0, 0, 0, 2, 2, 3, None, None]


def test_keyed_hash_value(spark):
    df = spark.createDataFrame([("abc",)], "k string")
    assert df.select(keyed_hash("42:", F.col("k"))).first()[0] == 1952568800


def test_drop_columns_rejects_absent_name(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        cleaning.drop_columns(df, ["A"])
    assert cleaning.drop_columns(df, ["a"]).columns == ["b"]


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(None, 1.0, "x"), (None, None, "y")], "a double, b double, c string")
    assert cleaning.drop_empty_columns(df).columns == ["b", "c"]


def test_duplicates_keep_key_case(spark):
    # Made-up rows: two equal copies, a copy whose key differs only by case, and a NaN pair.
    rows = [("k1", 1.0), ("k1", 1.0), ("K1", 1.0), ("n", float("nan")), ("n", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    assert cleaning.drop_duplicate_rows(df).count() == 3


def test_quarantine_reasons(spark):
    rows = [("a", "07:00:00", 1.0), ("a", "07:00:00", 1.0), ("a", "07:00:00", 1.0),
            ("b", "bad", 1.0), ("b", "bad", 1.0), ("c", "07:00:00", None), ("d", "25:00:00", float("nan"))]
    df = spark.createDataFrame(rows, "k string, arrival_time string, v double")
    got = sorted(tuple(r) for r in cleaning.quarantine_training_rows(df, "k").collect())
    assert got == [("a", "duplicate"), ("a", "duplicate"), ("b", "duplicate"), ("b", "invalid_time"),
                   ("c", "missing_value"), ("d", "missing_value")]


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("hot", 10_000), ("cold", 1), ("none", 0)], "k string, n bigint")
    out = repeat_rows(df, "n", chunk=100).groupBy("k").count()
    assert dict(out.collect()) == {"hot": 10_000, "cold": 1}


def test_one_hot_with_vocabulary(spark):
    train = spark.createDataFrame([("r1", "a"), ("r2", "b")], "key string, c string")
    vocab = features.one_hot_vocabulary(train, ["c"])
    assert [(r.value, r.position) for r in vocab.orderBy("position").collect()] == [("a", 1), ("b", 2)]
    test = spark.createDataFrame([("t1", "a"), ("t2", "b"), ("t3", "z"), ("t4", None)], "key string, c string")
    long = features.one_hot_long(test, "key", ["c"], vocab)
    assert sorted(tuple(r) for r in long.collect()) == [("t1", "c_a", 1), ("t2", "c_b", 1)]
    wide = features.one_hot_wide(test, ["c"], [("c", "a"), ("c", "b")])
    assert [tuple(r) for r in wide.orderBy("key").collect()] == [("t1", 1, 0), ("t2", 0, 1), ("t3", 0, 0), ("t4", 0, 0)]


def test_vocabulary_orders_integers_numerically(spark):
    df = spark.createDataFrame([(10,), (9,), (100,), (9,)], "n bigint")
    vocab = features.one_hot_vocabulary(df, ["n"]).orderBy("position")
    assert [(r.value, r.rows) for r in vocab.collect()] == [("9", 2), ("10", 1), ("100", 1)]


def test_interaction_terms_numbering():
    names = [n for _, n, _ in features.interaction_terms(
        ["latitude", "longitude", "direction", "arrival_is_estimated", "mekadem_nipuach_luz",
         "passengers_continue_menupach"])]
    assert len(names) == 21
    assert names[3] == "arrival_is_estimated"
    assert names[7] == "latitude direction"
    assert names[19] == "arrival_is_estimated passengers_continue_menupach"
    assert names[20] == "mekadem_nipuach_luz passengers_continue_menupach"


def test_fill_and_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    stats_ = stats.fit_fill_scale(df.limit(3), ["a", "b"])
    out = [tuple(r) for r in stats_.fill_and_scale(df.limit(3)).collect()]
    assert [round(x, 6) for x, _ in out] == [-1.224745, 0.0, 1.224745]
    assert [y for _, y in out] == [0.0, 0.0, 0.0]
    filled = stats.impute_mean(spark.createDataFrame([(1,), (2,), (None,)], "a bigint"), ["a"])
    assert sorted(r[0] for r in filled.collect()) == [1.0, 1.5, 2.0]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, 3.0), (3.0, 2.0, 2.0)], "x double, c double, y double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert corr[("c", "y")] is None and corr[("c", "c")] is None
    assert corr[("x", "x")] == 1.0
    assert corr[("x", "y")] == pytest.approx(0.5)
    with pytest.raises(ValueError):
        stats.select_by_correlation(df, "y", ["c"], 0.1)


def test_metrics(spark):
    df = spark.createDataFrame([(0, 1), (2, 2), (4, 2)], "y bigint, p bigint")
    row = evaluation.regression_metrics(df, "y", "p").first()
    assert row.mae == pytest.approx(1.0)
    assert row.mse == pytest.approx(5 / 3)
    assert row.rmse == pytest.approx(1.290994, abs=1e-6)


def test_best_model_tie_goes_to_first(spark):
    df = spark.createDataFrame([("b", 2, 1.0), ("a", 1, 1.0), ("c", 3, 2.0)], "model string, position int, mae double")
    assert evaluation.best_model(df).first().model == "a"


def test_exact_split_with_a_hot_key(spark):
    # Made-up keys: one key holds most rows, so the boundary may split its copies.
    rows = [("hot",)] * 500 + [(f"k{i}",) for i in range(61)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    out = sampling.split_train_test_exact(df, "k", 0.2)
    assert out.where("is_test").count() == math.ceil(0.2 * 561)
    df2 = spark.createDataFrame(rows, "k string").repartition(3)
    per_key = lambda d: dict(d.where("is_test").groupBy("k").count().collect())
    assert per_key(out) == per_key(sampling.split_train_test_exact(df2, "k", 0.2))


def test_exact_split_eleven_rows(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(11)], "k string")
    for parts in (1, 4):
        assert sampling.split_train_test_exact(df.repartition(parts), "k", 0.2).where("is_test").count() == 3


def test_split_rejects_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,)], "k string")
    with pytest.raises(Exception):
        sampling.split_train_test(df, "k").collect()


def test_samples_nest(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(2000)], "k string")
    small = {r[0] for r in sampling.sample_fraction(df, "k", 0.05).collect()}
    large = {r[0] for r in sampling.sample_fraction(df.repartition(5), "k", 0.5).collect()}
    assert small <= large and 0 < len(small) < len(large)


def test_running_totals_and_stump(spark):
    df = spark.createDataFrame([(float(i), i * 2) for i in range(1, 41)], "t double, s bigint")
    cum = {r.t: r.cum_s for r in running_totals(df, "t", ["s"], partitions=4).collect()}
    assert cum[40.0] == sum(i * 2 for i in range(1, 41)) and cum[3.0] == 2 + 4 + 6
    rows = [(1.0, 0), (1.0, 1), (2.0, 0), (3.0, 10), (3.0, 12), (None, 5), (float("nan"), 5)]
    stump = fit_stump(spark.createDataFrame(rows, "x double, y bigint"), "x", "y").first()
    assert (stump.threshold, stump.left_rows, stump.right_rows) == (2.0, 3, 2)
    assert stump.left_mean == pytest.approx(1 / 3) and stump.right_mean == pytest.approx(11.0)


def test_interactions_and_powers(spark):
    df = spark.createDataFrame([(2.0, 3.0, 4.0, 7), (None, 1.0, 2.0, None)], "a double, b double, c double, h int")
    out = features.add_interactions(df, ["a", "b", "c"])
    assert out.columns[-3:] == ["a b", "a c", "b c"]
    first, second = out.collect()
    assert (first["a b"], first["a c"], first["b c"]) == (6.0, 8.0, 12.0)
    assert second["a b"] is None and second["b c"] == 2.0
    powers = features.add_powers(df, "h").collect()
    assert (powers[0]["h^2"], powers[0]["h^3"]) == (49, 343)
    assert powers[1]["h^2"] is None

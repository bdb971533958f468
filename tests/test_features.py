"""Feature operators and the small relational helpers on hand-built rows."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from quarry.operators import features
from quarry.operators.relational import cast_columns, rank_by, shuffle_rows, train_test_split, union_labeled


def test_one_hot_keeps_every_level(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "s string")
    out = features.one_hot(df, ["s"]).select("s", vector_to_array("s_vec").alias("v")).collect()
    got = {r.s: r.v for r in out}
    assert got == {"a": [1.0, 0.0, 0.0], "b": [0.0, 1.0, 0.0], "c": [0.0, 0.0, 1.0]}


def test_bucketize_bands_closed_on_the_left(spark):
    df = spark.createDataFrame([(0.5,), (16.0,), (25.9,), (26.0,), (61.0,), (80.0,)], "age double")
    out = features.bucketize(df, "age", [16, 26, 61], ["child", "young", "middle", "old"], "band")
    assert [r.band for r in out.orderBy("age").collect()] == ["child", "young", "young", "middle", "old", "old"]


def test_impute_indicator_and_labels(spark):
    df = spark.createDataFrame([(1, "male", 10.0), (2, "female", None), (3, None, 20.0)], "id int, sex string, age double")
    imputed = {r.id: r.age for r in features.impute_mean(df, ["age"]).collect()}
    assert imputed == {1: 10.0, 2: 15.0, 3: 20.0}
    ind = {r.id: r.m for r in features.binary_indicator(df, "sex", "male", "m").collect()}
    assert ind == {1: 1.0, 2: 0.0, 3: 0.0}
    labelled, labels = features.index_labels(df.where(F.col("sex").isNotNull()), "sex")
    assert labels == ["female", "male"]
    back = features.decode_labels(labelled, "label", labels, "name").collect()
    assert all(r.name == r.sex for r in back)


def test_declared_categories_reach_the_tree(spark):
    rows = [([float(c), float(x)], float(10 * (c in (0, 2)) + x)) for c in range(4) for x in range(3)] * 3
    df = spark.createDataFrame(rows, "f array<double>, label double")
    vec = features.declare_categorical(
        df.select(array_to_vector("f").alias("features"), "label"), "features", [4], 2
    )
    model = DecisionTreeRegressor(maxDepth=2).fit(vec)
    assert "feature 0 in" in model.toDebugString


def test_relational_helpers(spark):
    df = spark.createDataFrame([("1", "x"), ("2", "y"), ("oops", "z")], "a string, b string")
    assert [r.a for r in cast_columns(df, {"a": "int"}, strict=False).collect()] == [1, 2, None]
    u = union_labeled({1: df, 0: df})
    assert u.count() == 6 and sorted(r.label for r in u.select("label").distinct().collect()) == [0, 1]
    assert [r.a for r in rank_by(df, [F.col("a").desc()], 2).collect()] == ["oops", "2"]
    order1 = [r.a for r in shuffle_rows(df, 7, "a").collect()]
    order2 = [r.a for r in shuffle_rows(df.repartition(3), 7, "a").collect()]
    assert order1 == order2
    ids = spark.range(1000)
    train, test = train_test_split(ids, 42, 0.3, "id")
    assert train.count() + test.count() == 1000 and train.join(test, "id").count() == 0

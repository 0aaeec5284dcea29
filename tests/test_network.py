"""The regression network: gradients by finite differences, and what its hidden layer learns."""

import numpy as np

from panelspark.operators import network


def test_gradient_equals_finite_differences():
    draw = np.random.default_rng(1)
    x, y, weights = draw.normal(size=(30, 3)), draw.normal(size=30), draw.normal(size=4 * (3 + 2) + 1)
    _, slope = network.gradient(weights, x, y)
    step = 1e-6
    near = [(network.gradient(weights + step * e, x, y)[0] - network.gradient(weights - step * e, x, y)[0]) / (2 * step) for e in np.eye(len(weights))]
    np.testing.assert_allclose(slope, near, rtol=1e-6, atol=1e-7)


def test_network_learns_what_no_line_can_fit(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(3000, 2))
    y = np.abs(x[:, 0]) - 0.8 + 0.1 * draw.normal(size=len(x))
    rows = [(float(a), float(b), float(t), i % 5 == 0) for i, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, y double, later boolean").repartition(6)
    net = network.fit_network(df, ["a", "b"], "y", "later")
    pred = df.where("later").select("y", net.forecast(["a", "b"]).alias("p")).toPandas()
    assert ((pred.y - pred.p) ** 2).mean() < 0.2 * pred.y.var()


def test_no_held_out_rows(spark):
    df = spark.createDataFrame([(float(i % 7 - 3), float(i % 7 - 3) / 3, False) for i in range(200)], "a double, y double, later boolean")
    pred = df.select("y", network.fit_network(df, ["a"], "y", "later", penalty=1e-5).forecast(["a"]).alias("p")).toPandas()
    assert ((pred.y - pred.p) ** 2).mean() < 0.01

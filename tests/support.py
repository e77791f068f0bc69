"""Shared test helpers."""

import math
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopeworks import Examples
from slopeworks.functions.vectors import SPARSE_TYPE
from slopeworks.sources.tables import SCHEMAS, create_literal_df

NAN, INF = math.nan, math.inf
DENSE_SCHEMA = "example_id bigint, label double, features array<double>"
SPARSE_SCHEMA = f"example_id bigint, label double, features {SPARSE_TYPE}"


def run_sql(sql, data_dir):
    """Run SQL in DuckDB with the Parquet tables registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := data_dir / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df):
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_rows(path, rows, schema):
    """Write one Parquet file without running a Spark job."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        ),
        path,
    )


def tokenize(line):
    return re.findall("[a-z0-9_]+", (line or "").lower())


def count_words(lines):
    return Counter(word for line in lines for word in tokenize(line))


def dense_examples(spark, x, y):
    rows = [(i, label, list(row)) for i, (row, label) in enumerate(zip(x, y))]
    return Examples.strict(create_literal_df(spark, rows, DENSE_SCHEMA), len(x[0]))


def sparse_examples(spark, x, y):
    rows = [
        (i, label, (len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist()))
        for i, (row, label) in enumerate(zip(np.asarray(x, dtype=float), y))
    ]
    return Examples.strict(create_literal_df(spark, rows, SPARSE_SCHEMA), len(x[0]))


def make_regression_data(num_rows, width, seed=0, density=1.0):
    """Generate random features and labels that follow a linear model with Gaussian noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0.2, 1.0, (num_rows, width)) * (
        rng.random((num_rows, width)) < density
    )
    return x, x @ rng.normal(size=width) + 0.5 + rng.normal(0, 0.3, num_rows)


def brute_force_descent(
    x, y, step_size, max_steps, loss_gradient=np.subtract, l2=0.0, threshold=None
):
    """Return weights, intercept and step count from full-batch gradient descent at rate step_size/√t."""
    w, b = np.zeros(x.shape[1]), 0.0
    for t in range(1, max_steps + 1):
        prev_loss = np.mean((x @ w + b - y) ** 2) / 2
        r = loss_gradient(x @ w + b, y)
        learning_rate = step_size / math.sqrt(t)
        w = w - learning_rate * (r @ x / len(y) + l2 * w)
        b = b - learning_rate * r.mean()
        loss = np.mean((x @ w + b - y) ** 2) / 2
        if threshold is not None and not (
            prev_loss > 0 and abs(prev_loss - loss) / prev_loss >= threshold
        ):
            break
    return w, b, t


def brute_force_saturation(x, y, step_size, num_steps):
    """Fit ``b + Σ tanh(w·x)`` by full-batch gradient descent and return weights and intercept."""
    w, b = np.zeros(x.shape[1]), 0.0
    for t in range(1, num_steps + 1):
        r = np.tanh(w * x).sum(axis=1) + b - y
        learning_rate = step_size / math.sqrt(t)
        w = w - learning_rate * r @ (x / np.cosh(w * x) ** 2) / len(y)
        b = b - learning_rate * r.mean()
    return w, b


def assert_model(model, weights, intercept, tolerance=1e-9):
    np.testing.assert_allclose(
        [*model.weights, model.intercept], [*weights, intercept], rtol=0, atol=tolerance
    )

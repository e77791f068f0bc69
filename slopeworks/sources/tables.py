"""Input tables (one Parquet file or folder each) and small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from slopeworks.functions.vectors import SPARSE_TYPE
from slopeworks.session import get_shuffle_partitions

SCHEMAS = {
    "ad_csv_lines": "file_id bigint, line_no bigint, line string",
    "ad_reports": (
        "report_id bigint, advertiser_id bigint, market string,"
        " tv double, radio double, newspaper double, label double"
    ),
    "ad_corrections": (
        "report_id bigint, revision int, received_at timestamp_ntz, withdrawn boolean,"
        " tv double, radio double, newspaper double, label double"
    ),
    "dense_examples": (
        "example_id bigint, source_id bigint, observed_at timestamp_ntz, arrived_at timestamp_ntz,"
        " label double, features array<double>"
    ),
    "sparse_examples": f"example_id bigint, label double, features {SPARSE_TYPE}",
    "mixed_examples": f"example_id bigint, label double, features {SPARSE_TYPE}",
    "wide_examples": f"example_id bigint, label double, features {SPARSE_TYPE}",
    "wide_weights": "entry_id bigint, feature_index bigint, weight double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "weight_vectors": (
        "model_id bigint, valid_from timestamp_ntz, weights array<double>, intercept double"
    ),
    "solver_settings": (
        "setting_id bigint, penalty string, reg_constant double, step_size double,"
        " rate_method string, decay double, max_iterations int, threshold double"
    ),
    "text_lines": (
        "file_id bigint, line_no bigint, collection_id bigint, loaded_on date, line string"
    ),
    "labeled_lines": "line_id bigint, label double, line string",
    "stream_lines": (
        "line_id bigint, sender_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,"
        " line string"
    ),
}

BYTES_PER_TASK = 128 << 20


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a file backlog in batches of one task per core."""
    # An autoscaling cluster starts small, but its shuffle partitions are set for its full size.
    tasks = max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    # By default Spark ignores files over a week older than the newest, which would skip backfills.
    return spark.readStream.options(
        maxBytesPerTrigger=tasks * BYTES_PER_TASK, maxFileAge="36500d"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to avoid an inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's files in no particular order, without copying them."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, such as model weights.

    Reading the result does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, fields, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=fields), spark_schema
    )

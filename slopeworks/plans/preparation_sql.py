"""DuckDB SQL for the expected results of the data preparation jobs."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    DENSE_CTE,
    MIXED_CTE,
    all_finite,
    indices_in_range,
    build_query,
)

VALIDATION_COUNTS = f"""
    SELECT table_name, verdict, count(*) AS row_count, min(example_id) AS first_example_id
    FROM (
        SELECT 'dense_examples' AS table_name, example_id,
               CASE WHEN isfinite(label) IS NOT TRUE THEN 'bad_label'
                    WHEN features IS NULL THEN 'no_vector'
                    WHEN len(features) != 20 THEN 'wrong_size'
                    WHEN NOT {all_finite("features")} THEN 'bad_value' ELSE 'ok' END AS verdict
        FROM dense_examples
        UNION ALL
        SELECT 'sparse_examples', example_id,
               CASE WHEN isfinite(label) IS NOT TRUE THEN 'bad_label'
                    WHEN features.size IS NULL OR features.indices IS NULL
                        OR features.values IS NULL THEN 'no_vector'
                    WHEN features.size != 65536
                        OR len(features.indices) != len(features.values) THEN 'wrong_size'
                    WHEN NOT {indices_in_range(65536)} THEN 'bad_index'
                    WHEN NOT {all_finite("features.values")} THEN 'bad_value' ELSE 'ok' END
        FROM sparse_examples)
    GROUP BY table_name, verdict"""

DENSIFIED_ENTRIES = build_query(
    MIXED_CTE,
    "SELECT example_id, unnest(range(48))::INT AS feature_index, unnest(x) AS value FROM mixed",
)

FEATURE_SUMMARY = """
    SELECT j::INT AS feature_index, count(v) AS finite_count, count(*) - count(v) AS bad_count,
           count(*) FILTER (v = 0) AS zero_count, avg(v) AS mean_value, stddev_pop(v) AS std_dev,
           min(v) AS min_value, max(v) AS max_value
    FROM (
        SELECT j, if(isfinite(features[j + 1]), features[j + 1], NULL) AS v
        FROM dense_examples, range(20) places(j) WHERE len(features) = 20)
    GROUP BY j"""

FEATURE_CORRELATIONS = build_query(
    DENSE_CTE,
    """SELECT a::INT AS index_a, b::INT AS index_b,
              if(min(z[a + 1]) < max(z[a + 1]) AND min(z[b + 1]) < max(z[b + 1]),
                 corr(z[a + 1], z[b + 1]), NULL) AS correlation
       FROM (SELECT list_append(x, y) AS z FROM dense), range(21) firsts(a), range(21) seconds(b)
       WHERE a < b GROUP BY a, b""",
)

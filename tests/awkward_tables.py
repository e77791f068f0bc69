"""Small input tables with many edge cases, where a third of the rows share a key or are duplicates.

All rows, including the deliberately malformed ones, are synthetic test data. Each table is written
as a directory of several files so that it is read by multiple tasks.
"""

from datetime import date, datetime, timedelta

import numpy as np

from slopeworks.sources.tables import SCHEMAS
from tests.support import INF, NAN, write_rows

# Clocks in New York skip from 02:00 to 03:00 on this date.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
INVALID_NUMBERS = (None, NAN, INF, -INF)

EDGE_CASE_IDS = (
    *(
        '"007"',
        '""12""',
        '1"5"1',
        "+5",
        "-3",
        "150",
        "151",
        "2147483647",
        "-2147483648",
    ),
    *(
        "2147483648",
        "7.0",
        " 7",
        "7 ",
        "7\n",
        "",
        '""',
        "m7",
        "٧",
        "1e2",
        "0x1",
        "0" * 30 + "9",
    ),
)
EDGE_CASE_DECIMALS = (
    *("1.", ".5", "+1.5", "-0", "1e2", "1E-2", "1.e+1", "007", "1e-999"),
    "9" * 400,
    *(
        "",
        ".",
        "-",
        "e1",
        "1e",
        "1e999",
        "NA",
        "NaN",
        "Infinity",
        " 1",
        "1 ",
        "1\r",
        '"1"',
    ),
    *("1d", "1f", "0x1p3", "1_0", "1;2", "١"),
)
EDGE_CASE_LINES = (
    *(
        None,
        "",
        " ",
        "--",
        "--A b,",
        "Café don't a_b 42",
        "\N{KELVIN SIGN}elvin",
        "İstanbul dış",
    ),
    *(
        "\ta\N{NO-BREAK SPACE}b🙂c",
        "ÉTÉ",
        "ß ẞ ſ",
        "a\nb\n",
        "éa",
        "x" * 2000,
        "the " * 3000,
        "_",
    ),
)


def write_edge_case_tables(folder):
    rng = np.random.default_rng(7)
    for generate_rows in TABLE_GENERATORS:
        name, rows = generate_rows.__name__, generate_rows(rng)
        rows = [rows[i] for i in rng.permutation(len(rows))]
        for part in range(3):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            write_rows(path, rows[part::3], SCHEMAS[name])
    return folder


def with_duplicates(rows):
    """Append enough duplicates of the first row to make up a third of the result."""
    return rows + rows[:1] * (len(rows) // 2)


def random_timestamp(rng):
    return datetime(2025, 3, 5) + timedelta(seconds=int(rng.integers(5 * 86400)))


def random_spend_and_outcome(rng):
    spend = rng.uniform(0, [200, 50, 60]).round(1)
    return (
        *spend.tolist(),
        round(float(spend @ [0.05, 0.1, 0.01] + rng.normal(3, 1)), 1),
    )


def random_sentence(rng):
    return " ".join("The" if rank == 1 else f"w{rank}" for rank in rng.zipf(1.4, 6))


def ad_csv_lines(rng):
    records = [(f'"{i % 200 + 1}"', *random_spend_and_outcome(rng)) for i in range(400)]
    valid_lines = [",".join(map(str, record)) for record in records]
    edge_cases = [f"{text},1,2,3,4" for text in EDGE_CASE_IDS] + [
        f"9,1,{text},3,4" for text in EDGE_CASE_DECIMALS
    ]
    edge_cases += [f"9,1,2,3,{text}" for text in EDGE_CASE_DECIMALS]
    edge_cases += ["", ",,,,", "1,2,3,4", "1,2,3,4,5,", "x,y,3,4,5", "1," * 5000]
    files = [
        ["id,a,b,c,d", *with_duplicates(valid_lines)],
        ["", *edge_cases],
        ["only a header"],
        valid_lines[:3],
    ]
    return [
        (i, n, line) for i, lines in enumerate(files) for n, line in enumerate(lines, 1)
    ]


def ad_reports(rng):
    rows = [
        (
            i,
            0 if i % 3 == 0 else i % 17,
            f'"{i % 200 + 1}"',
            *random_spend_and_outcome(rng),
        )
        for i in range(500)
    ]
    rows += [
        (600 + i, None, text, 1.0, 2.0, 3.0, 4.0)
        for i, text in enumerate((*EDGE_CASE_IDS, None))
    ]
    rows += [
        (700 + i, 1, "1", 1.0, invalid, 3.0, 4.0)
        for i, invalid in enumerate(INVALID_NUMBERS)
    ]
    rows += [
        (710 + i, 1, "1", 1.0, 2.0, 3.0, invalid)
        for i, invalid in enumerate((*INVALID_NUMBERS, -1.0))
    ]
    rows += [
        (800 + i, 99, "2", *random_spend_and_outcome(rng)[:3], 0.0) for i in range(20)
    ]
    return with_duplicates(rows)


def ad_corrections(rng):
    rows = [
        (report_id, revision, random_timestamp(rng), withdrawn, *metrics)
        for report_id in (*range(40), 700, 5000, 5001)
        for revision in range(int(rng.integers(-1, 2)), int(rng.integers(1, 5)))
        for withdrawn in [bool(rng.random() < 0.3)]
        for metrics in [(None,) * 4 if withdrawn else random_spend_and_outcome(rng)]
    ]
    return with_duplicates(
        [*rows, (50, 1, DST_GAP_TIMESTAMP, False, NAN, 1.0, 1.0, 1.0)]
    )


def dense_examples(rng):
    true_weights = rng.normal(0, 0.5, 20)

    def make_example(i, observed_at=None, arrived_at=None):
        x = np.append(rng.normal(0, 0.7, 18).round(2), [0.0, 0.1])
        arrived_at = arrived_at or random_timestamp(rng)
        label = round(
            float(x @ true_weights + rng.normal(0, 20 if i % 97 == 5 else 0.3)), 2
        )
        observed_at = observed_at or arrived_at - timedelta(
            minutes=int(rng.integers(-30, 3000))
        )
        return (
            i,
            0 if i % 3 == 0 else i % 11,
            observed_at,
            arrived_at,
            label,
            x.tolist(),
        )

    rows = [make_example(i) for i in range(-101, 900)]
    timestamps = (
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 7),
    )
    rows += [
        make_example(1000 + i, timestamp, DST_GAP_TIMESTAMP)
        for i, timestamp in enumerate(timestamps)
    ]
    vectors = [
        None,
        [],
        [1.0] * 19,
        [1.0] * 21,
        *([1.0] * 19 + [invalid] for invalid in INVALID_NUMBERS),
    ]
    rows += [
        (1100 + i, 1, None, random_timestamp(rng), 1.0, x)
        for i, x in enumerate(vectors)
    ]
    rows += [
        (1200 + i, 1, None, random_timestamp(rng), y, rows[1][-1])
        for i, y in enumerate(INVALID_NUMBERS)
    ]
    rows += [
        (1300 + i, 50, None, random_timestamp(rng), 0.1, rows[i][-1]) for i in range(3)
    ]
    rows += [
        (2000 + i, 51, None, random_timestamp(rng), i % 3 - 1.0, rows[1][-1])
        for i in range(300)
    ]
    return with_duplicates(rows)


def edge_case_sparse_vectors(size):
    return [
        *(None, (None, [], []), (size, None, []), (size, [], None)),
        *((size, [], []), (size + 1, [], [])),
        *(
            (size, [3, 0, 3], [1.0, 0.0, -0.5]),
            (size, [size - 1], [1.0]),
            (size, [1, 2], [1.0]),
        ),
        *((size, [1, index], [1.0, 1.0]) for index in (None, -1, -2, size)),
        *((size, [1, 2], [1.0, invalid]) for invalid in INVALID_NUMBERS),
    ]


def make_sparse_rows(rng, size, count):
    true_weights = rng.normal(0, 1, size)
    rows = []
    for i in range(-20, count):
        indices = (rng.zipf(1.4, 6) * 7919) % size
        values = rng.uniform(0.1, 0.6, 6).round(2)
        label = float(true_weights[indices] @ values + rng.normal(1, 0.1))
        rows.append((i, label, (size, indices.tolist(), values.tolist())))
    rows += [
        (count + i, 1.0, vector)
        for i, vector in enumerate(edge_case_sparse_vectors(size))
    ]
    return rows + [
        (count + 100 + i, y, rows[0][-1]) for i, y in enumerate(INVALID_NUMBERS)
    ]


def sparse_examples(rng):
    return make_sparse_rows(rng, 65536, 1500)


def wide_examples(rng):
    size = 1 << 30
    rows = [
        (
            i,
            label,
            (size, [size - 1 - 999_983 * index for index in vector[1]], vector[2]),
        )
        for i, label, vector in make_sparse_rows(rng, 1000, 300)[:320]
    ]
    return rows + [
        (301 + i, 1.0, vector)
        for i, vector in enumerate(edge_case_sparse_vectors(size))
    ]


def wide_weights(rng):
    max_index = (1 << 30) - 1
    terms = [
        (max_index - 999_983 * int(i), rng.normal()) for i in rng.zipf(1.3, 200) % 1000
    ]
    terms += [
        (-1, 9.0),
        (-1, 0.5),
        (7, 0.0),
        (8, 2.0),
        (None, 1.0),
        (-2, 1.0),
        (1 << 40, 1.0),
    ]
    terms += [(index, invalid) for index in (-1, 8, 9) for invalid in INVALID_NUMBERS]
    return [(i, *term) for i, term in enumerate(terms)]


def mixed_examples(rng):
    dense = [rng.normal(0, 0.3, length).tolist() for length in (*[48] * 30, 47, 49, 0)]
    dense += [[0.5] * 47 + [invalid] for invalid in INVALID_NUMBERS]
    rows = [(1000 + i, 0.5, (48, None, values)) for i, values in enumerate(dense)]
    return make_sparse_rows(rng, 48, 100) + rows + [(2000, 0.5, (47, None, dense[0]))]


def embeddings(rng):
    centers = rng.normal(0, 0.1, (5, 64))
    rows = [
        (i, rng.normal(centers[i % 5], 0.1).tolist(), i % 5 - 1) for i in range(120)
    ]
    vectors = [
        None,
        [],
        [0.5] * 63,
        *([0.5] * 63 + [invalid] for invalid in INVALID_NUMBERS),
    ]
    return (
        rows
        + [(200 + i, x, 1) for i, x in enumerate(vectors)]
        + [(300, rows[0][1], None)]
    )


def weight_vectors(rng):
    start_times = [random_timestamp(rng) for _ in range(90)] + [
        DST_GAP_TIMESTAMP,
        datetime(2025, 3, 7),
    ] * 2
    models = [
        (start_time, rng.normal(0, 0.3, 20).tolist(), 0.2) for start_time in start_times
    ]
    models += [(random_timestamp(rng), [0.05, 0.1, k / 100], 2.0) for k in (1, 2, 1)]
    models += [(random_timestamp(rng), rng.normal(0, 0.3, 65536).tolist(), -0.5)]
    for width in (3, 20, 65536):
        models += [
            (DST_GAP_TIMESTAMP, [0.0] * (width - 1) + [invalid], 0.0)
            for invalid in (None, NAN, -INF)
        ]
        models += [(DST_GAP_TIMESTAMP, [0.0] * width, None)]
    models += [(DST_GAP_TIMESTAMP, weights, 0.0) for weights in (None, [], [0.0] * 21)]
    return [(i, *model) for i, model in enumerate(models)]


def solver_settings(rng):
    settings = [
        (None, None, None, None, None, None, None),
        ("l1", 0.05, 0.2, "constant", None, 50, 0.01),
        ("l2", 0.5, 0.2, "power", -0.5, 7, 0.0),
        ("none", 0.0, 2.0, "constant", None, 5, -1.0),
        ("L1", None, None, None, None, None, None),
        ("", None, None, None, None, None, None),
        (None, None, None, "cosine", None, None, None),
        (None, -0.1, None, None, None, None, None),
        (None, None, 0.0, None, None, None, None),
        (None, None, None, "constant", NAN, None, None),
        (None, None, None, None, None, 0, None),
        (None, None, None, None, None, None, INF),
    ]
    return [(i, *setting) for i, setting in enumerate(settings)]


def text_lines(rng):
    lines = [
        *with_duplicates([random_sentence(rng) for _ in range(600)]),
        *EDGE_CASE_LINES,
    ]
    rows = [
        (i % 9, i + 1, 0 if i % 3 == 0 else i % 9, date(2025, 3, 1 + i % 9), line)
        for i, line in enumerate(lines)
    ]
    return rows + [
        (20, 1, 20, date(2025, 4, 1), "--"),
        (21, 1, 21, date(1969, 1, 1), "b a"),
    ]


def labeled_lines(rng):
    word_weights = rng.normal(0, 0.5, 30)
    rows = []
    for i in range(-20, 1500):
        line = random_sentence(rng)
        rating = 3 + sum(
            word_weights[rank] for rank in range(30) if f"w{rank}" in line.split()
        )
        rows.append((i, round(2 * float(rating)) / 2, line))
    rows += [(2000 + i, 3.0, line) for i, line in enumerate(EDGE_CASE_LINES * 5)]
    return rows + [
        (3000 + i, label, "unrated " * 9) for i, label in enumerate(INVALID_NUMBERS * 2)
    ]


def stream_lines(rng):
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    delays = (
        hour / 2,
        hour / 9,
        0 * hour,
        hour,
        hour + microsecond,
        -microsecond,
        40 * hour,
    )
    rows = []
    for i, line in enumerate(
        [*(random_sentence(rng) for _ in range(600)), *EDGE_CASE_LINES]
    ):
        boundary_time = DST_GAP_TIMESTAMP if i % 100 == 0 else datetime(2025, 3, 7)
        received_at = random_timestamp(rng) if i % 50 else boundary_time
        sent_at = received_at - delays[i % 7] if i % 40 != 39 else None
        rows.append((i, 0 if i % 3 == 0 else i % 13, sent_at, received_at, line))
    rows += [(*row[:3], row[3] + 500 * hour, row[4]) for row in rows[:20]]
    rows += [
        (1, 1, None, DST_GAP_TIMESTAMP, rows[1][-1].upper()),
        (900, 77, None, DST_GAP_TIMESTAMP, None),
    ]
    return with_duplicates(rows)


TABLE_GENERATORS = (
    *(
        ad_csv_lines,
        ad_reports,
        ad_corrections,
        dense_examples,
        sparse_examples,
        mixed_examples,
    ),
    *(
        embeddings,
        weight_vectors,
        solver_settings,
        text_lines,
        labeled_lines,
        stream_lines,
    ),
    *(wide_examples, wide_weights),
)

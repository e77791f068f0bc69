"""Tests for the compression-based toxicity classifier on unseen texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from slopeworks.llm import jobs
from slopeworks.llm.toxicity import (
    LOWEST_GAIN,
    fit_toxicity,
    compute_window_gains,
    with_toxicity,
    encode_words,
)
from slopeworks.llm.words import ALPHANUMERIC, Words
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import (
    make_documents,
    random_toxic_text,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows, write_rows

LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(random_text(30 + n, n, 500), 0) for n in range(300)]
    rows += [(random_toxic_text(30 + 5 * n, -n), 1) for n in range(60)]
    rows += [(None, 1), ("", 1), ("!!", 1), ("grub zog", None), ("grub zog", 7)] + rows[
        :1
    ] * 200
    return fit_toxicity(
        create_literal_df(spark, rows, LABELLED_SCHEMA), sample_rows=200
    )


def test_classifies_unseen_texts(model):
    assert (
        model.scores(
            pa.array([random_toxic_text(20 * n, n) for n in range(1, 50)])
        ).min()
        > 0.5
    )
    assert (
        model.scores(
            pa.array([random_text(n * n, 1000 + n, 500) for n in range(1, 50)])
        ).max()
        < 0.5
    )


def test_only_toxic_window_has_high_compression_gain(model):
    words = Words.of(pa.array(["fine " * 20 + "SNARFLE!" + " fine" * 20]), ALPHANUMERIC)
    (gains,) = compute_window_gains(model.dictionaries, encode_words(words))
    assert [int(gain) + LOWEST_GAIN >= 3 for gain in gains] == [False, True, False]


def test_edge_case_rows_and_toxic_suffix_requiring_full_scan(spark, model):
    long_text = random_text(300_000, 0, 500)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} {random_toxic_text(300_000, 1)}"),
    ]
    docs += [(None, random_toxic_text(99, 2))] * 2
    actual = collect_sorted_rows(
        with_toxicity(make_documents(spark, docs), model).drop("text")
    )
    assert actual[0] == actual[1] and actual[2:5] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert [score >= 0.5 for _, score in actual] == [
        True,
        True,
        False,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("rows", [[], [("a b", 0)], [("a b", 1), ("?", 0)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, rows):
    model = fit_toxicity(create_literal_df(spark, rows, LABELLED_SCHEMA))
    assert model.scores(pa.array(["a b", ""])).tolist() == [0, 0]


def test_one_example_per_class_produces_valid_probabilities(spark):
    model = fit_toxicity(
        create_literal_df(spark, [("a b", 0), ("c", 1)], LABELLED_SCHEMA)
    )
    assert 0 < model.scores(pa.array(["c"]))[0] < 1


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_corpus(spark, data_root):
    labels = dict(read_table_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(pairs).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (doc_id, quality, toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in labels
    ]
    write_rows(tmp_path / "labels.parquet", flipped_labels, jobs.SCHEMAS["labels"])
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    before, after = (
        collect_sorted_rows(jobs.toxicity_scores(spark, str(path)))
        for path in (data_dir, tmp_path)
    )
    assert before == after

"""Calculations handed in by the caller, random columns, numbered lines and snapshots."""

from __future__ import annotations

import os
import re
import subprocess
import sys
import tempfile

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tafelwerk.operators.udf import Aggregate, merge_aggregate, split_rows
from tafelwerk.plans import rules
from tafelwerk.sources.delimited import load_snapshot, numbered_lines, save_snapshot


def test_callers_aggregate_over_many_states(spark):
    rows = [(None if i % 7 == 0 else i % 5, None if i % 11 == 0 else float(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(20)
    spread = Aggregate(None, lambda s, v: (min(v), max(v)), lambda a, b: (min(a[0], b[0]), max(a[1], b[1])),
                       lambda s: s[1] - s[0])
    got = {r.k: r.out for r in merge_aggregate(df, "k", "v", spread, "out").collect()}
    values = lambda k: [v for own, v in rows if own == k and v is not None]
    assert got == {k: max(values(k)) - min(values(k)) for k in {k for k, _ in rows}}


def test_sentences():
    text = " Hi there! Price: 3.50 ... (ok?) \n\n - \t Wirklich?! Ja_nein"
    assert list(rules.sentences(text)) == [
        ("Hi there!", 2), ("Price: 3.50 ...", 3), ("(ok?) \n\n - \t Wirklich?!", 2), ("Ja_nein", 2)]


def test_rule_with_no_or_many_rows(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (3, "")], "id int, t string")
    got = split_rows(df, "t", lambda t: ((x,) for x in t.split(",") if x), "x string").select("id", "part_no", "x")
    assert sorted(map(tuple, got.collect())) == [(1, 1, "a"), (1, 2, "b")]


def test_random_columns_follow_their_distributions(spark, sf001):
    df = rules.seeded_random_columns(spark, sf001)
    x = df.toPandas().sort_values("customer_id")
    again = df.repartition(7).filter("customer_id % 2 = 0").toPandas().sort_values("customer_id")
    assert again.equals(x[x.customer_id % 2 == 0]) or np.allclose(again, x[x.customer_id % 2 == 0])
    n = len(x)
    parts = np.array([x.uniform, x.std_normal, x.normal - 3, np.log(x.log_normal) - 3,
                      (x.visits_jittered - x.visits) / 0.6 + 0.5])
    rng = np.random.default_rng(0)
    for part, drawn in zip(parts, [rng.random, *[rng.standard_normal] * 3, rng.random]):
        wanted = np.sort(drawn(400_000))
        share = np.searchsorted(wanted, np.sort(part)) / len(wanted)
        assert np.abs(share - np.arange(n) / n).max() < 2.5 / np.sqrt(n)
    assert np.abs(np.corrcoef(parts) - np.eye(5)).max() < 5 / np.sqrt(n)


def test_line_numbers_of_split_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = ["a\r\nb\r\n\r\n c \rd\n" * 3000, "  é\n\x0b\n", "last"]
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = numbered_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wanted = re.split("\r\n|\r|\n", "".join(texts))
    assert [tuple(r) for r in got] == list(enumerate(wanted, 1))


def test_notes_as_numbered_lines(spark, odd):
    got = rules.number_text_lines(spark, odd).orderBy("line_no").collect()
    notes = duckdb.sql("SELECT DISTINCT ON (note_id) note_id, note "
                       f"FROM '{odd}/contact_notes.parquet' ORDER BY note_id").fetchall()
    wanted = re.split("\r\n|\r|\n", "".join(note + "\n" for _, note in notes if note is not None))[:-1]
    assert [tuple(r) for r in got] == list(enumerate(wanted, 1))


def test_snapshot_is_replaced_as_a_whole(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    one, two = spark.range(3), spark.range(5)
    save_snapshot({"a": one, "b": one}, root, "s")
    save_snapshot({"b": two, "c": one}, root, "s")
    assert {name: df.count() for name, df in load_snapshot(spark, root, "s").items()} == {"b": 5, "c": 3}
    broken = two.select(F.raise_error(F.lit("made up for the test")).alias("x"))
    try:
        save_snapshot({"a": one, "b": broken}, root, "s")
    except Exception:
        pass
    assert set(load_snapshot(spark, root, "s")) == {"b", "c"}


def test_checkpoints_without_a_configured_folder():
    """A session of an empty Spark configuration gets a folder of its own."""
    code = ("from tafelwerk.session import *; s = build_session('local[1]'); "
            "assert materialize(s.range(3)).count() == 3; assert scratch_path(s, 'x')")
    env = {**os.environ, "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="conf-")}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=200)

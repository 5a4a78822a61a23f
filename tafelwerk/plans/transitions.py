"""Jobs over the logged steps of stock-ordering episodes.

Each row is one (state, action, reward, next_state, done) step. Repeats share
a ``transition_id`` and count once; some episodes were cut off and never
logged a ``done`` step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.sources.tables import read_table


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transitions").dropDuplicates(["transition_id"])


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reward, length and completion of every episode."""
    t = transitions(spark, data_dir)
    return t.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("reward").alias("total_reward"),
        F.count_if(F.col("reward").isNull()).alias("missing_rewards"),
        F.max("done").alias("ended"), F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative reward along each episode (step, then transition_id).

    Rewards are first summed per (episode, step); running totals over steps
    use the bucketed prefix sums, so even one very long episode is split over
    many tasks; within a step the few rows are ordered by transition_id."""
    t = transitions(spark, data_dir).withColumn("r", F.coalesce("reward", F.lit(0.0)))
    steps = t.groupBy("episode_id", "step").agg(F.sum("r").alias("step_reward"))
    before = prefix_totals(steps, ["episode_id"], "step", ["step_reward"]).select(
        "episode_id", "step", F.col("step_reward_before").alias("_before"))
    within = Window.partitionBy("episode_id", "step").orderBy("transition_id").rowsBetween(
        Window.unboundedPreceding, 0)
    x = t.join(before, ["episode_id", "step"])
    return x.select("transition_id", "episode_id", "step",
                    (F.col("_before") + F.sum("r").over(within)).alias("cum_reward"))


MAX_MODEL_ROWS = 1_000_000


def offline_q_learning(spark: SparkSession, data_dir: str, iterations: int = 200,
                       alpha: float = 0.1, gamma: float = 0.9) -> DataFrame:
    """Action values and greedy policy learned from the logged transitions by
    batch value iteration.

    Spark aggregates the whole log once into a model table: per (state,
    action) the transition count and reward sum, and per non-terminal
    (state, action, next_state) the transition count. That table is bounded
    by the state and action spaces, not by the log (its size is checked), so
    the 200 sequential sweeps run over it in a single vectorised task.
    """
    t = transitions(spark, data_dir).where(F.col("reward").isNotNull())
    sa = t.groupBy("state", "action").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("reward").alias("sum_r"))
    nxt = (t.where(~F.col("done")).groupBy("state", "action", "next_state")
           .agg(F.count(F.lit(1)).alias("c")))
    model = (sa.select("state", "action", "n", "sum_r", F.lit(None).cast("int").alias("next_state"),
                       F.lit(None).cast("bigint").alias("c"))
             .unionByName(nxt.select("state", "action", F.lit(None).cast("bigint").alias("n"),
                                     F.lit(None).cast("double").alias("sum_r"), "next_state", "c")))
    size = model.count()
    if size > MAX_MODEL_ROWS:
        raise ValueError(f"state-action model has {size} rows; too large for one task")

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        heads = pdf[pdf["next_state"].isna()].sort_values(["state", "action"]).reset_index(drop=True)
        edges = pdf[pdf["next_state"].notna()]
        index = {(int(s), int(a)): k for k, (s, a) in enumerate(zip(heads["state"], heads["action"]))}
        states = heads["state"].to_numpy(dtype=np.int64)
        n = heads["n"].to_numpy(dtype=np.float64)
        sum_r = heads["sum_r"].to_numpy(dtype=np.float64)
        src = np.array([index[(int(s), int(a))] for s, a in zip(edges["state"], edges["action"])],
                       dtype=np.int64)
        dst = edges["next_state"].to_numpy(dtype=np.int64)
        cnt = edges["c"].to_numpy(dtype=np.float64)
        q = np.zeros(len(heads))
        top = int(max(states.max(initial=0), dst.max(initial=0))) + 1
        for _ in range(iterations):
            v = np.full(top, -np.inf)
            np.maximum.at(v, states, q)
            v[np.isinf(v)] = 0.0
            future = np.bincount(src, weights=cnt * v[dst], minlength=len(q))
            q = q + alpha * ((sum_r + gamma * future) / n - q)
        out = heads[["state", "action"]].copy()
        out["n"] = n.astype(np.int64)
        out["q"] = q
        best = out.sort_values(["state", "q", "action"], ascending=[True, False, True])
        out["greedy"] = False
        out.loc[best.groupby("state").head(1).index, "greedy"] = True
        return out

    schema = "state int, action int, n bigint, q double, greedy boolean"
    return model.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        lambda pdf: sweep(pdf.drop(columns=["_all"])), schema)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

EPISODE_RETURNS_SQL = """
WITH t AS (SELECT DISTINCT ON (transition_id) * FROM transitions)
SELECT episode_id, count(*) AS steps, sum(reward) AS total_reward,
       count(*) FILTER (WHERE reward IS NULL) AS missing_rewards, bool_or(done) AS ended,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM t GROUP BY episode_id
"""

RUNNING_SUM_SQL = """
WITH t AS (SELECT DISTINCT ON (transition_id) * FROM transitions)
SELECT transition_id, episode_id, step,
       sum(coalesce(reward, 0.0)) OVER (PARTITION BY episode_id ORDER BY step, transition_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_reward
FROM t
"""

"""Mixing of corpus sources to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic (a cell) are raked until
each margin has its target shares. Documents are then sampled with the probability that
gives every cell its share of the token budget.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.llm.frames import broadcast_if_small
from tafelwerk.llm.topics import topic_labels
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Exponent that lowers the share of large levels in favour of small ones.
DAMPING = 0.7
#: Share of all tokens that a sample holds.
BUDGET = 0.5
#: Raking ends when no margin total is off its target by more than this share, or after
#: these rounds if the targets contradict each other.
TOLERANCE, ROUNDS = 1e-3, 30
#: Cells that one task rakes.
TASK_CELLS = 200_000
#: White space, and letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACE = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNSPACED = (r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}")
TOKEN = f"[^{SPACE}{UNSPACED}]+|[{UNSPACED}]"


def packed(cells: DataFrame) -> DataFrame:
    """A checkpointed table in as many partitions as it needs. What fits one partition is then
    grouped and joined without a shuffle."""
    return cells.coalesce(1 + cells.count() // TASK_CELLS)


def damped_targets(cells: DataFrame, margin: str, exponent: float = DAMPING) -> DataFrame:
    """``level`` and ``target`` shares of a margin: its token shares to the power ``exponent``."""
    levels = cells.groupBy(F.struct(margin).alias("level")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("size"))
    total = levels.agg(F.sum("size").alias("total"))
    return levels.crossJoin(F.broadcast(total)).select("level", (F.col("size") / F.col("total")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a column ``share`` whose totals over each margin are its targets.

    ``targets`` maps a column of ``cells`` to a table of ``level`` (a struct of that column)
    and ``target``. Cells of a level without a target are left out. Null is a level too.
    A step needs no join: each level's cells, not documents, are summed beside the cells.
    """
    cells = cells.withColumn("share", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        wanted = target.withColumnRenamed("target", f"target_{margin}")
        cells = cells.withColumn("level", F.struct(margin)).join(wanted, "level").drop("level")
    cells = packed(materialize(cells))
    for _ in range(ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin in targets:
            total = F.sum("share").over(Window.partitionBy(margin))
            cells = cells.withColumn("factor", F.col(f"target_{margin}") / total).withColumns({
                "share": F.col("share") * F.col("factor"),
                "off": F.greatest("off", F.abs(F.col("factor") - 1))})
        cells = packed(materialize(cells.drop("factor")))
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.drop("off", *(f"target_{margin}" for margin in targets))


def cell_probabilities(raked: DataFrame, budget: float = BUDGET) -> DataFrame:
    """``raked`` with ``probability``: a cell's share of ``budget`` times all tokens, over the
    tokens that it has. Cells that have too few are taken whole, and the others make up
    for them in proportion to their shares."""
    wanted = budget * (raked.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = 0.0, F.lit(False)
    while True:
        taken, share = raked.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("share")))).first()
        grown = (wanted - (taken or 0)) / share if share else scale
        if grown <= scale * (1 + 1e-9):
            return raked.withColumn("probability", F.least(F.lit(1.0), F.col("share") * grown / F.col("tokens")))
        scale, whole = grown, F.col("share") * F.lit(grown) >= F.col("tokens")


def sample_mixture(docs: DataFrame, margins: list[str], tokens_col: str, id_col: str = "doc_id",
                   exponent: float = DAMPING, budget: float = BUDGET, seed: int = 5) -> DataFrame:
    """A sample of ``docs`` whose tokens have the damped share of every margin level.

    Adds ``probability``, the chance that the document had (its inverse weighs it back).
    The choice depends on the id and ``seed`` alone, so reruns agree; rows that repeat an
    id are kept or left together. Documents without tokens are left out. Null is a level
    like any other.
    """
    cells = packed(materialize(docs.groupBy(*margins).agg(F.sum(tokens_col).alias("tokens")).filter("tokens > 0")))
    raked = rake(cells, {m: damped_targets(cells, m, exponent) for m in margins})
    cell = max([*docs.columns, "cell"], key=len) + "_"    # no column of the caller has this name
    chances = materialize(cell_probabilities(raked, budget).select(F.struct(*margins).alias(cell), "probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / float(1 << 53)
    return (docs.drop("probability").withColumn(cell, F.struct(*margins))
            .join(broadcast_if_small(chances, 200), cell)
            .filter((F.col(tokens_col) > 0) & (draw < F.col("probability"))).drop(cell))


def count_tokens(texts: pa.Array) -> pa.Array:
    """Runs of characters between white space, and every single character of scripts that put no
    blanks between words; 0 for a null or empty text."""
    return pc.fill_null(pc.count_substring_regex(texts, TOKEN), 0).cast(pa.int64())


def token_count(text: Column) -> Column:
    return F.arrow_udf(count_tokens, "long")(text)


def with_topics_and_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, in place of a column of this name, and ``topic``: from the words,
    found in the same pass over the texts, if there is no such column."""
    if "topic" in docs.columns:
        return docs.withColumn("n_tokens", token_count(F.col("text")))
    topics = topic_labels(docs)

    def label(langs: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([topics(langs, texts), count_tokens(texts)], ["topic", "n_tokens"])

    found = F.arrow_udf(label, "topic string, n_tokens long")(F.col("lang"), F.col("text"))
    return docs.withColumns({"topic": found["topic"], "n_tokens": found["n_tokens"]})


def mix_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sample of ``docs`` raked by source, language and topic. Adds ``n_tokens`` and ``probability``
    in place of columns of these names, and ``topic`` from the words if there is no such column.
    Only ``columns`` of the documents, or all, are written on the way and returned."""
    labelled = with_topics_and_tokens(docs)
    margins = ["source", "lang", "topic"]
    kept = labelled.columns if columns is None else dict.fromkeys([*columns, *margins, "n_tokens"])
    return sample_mixture(materialize(labelled.select(*kept)), margins, "n_tokens")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled documents with their cell and probability."""
    return mix_documents(read_table(spark, data_dir, "documents"), ["doc_id"])

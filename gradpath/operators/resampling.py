"""How often each run of a training job would win if other students had been drawn.

A redraw gives every student a weight: how often they are drawn with
replacement.  Weights are independent Poisson numbers of mean 1, hashed from
student and redraw, so no task needs to know how many students there are and
all runs of a job see the same students.  F1 depends on the shares of the
drawn students alone, so the total, which varies a little, doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 1000
SLICES = 8  # tasks that share the rows of one run, however many it has
ROWS_AT_ONCE = 1000

# Weight of each 16-bit hash: k for a share of 1 / (e k!) of them.
_WEIGHTS = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(12)]), np.arange(65536) / 65536, side="right")


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, equal ones alike."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def redraw_weights(students: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """(students, redraws + 1) weights; the first column holds ones, for the rows as they stand."""
    streams = _mixed(np.arange(redraws + 1, dtype=np.uint64) + np.uint64(seed << 32))
    weights = _WEIGHTS[_mixed(_mixed(students.astype(np.uint64))[:, None] + streams) >> np.uint64(48)]
    weights[:, 0] = 1
    return weights


def redrawn_f1(rows: DataFrame, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """(run_id, redraw, f1) for each redraw from 1 and, as redraw 0, for the rows as they stand.

    ``rows`` has run_id, student_id, label and prediction; repeated rows count
    once.  A run without a placed student, true or predicted, has F1 0.
    """
    once = (
        rows.withColumn("slice", F.pmod("student_id", F.lit(SLICES))).repartition("run_id", "slice")
        .groupBy("run_id", "slice", "student_id").agg(F.min(F.struct("label", "prediction")).alias("row"))
        .select("run_id", "student_id", ((F.col("row.label") == 1) & (F.col("row.prediction") == 1)).cast("long").alias("hits"),
                ((F.col("row.label") == 1).cast("long") + (F.col("row.prediction") == 1).cast("long")).alias("marks"))
        .fillna(0).sortWithinPartitions("run_id")
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, totals = None, np.zeros((2, redraws + 1), dtype=np.int64)

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([run], pa.string()), pa.array([totals[0]]), pa.array([totals[1]])], ["run_id", "hits", "marks"])

        for batch in batches:
            codes = batch.column("run_id").dictionary_encode()
            students, counts = batch.column("student_id").to_numpy(), np.stack([batch.column(k).to_numpy() for k in ("hits", "marks")])
            ends = np.append(np.flatnonzero(np.diff(codes.indices.to_numpy())) + 1, batch.num_rows)
            for start, end in zip(np.append(0, ends[:-1]), ends):
                name = batch.column("run_id")[int(start)].as_py()
                if name != run:
                    if run is not None:
                        yield finished()
                    run, totals = name, np.zeros_like(totals)
                for at in range(start, end, ROWS_AT_ONCE):
                    part = slice(at, min(at + ROWS_AT_ONCE, end))
                    totals += counts[:, part] @ redraw_weights(students[part], redraws, seed)
        if run is not None:
            yield finished()

    drawn = once.where("run_id is not null and student_id is not null").mapInArrow(
        sums, "run_id string, hits array<long>, marks array<long>")
    return (
        drawn.select("run_id", F.posexplode(F.arrays_zip("hits", "marks")).alias("redraw", "sums"))
        .groupBy("run_id", "redraw").agg(F.sum("sums.hits").alias("hits"), F.sum("sums.marks").alias("marks"))
        .select("run_id", "redraw", F.coalesce(F.try_divide(2.0 * F.col("hits"), F.col("marks")), F.lit(0.0)).alias("f1"))
    )


def win_shares(rows: DataFrame, runs: DataFrame, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """Per run its F1, the share of redraws that it wins in its job, and the middle 95% of its redrawn F1.

    ``runs`` has run_id, training_job_id and start_time; repeated runs count
    once and runs without rows are left out.  The greatest F1 wins, ties go to
    the earlier start and then to the smaller run_id.
    """
    runs = runs.groupBy("run_id").agg(F.min(F.struct("start_time", "training_job_id")).alias("run")).select(
        "run_id", "run.training_job_id", "run.start_time")
    scores = redrawn_f1(rows.join(runs.select("run_id"), "run_id", "left_semi"), redraws, seed).join(runs, "run_id")
    order = F.struct((-F.col("f1")).alias("f1"), F.col("start_time").isNull().alias("unknown"), "start_time", "run_id")
    wins = (
        scores.where("redraw > 0").groupBy("training_job_id", "redraw").agg(F.min(order).alias("first"))
        .groupBy(F.col("first.run_id").alias("run_id")).agg(F.count("*").alias("wins"))
    )
    redrawn = F.when(F.col("redraw") > 0, F.col("f1"))
    return (
        scores.groupBy("training_job_id", "run_id")
        .agg(F.max(F.when(F.col("redraw") == 0, F.col("f1"))).alias("f1"), F.percentile(redrawn, F.array(F.lit(0.025), F.lit(0.975))).alias("middle"))
        .join(wins, "run_id", "left")
        .select("training_job_id", "run_id", "f1", (F.coalesce("wins", F.lit(0)) / F.lit(float(redraws))).alias("win_share"),
                F.col("middle")[0].alias("f1_low"), F.col("middle")[1].alias("f1_high"))
    )

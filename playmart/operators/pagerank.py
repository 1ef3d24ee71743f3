"""Weighted PageRank, iterated to convergence."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import cached, union_all
from playmart.operators.joins import skew_aware_join
from playmart.scratch import checkpoint, materialize
from playmart.session import get_shuffle_partitions, clone_session

MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 2_000_000
STEPS_PER_BLOCK = 6
BLOCK_HISTORY_SIZE = 6
MAX_BLOCKS = 200


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    Scores sum to 1, and dangling nodes distribute their score uniformly. Since that only scales all
    scores by the same factor, the job solves ``x = 1 + damping * inflow(x)`` and normalizes once at the end.

    Power iteration converges slowly when a few nodes link only to each other. So after each block of
    iterations, recent block results are combined to minimize the residual (Anderson acceleration),
    which roughly halves the iteration count. Iteration stops when no score's relative change over a
    whole block exceeds ``tolerance``.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("source", "target", "weight"))
    num_edges = edges.count()
    if num_edges == 0:
        return edges.selectExpr("source AS node", "1D AS score")
    num_tasks = min(
        get_shuffle_partitions(spark),
        _tasks_per_step(num_edges, spark.sparkContext.defaultParallelism),
    )
    nodes, links = _prepare_graph(edges, damping, num_edges / num_tasks)

    # Every iteration has the same, already balanced plan, so adaptive query execution would only add overhead.
    loop_session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        },
    )
    keys = ["sender"] if nodes.filter("slices > 1").isEmpty() else ["sender", "slice"]
    with cached(
        materialize(links, loop_session).repartition(*keys)
    ) as partitioned_links:
        scores = materialize(_solve(partitioned_links, keys, tolerance), spark)
    normalized_score = F.col("score") / scores.agg(F.sum("score")).scalar()
    return scores.join(nodes.hint("merge"), "id").select(
        "node", normalized_score.alias("score")
    )


def _tasks_per_step(num_edges: int, num_cores: int) -> int:
    """Return the task count for the fewest full waves that fit the edges, since each task adds driver overhead."""
    waves = math.ceil(num_edges / (num_cores * MAX_EDGES_PER_TASK))
    return min(waves * num_cores, math.ceil(num_edges / MIN_EDGES_PER_TASK))


def _prepare_graph(
    edges: DataFrame, damping: float, edges_per_task: float
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with a numeric ``id``, and the links that pass a ``share`` of a ``sender``'s score to an ``id``.

    The outgoing edges of a node whose out-degree exceeds ``edges_per_task`` are salted across several buckets.
    Every node also gets a zero-weight self-loop, which carries it and its bucket count through each iteration.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    num_buckets = F.greatest(
        F.ceil(F.count("weight") / edges_per_task).cast("int"), F.lit(1)
    )
    totals = endpoints.groupBy("node").agg(
        F.sum("weight").alias("total"), num_buckets.alias("slices")
    )
    nodes = materialize(totals.withColumn("id", F.monotonically_increasing_id()))

    indexed_edges = skew_aware_join(
        edges,
        nodes.selectExpr("node AS source", "id AS sender", "total", "slices"),
        ["source"],
    )
    indexed_edges = skew_aware_join(
        indexed_edges, nodes.selectExpr("node AS target", "id"), ["target"], like=edges
    )
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    weighted_links = indexed_edges.select(
        "sender", F.pmod(F.hash("id"), "slices").alias("slice"), "id", share
    )
    self_loops = nodes.selectExpr(
        "id AS sender", "0 AS slice", "id", "0D AS share", "slices"
    )
    return nodes, union_all([weighted_links, self_loops])


def _solve(links: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """Return each id's unnormalized score. ``links`` is already partitioned by ``keys`` and is never reshuffled."""
    state = links.filter("slices IS NOT NULL").selectExpr("id", "slices", "1D AS score")
    for block in range(MAX_BLOCKS):
        recent_blocks = range(max(0, block + 1 - BLOCK_HISTORY_SIZE), block + 1)
        result_columns, residual_columns = [f"result_{n}" for n in recent_blocks], [
            f"change_{n}" for n in recent_blocks
        ]
        latest = (
            _run_iteration_block(links, keys, state)
            .toDF("id", result_columns[-1])
            .join(state, "id")
        )
        latest = latest.withColumn(
            residual_columns[-1], F.col(result_columns[-1]) - F.col("score")
        )
        history = checkpoint(
            latest.select("id", "slices", *result_columns, *residual_columns)
        )

        weights, max_residual = _compute_mixing_weights(
            history, result_columns[-1], residual_columns
        )
        state = history.withColumn(
            "score",
            sum(weight * F.col(name) for weight, name in zip(weights, result_columns)),
        )
        if max_residual <= tolerance:
            return state.select("id", "score")
    raise RuntimeError(
        f"PageRank did not settle within {MAX_BLOCKS * STEPS_PER_BLOCK} steps"
    )


def _run_iteration_block(
    links: DataFrame, keys: list[str], state: DataFrame
) -> DataFrame:
    """Return the scores after a block of iterations, built as one SQL statement so it is analyzed only once."""
    explode_sql = (
        "explode(sequence(0, slices - 1)) AS slice, " if "slice" in keys else ""
    )
    scores_sql = "{state}"
    for _ in range(STEPS_PER_BLOCK):
        scores_sql = f"""(
            SELECT /*+ SHUFFLE_HASH(offers) */ id, max(slices) AS slices, 1 + sum(share * score) AS score
            FROM {{links}} LEFT JOIN (SELECT id AS sender, {explode_sql}score FROM {scores_sql}) offers
            USING ({", ".join(keys)}) GROUP BY id
        )"""
    return links.sparkSession.sql(
        f"SELECT id, score FROM {scores_sql}", links=links, state=state
    )


def _compute_mixing_weights(
    history: DataFrame, result_column: str, residual_columns: Sequence[str]
) -> tuple[list[float], float]:
    """Return weights summing to 1 that minimize the combined residual, and the last block's max relative residual."""
    scale = f"greatest(abs({result_column}), 1D)"
    inner_products = [
        f"sum({a} * {b} / {scale})" for a in residual_columns for b in residual_columns
    ]
    max_residual, *gram = history.selectExpr(
        f"max(abs({residual_columns[-1]}) / {scale})", *inner_products
    ).first()
    gram = np.reshape(gram, (len(residual_columns), len(residual_columns)))
    # The residuals differ by orders of magnitude, so normalize them to unit vectors before solving.
    norms = np.sqrt(np.diag(gram)) + 1e-50
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-12 * np.eye(len(residual_columns)),
            1 / norms,
        )
        / norms
    )
    return (weights / weights.sum()).tolist(), max_residual

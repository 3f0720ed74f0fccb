"""Ranking products in the graph of products viewed in the same session.

The weight w(a, b) of two products is the number of sessions in which both
were viewed, W(a) the sum of a's weights, N the number of products. The
ranks r solve

    r(b) = (1 - d) / N + d * sum over a with W(a) > 0 of r(a) w(a, b) / W(a)
                       + d * sum over a with W(a) = 0 of r(a) / N

No pair of products is ever formed: for a product vector u,

    sum over a of w(a, b) u(a) = sum over sessions s holding b of (U(s) - u(b))

with U(s) the sum of u over the session's products, so multiplying by the
weight matrix is one aggregation by session and one by product over the
(session, product) incidence table, however large a session is.

Products with W = 0 receive nothing but the uniform share c, so all of them
have rank c = ((1 - d) / N) / (1 - d * N0 / N), N0 being their number. For
the others, r = D^(1/2) y turns the equations into

    (I - d * D^(-1/2) w D^(-1/2)) y = c * D^(-1/2) 1

whose matrix is symmetric with eigenvalues in [1 - d, 1 + d]. Conjugate
gradients solve it in a few dozen steps where the power iteration would need
hundreds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schema import VIEW
from clickpulse.session import ensure_rdd_checkpoint_dir

DAMPING = 0.85


def session_incidence(events: DataFrame) -> DataFrame:
    """Distinct ``(user_session, product_id)`` pairs of the views."""
    views = events.where(
        (F.col("event_type") == VIEW) & F.col("product_id").isNotNull() & F.col("user_session").isNotNull()
    )
    return views.select("user_session", "product_id").distinct()


def product_weights(incidence: DataFrame) -> DataFrame:
    """Per product: ``sessions`` (sessions holding it and others) and ``weight`` W, the sum of its
    co-view weights: the sum over its sessions of (session size - 1)."""
    sizes = incidence.groupBy("user_session").agg(F.count(F.lit(1)).alias("size"))
    return (
        incidence.join(sizes, "user_session")
        .groupBy("product_id")
        .agg(F.count(F.when(F.col("size") > 1, 1)).alias("sessions"), F.sum(F.col("size") - 1).alias("weight"))
    )


def _hot_flags(incidence: DataFrame, key: str, rows: int, parts: int) -> DataFrame:
    """``key, <key>_hot`` for every key: hot when it holds more rows than an average
    partition. Hot keys number fewer than ``parts``."""
    counts = incidence.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, (F.col("n") > max(1, rows // parts)).alias(f"{key}_hot"))


def _salts(hot: F.Column, salts: int) -> F.Column:
    """All salt values for a hot key, salt 0 alone for the others."""
    return F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))


def numbered_sessions(incidence: DataFrame) -> DataFrame:
    """The incidence of sessions with several products, ``user_session`` being a number.

    Every step of the solver shuffles the sessions, so short keys count. A session with a
    single product passes nothing on.
    """
    sizes = incidence.groupBy("user_session").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    numbers = sizes.select("user_session", F.monotonically_increasing_id().alias("number")).checkpoint()
    return incidence.join(numbers, "user_session").select(F.col("number").alias("user_session"), "product_id")


class _CoviewOperator:
    """Applies A = I - d * D^(-1/2) w D^(-1/2) to a column of a product table.

    The incidence is kept twice, hash-partitioned by (product, salt) and by
    (session, salt). A product or session with more rows than an average
    partition is hot: its rows are spread over several salts by a hash of the
    other key, and the vector entry it joins with is repeated once per salt,
    so no task takes a hot product's or a crawler session's rows alone. The
    hot flags are fixed once, so a step adds no join for them.
    """

    def __init__(self, incidence: DataFrame, rows: int, nodes: DataFrame, parts: int, damping: float):
        self.salts = max(2, parts)
        product_hot = _hot_flags(incidence, "product_id", rows, parts)
        session_hot = _hot_flags(incidence, "user_session", rows, parts)
        flagged = incidence.join(product_hot, "product_id").join(session_hot, "user_session")
        self.by_product = (
            flagged.select(
                "product_id",
                "user_session",
                "user_session_hot",
                F.when(F.col("product_id_hot"), F.pmod(F.hash("user_session"), F.lit(self.salts)))
                .otherwise(F.lit(0))
                .alias("salt"),
            )
            .repartition(parts, "product_id", "salt")
            .persist()
        )
        self.by_session = (
            flagged.select(
                "user_session",
                "product_id",
                F.when(F.col("user_session_hot"), F.pmod(F.hash("product_id"), F.lit(self.salts)))
                .otherwise(F.lit(0))
                .alias("salt"),
            )
            .repartition(parts, "user_session", "salt")
            .persist()
        )
        self.nodes = nodes.join(product_hot, "product_id").withColumnRenamed("product_id_hot", "hot")
        self.damping = damping

    def apply(self, vec: DataFrame, col: str, out: str) -> DataFrame:
        u = vec.select("product_id", (F.col(col) / F.sqrt("weight")).alias("u"), _salts(F.col("hot"), self.salts).alias("salt"))
        per_session = (
            self.by_product.join(u, ["product_id", "salt"])
            .groupBy("user_session", "user_session_hot")
            .agg(F.sum("u").alias("us"))
        )
        spread_sessions = per_session.select(
            "user_session", "us", _salts(F.col("user_session_hot"), self.salts).alias("salt")
        )
        inflow = (
            self.by_session.join(spread_sessions, ["user_session", "salt"])
            .groupBy("product_id")
            .agg(F.sum("us").alias("inflow"))
        )
        joined = vec.join(inflow, "product_id", "left")
        own = F.col("sessions") * F.col(col) / F.sqrt("weight")
        spread = (F.coalesce(F.col("inflow"), F.lit(0.0)) - own) / F.sqrt("weight")
        return joined.select(*vec.columns, (F.col(col) - self.damping * spread).alias(out))

    def release(self) -> None:
        self.by_product.unpersist()
        self.by_session.unpersist()


ROWS_PER_PARTITION = 2_000_000


def _partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for the incidence: about ``ROWS_PER_PARTITION`` rows each, at least
    the default parallelism."""
    return max(1, spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))


def coview_rank(
    spark: SparkSession,
    events: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
    partitions: int | None = None,
) -> DataFrame:
    """``product_id, rank``: PageRank of the co-view graph, ranks summing to 1.

    Conjugate gradients in the Chronopoulos-Gear form: one multiplication by
    the co-view matrix and one fused reduction (two dot products) per step.
    ``partitions`` defaults to about two million incidence rows per partition.
    Stops when the residual norm falls below ``tolerance`` times the norm of
    the right-hand side; raises an error if ``max_iterations`` steps don't get there. The incidence is hash-partitioned twice, by salted
    session and salted product keys, so the joins of every step need no
    shuffle of the incidence and hot keys are spread out. A step
    reads its input vector twice (for the multiplication and for the update),
    so the solver state is checkpointed to the shared checkpoint folder after
    every step: plans stay one step deep instead of doubling, and a lost
    executor costs one step at most.
    """
    ensure_rdd_checkpoint_dir(spark)
    incidence = session_incidence(events).checkpoint()
    nodes = product_weights(incidence).checkpoint()
    n, n_dangling, total_weight = nodes.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("weight") == 0, 1)), F.sum("weight")
    ).first()
    if not n:
        return nodes.select("product_id", F.lit(0.0).alias("rank"))
    c = ((1.0 - damping) / n) / (1.0 - damping * n_dangling / n)
    dangling = nodes.where(F.col("weight") == 0).select("product_id", F.lit(c).alias("rank"))
    if n_dangling == n:
        return dangling
    linked = numbered_sessions(incidence).checkpoint()
    rows = linked.count()
    n_parts = partitions or _partitions_for(spark, rows)
    op = _CoviewOperator(linked, rows, nodes, n_parts, damping)

    def dots(df: DataFrame):
        return df.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("w") * F.col("r"))).first()

    # Start from ranks proportional to the weights (the walk's stationary law).
    live = op.nodes.where(F.col("weight") > 0).repartition(n_parts, "product_id")
    start = live.select(
        "product_id",
        "sessions",
        "weight",
        "hot",
        (F.lit(c) / F.sqrt("weight")).alias("b"),
        (F.lit((1.0 - n_dangling * c) / total_weight) * F.sqrt("weight")).alias("y"),
    )
    residual = op.apply(start, "y", "ay").select(
        "product_id", "sessions", "weight", "hot", "b", "y", (F.col("b") - F.col("ay")).alias("r")
    )
    state = op.apply(residual, "r", "w").checkpoint()
    bb = state.agg(F.sum(F.col("b") * F.col("b"))).first()[0]
    gamma, delta = dots(state)
    # Nothing is left to solve if the start already is the solution, as for a single pair of products.
    alpha = gamma / delta if delta else 0.0
    state = state.select(
        "product_id", "sessions", "weight", "hot", "b", "y", "r", F.col("r").alias("p"), F.col("w").alias("s")
    )
    steps = 0
    while math.sqrt(gamma) > tolerance * math.sqrt(bb):
        if steps == max_iterations:
            raise RuntimeError(f"no solution after {steps} steps: relative residual {math.sqrt(gamma / bb):.1e}, wanted {tolerance:.1e}")
        steps += 1
        moved = state.select(
            "product_id",
            "sessions",
            "weight",
            "hot",
            "b",
            (F.col("y") + alpha * F.col("p")).alias("y"),
            (F.col("r") - alpha * F.col("s")).alias("r"),
            "p",
            "s",
        )
        with_w = op.apply(moved, "r", "w").checkpoint()
        gamma_next, delta = dots(with_w)
        beta = gamma_next / gamma
        alpha = gamma_next / (delta - beta * gamma_next / alpha)
        gamma = gamma_next
        state = with_w.select(
            "product_id",
            "sessions",
            "weight",
            "hot",
            "b",
            "y",
            "r",
            (F.col("r") + beta * F.col("p")).alias("p"),
            (F.col("w") + beta * F.col("s")).alias("s"),
        )
    ranks = state.select("product_id", (F.sqrt("weight") * F.col("y")).alias("rank")).unionByName(dangling)
    # The exact solution sums to 1; dividing by the sum removes rounding drift.
    total = ranks.agg(F.sum("rank")).first()[0]
    result = ranks.select("product_id", (F.col("rank") / F.lit(total)).alias("rank")).checkpoint()
    op.release()
    return result

"""Distinguish slow saved queries from users whose runs are slow regardless of the query.

The model is ``ln(1 + ms) = mean + query effect + user effect``, with a ridge penalty on the effects. It has
one coefficient per query and per user, too many for a solver that keeps them on one machine. Given the query
effects, each user effect has a closed form. That leaves one linear system in the query effects, which is solved
by the preconditioned conjugate gradient method with two joins per iteration.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log1p

from lagledger.files import TemporaryFolder
from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize, shared_folder
from lagledger.sources import Logs, Source

MAX_ITERATIONS = 500


def query_and_user_slowness(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 10.0,
    tolerance: float = 0.009,
) -> DataFrame:
    """Estimate a slowness ``factor`` for every saved query and every user; above 1 means slower than usual.

    The logarithm of each factor is guaranteed to be within ``tolerance`` of its exact value.
    """
    audit = Logs(spark, source).query_audit.dropna(subset=["query_id", "run_by"])
    pairs = materialize(
        audit.filter(col("time_to_finish") >= 0)
        .groupBy("query_id", "run_by")
        .agg(count("*").alias("rows"), F.sum(log1p("time_to_finish")).alias("total"))
    )
    (mean,) = pairs.agg(coalesce(F.sum("total") / F.sum("rows"), lit(0.0))).first()
    pairs = pairs.withColumn("excess", col("total") - col("rows") * mean)

    query_effects = _solve_query_effects(pairs, penalty, tolerance)
    with_query_effects = lookup(
        pairs, query_effects.select("query_id", "effect"), ["query_id"]
    )
    user_effects = _solve_user_effects(
        with_query_effects, col("excess") - col("rows") * col("effect"), penalty
    )
    factors = query_effects.select(
        lit("query"), "query_id", "log_rows", exp("effect")
    ).union(user_effects.select(lit("user"), "run_by", "user_rows", exp("user_effect")))
    return factors.toDF("kind", "id", "log_rows", "factor")


def _solve_user_effects(
    pairs: DataFrame, residual: Column, penalty: float
) -> DataFrame:
    """Compute the closed-form ridge estimate of each user's effect from the residual of each query-user pair."""
    return pairs.groupBy("run_by").agg(
        F.sum("rows").alias("user_rows"),
        (F.sum(residual) / (F.sum("rows") + penalty)).alias("user_effect"),
    )


def _solve_query_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "diagonal")
    )
    state = _init_solver_state(pairs, penalty).withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    scratch_dir = None
    for _ in range(MAX_ITERATIONS):
        previous_dir = scratch_dir
        scratch_dir = TemporaryFolder(shared_folder(pairs.sparkSession))
        state = materialize(
            _with_matrix_vector_product(state, pairs, penalty, scratch_dir), scratch_dir
        )
        if previous_dir:
            previous_dir.remove()
        stats = state.agg(
            # The inverse of the system matrix is non-negative, so this bounds the error of every effect.
            coalesce(F.max(F.abs(residual) / col("row_sum")), lit(0.0)).alias(
                "error_bound"
            ),
            F.sum(residual * residual / diagonal).alias("residual_norm"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * matvec / diagonal).alias("overlap"),
            F.sum(matvec * matvec / diagonal).alias("image_norm"),
        ).first()
        if stats.error_bound <= tolerance:
            return state
        step = stats.residual_norm / stats.curvature
        # Expand the next residual norm algebraically to avoid another pass over the data.
        next_norm = max(
            stats.residual_norm - 2 * step * stats.overlap + step**2 * stats.image_norm,
            0.0,
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        state = state.withColumn(
            "direction",
            residual / diagonal + next_norm / stats.residual_norm * direction,
        )
    raise ArithmeticError(
        f"the slowness factors did not come within {tolerance} in {MAX_ITERATIONS} steps"
    )


def _init_solver_state(pairs: DataFrame, penalty: float) -> DataFrame:
    """Compute each query's initial residual (the right-hand side), matrix diagonal entry and matrix row sum."""
    row_count = col("rows")
    user_share = row_count / (col("user_rows") + penalty)
    with_user_effects = lookup(
        pairs, _solve_user_effects(pairs, col("excess"), penalty), ["run_by"]
    )
    return materialize(
        with_user_effects.groupBy("query_id").agg(
            F.sum(row_count).alias("log_rows"),
            F.sum(col("excess") - row_count * col("user_effect")).alias("residual"),
            (penalty + F.sum(row_count * (1 - user_share))).alias("diagonal"),
            (penalty + penalty * F.sum(user_share)).alias("row_sum"),
        )
    )


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, penalty: float, scratch_dir: TemporaryFolder
) -> DataFrame:
    """Set ``image`` to the product of the system matrix and ``direction``."""
    with_direction = lookup(pairs, state.select("query_id", "direction"), ["query_id"])
    users = materialize(
        _solve_user_effects(with_direction, col("rows") * col("direction"), penalty),
        scratch_dir,
    )
    user_contributions = (
        lookup(pairs, users, ["run_by"])
        .groupBy("query_id")
        .agg(F.sum(col("rows") * col("user_effect")).alias("absorbed"))
    )
    matvec = (col("log_rows") + penalty) * col("direction") - col("absorbed")
    return (
        state.join(user_contributions, "query_id")
        .withColumn("image", matvec)
        .drop("absorbed")
    )

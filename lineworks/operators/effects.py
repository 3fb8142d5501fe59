"""A two-way additive model with a ridge penalty, for any number of levels.

The effects minimise `sum((value - row effect - column effect)^2) + sum(effect^2)` over the given cells.
MLlib's regressions hold all coefficients in a single vector; here they are stored as DataFrame rows,
because there is one per level and the number of levels grows with the data.

Given the column effects, each row effect is a regularized mean. Eliminating the row effects leaves a symmetric
linear system in the column effects, which the conjugate gradient method solves in about a dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.workspace import materialize, materialize_and_measure

# Every eigenvalue of the system is at least 1, so this tolerance also bounds the error in each effect.
RESIDUAL_TOLERANCE = 1e-9
MAX_PASSES = 1000


def fit_two_way_effects(cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit row and column effects. `cells_df` must be materialized, with one `row, column, value` record per cell.

    Returns `row, cells, effect` and `column, cells, effect`, where `cells` is the number of cells per level.
    """
    grouped_by_column = cells_df.join(_compute_row_effects(cells_df), "row").groupBy(
        "column"
    )
    residual = F.sum(F.col("value") - F.col("effect")).alias("residual")
    residuals_df = grouped_by_column.agg(F.count("*").alias("cells"), residual)
    column_effects_df = _solve_conjugate_gradient(cells_df, residuals_df).select(
        "column", "cells", "effect"
    )
    adjusted_df = cells_df.join(column_effects_df, "column").withColumn(
        "value", F.col("value") - F.col("effect")
    )
    return _compute_row_effects(adjusted_df), column_effects_df


def _compute_row_effects(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy("row").agg(
        F.count("*").alias("cells"),
        (F.sum("value") / (F.count("*") + 1)).alias("effect"),
    )


def _solve_conjugate_gradient(cells_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Solve for the column effects with the preconditioned conjugate gradient method.

    Uses the variant of Chronopoulos and Gear (1989), which needs one Spark job per iteration.
    """
    residual = F.col("residual")
    preconditioned_residual = F.col("search")
    matvec = F.col("image")
    state_df = materialize(
        state_df.withColumns(
            dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
        )
    )
    alpha = previous_gamma = None
    for _ in range(MAX_PASSES):
        state_df, dot_products = materialize_and_measure(
            _with_matrix_vector_product(
                cells_df, state_df.withColumn("search", residual / (F.col("cells") + 1))
            ),
            squared_residual=F.coalesce(F.sum(residual * residual), F.lit(0.0)),
            energy=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec * preconditioned_residual),
        )
        if dot_products["squared_residual"] <= RESIDUAL_TOLERANCE**2:
            return state_df
        gamma = dot_products["energy"]
        beta = gamma / previous_gamma if alpha else 0.0
        alpha = gamma / (
            dot_products["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        previous_gamma = gamma
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise ArithmeticError(f"The effects did not converge in {MAX_PASSES} passes.")


def _with_matrix_vector_product(cells_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and the `search` vector."""
    cell_keys_df = cells_df.select("row", "column")
    row_effects_df = _compute_row_effects(
        cell_keys_df.join(
            state_df.select("column", F.col("search").alias("value")), "column"
        )
    )
    row_effect_sums_df = (
        cell_keys_df.join(row_effects_df, "row")
        .groupBy("column")
        .agg(F.sum("effect").alias("absorbed"))
    )
    matvec = (F.col("cells") + 1) * F.col("search") - F.col("absorbed")
    return (
        state_df.join(row_effect_sums_df, "column")
        .withColumn("image", matvec)
        .drop("absorbed")
    )

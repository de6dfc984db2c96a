"""Linear and logistic regression for out-of-fold predictions, with the models of all folds fitted in the same scans."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
_MAX_NEWTON_STEPS = 200


def assign_fold(id_col: str) -> Column:
    """Assign a fold by hashing only the ID, so that no employee is in both the training and held-out sets."""
    return F.pmod(F.xxhash64(id_col), F.lit(NUM_FOLDS)).cast("int")


def build_measure_features(df: DataFrame, measures: Sequence[str]) -> list[str]:
    """Build SQL feature expressions for the measures, with scaling and knots estimated from `df`.

    Each measure gets a standardized linear term with nulls imputed as 0, so a plain linear fit is always possible.
    It also gets a piecewise linear term per tertile between the 1st and 99th percentiles, which captures nonlinearity
    and is robust to outliers, and an indicator for outliers and missing values.
    """
    stats_sql = "struct(avg(nvl({0}, 0)), stddev_pop(nvl({0}, 0)), approx_percentile({0}, array(0.01, 0.34, 0.66, 0.99)))"
    features = []
    for x, (mean, stddev, knots) in zip(
        measures, df.selectExpr(*map(stats_sql.format, measures)).first()
    ):
        if not stddev or stddev < 1e-12:
            continue
        features.append(f"((nvl({x}, 0) - {mean!r}D) / {stddev!r}D)")
        knot_range = knots[-1] - knots[0]
        is_inlier = (
            f"{x} BETWEEN {knots[0] - knot_range!r}D AND {knots[-1] + knot_range!r}D"
        )
        features.append(f"if({is_inlier}, 0, 1)")
        for low, high in pairwise(sorted(set(knots))):
            features.append(
                f"if({is_inlier}, least(greatest(({x} - {low!r}D) / {high - low!r}D, 0), 1) - 0.5D, 0)"
            )
    return features


def cross_fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    logistic: bool = False,
    ridge: float = 1.0,
) -> np.ndarray:
    """Return the intercept and coefficients for each `fold`, fitted on the other folds by Newton's method.

    `features` and `label` must be non-null SQL expressions. Least squares takes one scan and logistic regression
    takes several; each scan returns only the loss, gradient and Hessian of each model. Raises `ArithmeticError` if
    the fit does not converge.
    """
    design = df.selectExpr(
        "double(fold)",
        f"double({label})",
        "1D",
        *[f"double({feature})" for feature in features],
    )
    design = design.toDF(*[f"x{i}" for i in range(len(design.columns))])
    penalty = np.diag([1e-6] + [ridge] * len(features))
    weights = np.zeros((NUM_FOLDS, len(features) + 1))
    step = np.zeros_like(weights)
    best_loss = np.full(NUM_FOLDS, np.inf)
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights + step
        sums = _compute_hessian_and_gradient(design, candidate, logistic)
        loss = (
            sums[:, 0, -1] + np.einsum("fi,ij,fj->f", candidate, penalty, candidate) / 2
        )
        gradient = sums[:, :, -2] - candidate @ penalty
        newton_step = np.linalg.solve(sums[:, :, :-2] + penalty, gradient[..., None])[
            ..., 0
        ]
        # Backtracking line search: halve the step for any fold whose loss increased.
        improved = loss <= best_loss * (1 + 1e-9)
        weights[improved], best_loss[improved] = candidate[improved], loss[improved]
        step = np.where(improved[:, None], newton_step, step / 2)
        # Convergence is quadratic near the optimum, so the remaining error is about the square of the last step.
        if (
            not logistic
            or improved.all()
            and ((gradient * newton_step).sum(axis=1) < 1e-3 * (loss + 1)).all()
        ):
            return weights + step
    raise ArithmeticError(
        f"Logistic regression did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def linear_score(
    features: Sequence[str], weights: np.ndarray, fold_col: str = "fold"
) -> Column:
    """Return the linear predictor of the model that held out the fold in `fold_col`."""
    weights_sql = [
        ", ".join(f"{weight!r}D" for weight in column) for column in weights.T.tolist()
    ]
    return F.expr(
        " + ".join(
            f"array({column})[{fold_col}] * {x}"
            for column, x in zip(weights_sql, ["1D", *features])
        )
    )


def _compute_hessian_and_gradient(
    design: DataFrame, weights: np.ndarray, logistic: bool
) -> np.ndarray:
    shape = (*weights.shape, weights.shape[1] + 2)

    def sum_partition(batches):
        sums = np.zeros(shape)
        for batch in batches:
            fold, label, *columns = (column.to_numpy() for column in batch.columns)
            x = np.column_stack(columns)
            for held_out, coefficients in enumerate(weights):
                fitted = score = x @ coefficients
                variance = np.ones_like(score)
                loss = (label - score) ** 2 / 2
                if logistic:
                    fitted = (1 + np.tanh(score / 2)) / 2
                    variance = fitted * (1 - fitted)
                    loss = np.logaddexp(0, score) - label * score
                terms = (
                    np.column_stack([x * variance[:, None], label - fitted, loss])
                    * (fold != held_out)[:, None]
                )
                sums[held_out] += x.T @ terms
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    sums = np.zeros(shape)
    partial_sums = design.mapInArrow(sum_partition, "cell long, value double")
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        sums.flat[flat_index] = value
    return sums

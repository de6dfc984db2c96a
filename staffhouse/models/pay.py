"""Pay models: the adjusted gender pay gap and each employee's expected salary."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.models.cross_fitting import (
    NUM_FOLDS,
    cross_fit,
    assign_fold,
    linear_score,
    build_measure_features,
)
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import literal_table
from staffhouse.warehouse.facts import extract_facts
from staffhouse.warehouse.model import GENDER_IDS

GAP_TERMS = ("feminino", "idade_anos", "tempo_empresa_anos")

_SALARY_PREDICTORS = ("idade_anos", "tempo_empresa_anos", "percentual_ultimo_aumento")


def fit_fixed_effects_pay_gap(facts: DataFrame) -> DataFrame:
    """Return the least-squares coefficients of log salary on `GAP_TERMS`, with city fixed effects.

    Demeaning each variable by city absorbs the fixed effects (the Frisch-Waugh-Lovell theorem), so the fit needs
    only ten sums of within-city covariances. Coefficients are null if the system is rank deficient.
    """
    female, male = GENDER_IDS["F"], GENDER_IDS["M"]
    variables = [
        f"double(genero_id = {female})",
        "double(idade_anos)",
        "double(tempo_empresa_anos)",
        "ln(salario)",
    ]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    per_city = (
        facts.filter(
            f"genero_id IN ({female}, {male}) AND salario > 0 AND tempo_empresa_anos IS NOT NULL"
        )
        .selectExpr(
            "state",
            "city",
            *[f"{variable} AS x{i}" for i, variable in enumerate(variables)],
        )
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"count(*) * covar_pop(x{i}, x{j}) AS s{i}{j}") for i, j in pairs],
        )
    )
    observations, *sums = (
        per_city.groupBy().sum("n", *[f"s{i}{j}" for i, j in pairs]).fillna(0).first()
    )
    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), value in zip(pairs, sums):
        scatter[i, j] = scatter[j, i] = value
    coefficients = _solve_if_full_rank(scatter[:-1, :-1], scatter[:-1, -1])
    rows = [
        (term, coefficient, observations)
        for term, coefficient in zip(GAP_TERMS, coefficients)
    ]
    return literal_table(
        facts.sparkSession, rows, "term string, coefficient double, observations bigint"
    )


def _solve_if_full_rank(scatter: np.ndarray, target: np.ndarray) -> list[float | None]:
    scale = np.sqrt(np.diag(scatter))
    if (
        scale.min() == 0
        or np.linalg.eigvalsh(scatter / np.outer(scale, scale)).min() < 1e-12
    ):
        return [None] * len(target)
    return np.linalg.solve(scatter, target).tolist()


def predict_salaries(facts: DataFrame, prior_count: int = 30) -> DataFrame:
    """Return the `fold` and out-of-fold prediction `salario_previsto` for each fact with a positive salary.

    Log salary is regressed on age, tenure and raise. Residuals are averaged by state and then by city, and each mean
    is shrunk as if the group had `prior_count` more employees paid as expected. Gender is never used.
    """
    salaries = facts.filter("salario > 0").select(
        "emp_id", "state", "city", "salario", *_SALARY_PREDICTORS
    )
    salaries = materialize(salaries.withColumn("fold", assign_fold("emp_id")))
    features = build_measure_features(
        salaries, [f"double({measure})" for measure in _SALARY_PREDICTORS]
    )
    weights = cross_fit(salaries, features, "ln(salario)")
    return _with_location_effect(salaries, features, weights, prior_count).select(
        "emp_id",
        F.col("state").alias("estado"),
        "salario",
        "fold",
        F.exp(linear_score(features, weights) + F.col("place_effect")).alias(
            "salario_previsto"
        ),
    )


def _with_location_effect(
    df: DataFrame, features: list[str], weights: np.ndarray, prior_count: int
) -> DataFrame:
    """Add `place_effect`, the location's smoothed mean log-salary residual over the row's training folds."""
    # The model is linear, so a group's mean residual can be computed from its feature means.
    feature_means = {
        f"mean_{i}": F.expr(f"avg({feature})") for i, feature in enumerate(features)
    }
    fold_stats = df.groupBy("state", "city", "fold").agg(
        F.count("*").alias("n"),
        F.avg(F.ln("salario")).alias("paid"),
        *[mean.alias(name) for name, mean in feature_means.items()],
    )
    training = fold_stats.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    )
    residual_sum = F.sum(
        F.col("n") * (F.col("paid") - linear_score(list(feature_means), weights))
    )
    cities = materialize(
        training.groupBy("state", "city", "fold").agg(
            F.sum("n").alias("n"), residual_sum.alias("excess")
        )
    )
    states = cities.groupBy("state", "fold").agg(
        F.expr(f"sum(excess) / (sum(n) + {prior_count}) AS state_effect")
    )
    state_keys = ["state", "fold"]
    city_keys = ["state", "city", "fold"]
    states, hot_states, hot_cities = run_concurrently(
        df.sparkSession,
        lambda: materialize(states),
        lambda: HotKeys.find(df, state_keys),
        lambda: HotKeys.find(df, city_keys),
    )
    return (
        skew_join(
            skew_join(df, states, state_keys, "left", hot_states),
            cities,
            city_keys,
            "left",
            hot_cities,
        )
        .fillna(0, ["state_effect", "excess", "n"])
        .withColumn(
            "place_effect",
            F.expr(f"state_effect + (excess - n * state_effect) / (n + {prior_count})"),
        )
    )


def adjusted_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the current gender pay gap, controlling for age, tenure and work location."""
    return fit_fixed_effects_pay_gap(extract_facts(spark, folder))


def salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current employee's expected salary, to help identify pay outliers."""
    return predict_salaries(extract_facts(spark, folder))

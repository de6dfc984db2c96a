"""Test the models against dense NumPy reference fits and check held-out accuracy."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffhouse.expected import load_reference_query
from staffhouse.models.attrition import leaver_risk_model, predict_attrition_risk
from staffhouse.models.cross_fitting import NUM_FOLDS, cross_fit, assign_fold
from staffhouse.models.pay import (
    adjusted_pay_gap,
    predict_salaries,
    fit_fixed_effects_pay_gap,
    salary_model,
)
from staffhouse.models.segments import segment_workforce, workforce_segments
from staffhouse.warehouse.facts import extract_facts
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows
from tests.records import make_facts_df, make_df, make_staff, make_typed_df


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_reference_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return weights


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks @ labels - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.fixture(params=["sample_tables", "large_tables"])
def realistic_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("logistic", [False, True])
def test_cross_fit_matches_dense_fit_on_training_folds(spark, logistic):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 2))
    folds = rng.integers(NUM_FOLDS, size=3000)
    y = (x @ [1.0, -0.5] + rng.logistic(size=3000) > 1).astype(float)
    df = make_df(
        spark, zip(folds, y, *x.T), "fold int, y double, a double, b double"
    ).repartition(4)
    weights = cross_fit(df, ["a", "b"], "y", logistic, ridge=0)
    for fold in range(NUM_FOLDS):
        design = add_intercept(x[folds != fold])
        target = y[folds != fold]
        expected = (
            fit_reference_logistic(design, target)
            if logistic
            else np.linalg.lstsq(design, target)[0]
        )
        assert weights[fold] == pytest.approx(expected, abs=3e-3 if logistic else 1e-8)


def test_adjusted_pay_gap_matches_ols_with_city_dummies(spark, tables):
    data = np.array(
        sql_rows(tables, load_reference_query("pay_gap_observations")), dtype=float
    )
    cities = data[:, 0].astype(int)
    coefficients = np.linalg.lstsq(
        np.column_stack([data[:, 2:], np.eye(cities.max() + 1)[cities]]), data[:, 1]
    )[0]
    terms, estimates, observations = zip(*adjusted_pay_gap(spark, tables).collect())
    assert terms == ("feminino", "idade_anos", "tempo_empresa_anos") and set(
        observations
    ) == {len(data)}
    assert estimates == pytest.approx(coefficients[:3], rel=1e-8)


@pytest.mark.parametrize(
    "fields",
    [
        lambda n: {"gender": "MF"[n % 2], "city": "AB"[n % 2], "age_in_company": n % 5},
        lambda n: {"gender": "MF"[n % 2], "age_in_company": f"{n / 7 + 0.1:.2f}"},
    ],
    ids=["gender follows the city", "tenure follows the age"],
)
def test_pay_gap_is_null_for_collinear_features(spark, fields):
    rows = [
        make_staff(n, salary=41000 + n * n, age_in_yrs=f"{27 + n / 7:.2f}", **fields(n))
        for n in range(40)
    ]
    assert [
        row[1:]
        for row in fit_fixed_effects_pay_gap(make_facts_df(spark, rows)).collect()
    ] == [(None, 40)] * 3


def test_salary_model_out_of_fold_rmse_meets_in_sample_linear_baseline(
    spark, realistic_tables
):
    paid_facts = sql_rows(realistic_tables, load_reference_query("paid_facts"))
    data = np.array([row[3:] for row in paid_facts], dtype=float)
    baseline_rmse = np.sqrt(
        np.linalg.lstsq(add_intercept(data[:, 1:]), data[:, 0])[1][0] / len(data)
    )
    result_df = salary_model(spark, realistic_tables)
    assert_same_rows(
        result_df.drop("fold", "salario_previsto"), [row[:3] for row in paid_facts]
    )
    assert (
        result_df.selectExpr(
            "sqrt(avg(pow(ln(salario_previsto / salario), 2)))"
        ).first()[0]
        <= 1.02 * baseline_rmse
    )
    assert all(
        0.16 < count / len(data) < 0.24
        for _, count in result_df.groupBy("fold").count().collect()
    )


def test_salary_predictions_ignore_held_out_salaries_and_gender(spark, awkward_tables):
    original_df = extract_facts(spark, awkward_tables)
    perturbed_salary = F.when(
        assign_fold("emp_id") == 2, F.col("salario") * 3
    ).otherwise(F.col("salario"))
    perturbed_df = original_df.withColumns(
        {"salario": perturbed_salary, "genero_id": F.lit(1)}
    )
    before_df, after_df = (
        predict_salaries(df).where("fold = 2").drop("salario")
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(before_df, after_df)
    assert all(0 < row.salario_previsto < np.inf for row in before_df.collect())


def test_attrition_risk_is_calibrated_and_auc_meets_in_sample_logistic_baseline(
    spark, realistic_tables
):
    employees = sql_rows(realistic_tables, load_reference_query("departures"))
    result = sorted(leaver_risk_model(spark, realistic_tables).collect())
    assert [row[:2] for row in result] == [row[:2] for row in employees]
    data = np.array(employees, dtype=float)
    risks = np.array([row.risk for row in result])
    departed = data[:, 1]
    x = add_intercept(data[:, 2:])
    assert abs(risks.mean() - departed.mean()) <= 0.02
    assert (
        area_under_curve(risks, departed)
        >= area_under_curve(x @ fit_reference_logistic(x, departed), departed) - 0.02
    )


@pytest.mark.parametrize("staying", [0, 30, 60])
def test_attrition_risk_is_valid_probability_for_constant_or_separable_labels(
    spark, staying
):
    earlier_extract = [
        make_staff(n, age_in_yrs=20 + n, salary=None if n % 2 else -5)
        for n in range(60)
    ]
    rows = predict_attrition_risk(
        make_typed_df(spark, earlier_extract),
        make_typed_df(spark, earlier_extract[:staying]),
    ).collect()
    assert len(rows) == 60 and all(0 <= row.risk <= 1 for row in rows)
    assert np.mean([(row.risk > 0.5) == row.departed for row in rows]) > 0.9


def test_models_adapt_to_feature_ranges(spark):
    rng = np.random.default_rng(3)
    ages = rng.integers(20, 86, 4000)
    raises = rng.integers(30, 61, 4000)
    log_pay = 9.5 + 0.03 * ages + rng.normal(0, 0.08, 4000)
    departed = rng.logistic(45, 3, 4000) > raises
    rows = [
        make_staff(
            n,
            age_in_yrs=ages[n],
            last_hike_percent=raises[n],
            salary=round(np.exp(log_pay[n])),
        )
        for n in range(4000)
    ]
    baseline_rmse = np.sqrt(
        np.linalg.lstsq(add_intercept(ages), log_pay)[1][0] / len(rows)
    )
    predictions_df = predict_salaries(make_facts_df(spark, rows))
    assert (
        predictions_df.selectExpr(
            "sqrt(avg(pow(ln(salario_previsto / salario), 2)))"
        ).first()[0]
        <= 1.02 * baseline_rmse
    )
    retained_df = make_typed_df(
        spark, [row for row, has_departed in zip(rows, departed) if not has_departed]
    )
    risks = np.array(
        [
            row.risk
            for row in sorted(
                predict_attrition_risk(
                    make_typed_df(spark, rows), retained_df
                ).collect()
            )
        ]
    )
    assert (
        area_under_curve(risks, departed) >= area_under_curve(-raises, departed) - 0.02
    )


def test_cross_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("staffhouse.models.cross_fitting._MAX_NEWTON_STEPS", 1)
    df = spark.range(100).selectExpr(
        "int(id % 5) AS fold", "id / 10 AS x", "id > 30 AS y"
    )
    with pytest.raises(ArithmeticError):
        cross_fit(df, ["x"], "y", logistic=True)


def best_kmeans_cost(points: np.ndarray, num_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(num_runs):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 5:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        labels = None
        while True:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            if np.array_equal(labels, sq_distances.argmin(axis=1)):
                break
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(spark, tables):
    result_df = workforce_segments(spark, tables)
    assert_matches_sql(
        result_df.drop("segment"), tables, load_reference_query("complete_profiles")
    )
    data = np.array(result_df.drop("emp_id").collect(), dtype=float)
    points, segments = data[:, :4], data[:, 4].astype(int)
    points[:, 2] = np.log(points[:, 2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    sq_distances = (
        (
            points[:, None]
            - [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert sq_distances[
        np.arange(len(points)), segments
    ].sum() <= 1.1 * best_kmeans_cost(points)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_all_segments_are_used_when_points_share_a_grid_cell(spark, distinct):
    salaries = [9_000_000, *(f"50000.0{n}" for n in range(distinct - 1))]
    rows = [
        make_staff(n, salary=salary)
        for n, salary in enumerate(salaries + Random(1).choices(salaries, k=20))
    ]
    pairs = set(
        segment_workforce(make_facts_df(spark, rows))
        .select("salario", "segment")
        .collect()
    )
    assert len(pairs) == distinct and {segment for _, segment in pairs} == set(
        range(min(distinct, 5))
    )

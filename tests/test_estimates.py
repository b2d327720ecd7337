"""Accuracy and label leakage tests for sketches and models, which have no SQL definition."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobstrata.jobs import JOBS
from tests.comparing import run_reference_query, run_sql
from tests.tables import make_delivery, make_messages, write_tables

LAST_DELIVERIES = """
    SELECT * FROM silver_jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, delivery_id DESC) = 1
"""
FIRST_DELIVERIES = LAST_DELIVERIES.replace(" DESC", "")


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(predictions):
    labelled = predictions[predictions.has_remote.notna()]
    is_remote = labelled.has_remote.astype(bool)
    ranks = labelled.remote_probability.rank()
    return (ranks[is_remote].mean() - (is_remote.sum() + 1) / 2) / (~is_remote).sum()


def test_approx_distinct_jobs_is_within_tolerance(spark, data_dir):
    exact_query = """
        SELECT coalesce(country, 'unknown'), grain, date_trunc(grain, ingested_at)::DATE, count(*), count(DISTINCT id)
        FROM silver_jobs, unnest(['day', 'week', 'month']) AS grains(grain) GROUP BY ALL
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_query, data_dir).to_pylist()
    )
    actual = sorted(JOBS["approx_distinct_jobs"](spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.03
    )


def test_approx_quantiles_are_observed_salaries_within_rank_tolerance(spark, data_dir):
    salary_query = f"""
        SELECT upper(trim(salary_currency)) AS currency, (salary_min + salary_max) / 2 AS pay
        FROM ({LAST_DELIVERIES}) WHERE 0 < salary_min AND salary_min <= salary_max AND currency <> ''
    """
    salaries_by_currency = dict(
        list(run_sql(salary_query, data_dir).to_pandas().groupby("currency").pay)
    )
    rows = JOBS["approx_salary_quantiles"](spark, data_dir).collect()
    assert len(rows) == 5 * len(salaries_by_currency)
    for currency, percent, job_count, estimate in rows:
        salaries = salaries_by_currency[currency]
        tolerance = job_count / 100 + 1
        assert job_count == len(salaries) and (salaries == estimate).any()
        assert (
            (salaries < estimate).sum() + 1 - tolerance
            <= job_count * percent / 100
            <= (salaries <= estimate).sum() + tolerance
        )


def test_approx_top_redelivered_finds_all_heavy_hitters(spark, data_dir):
    silver = run_sql(
        "SELECT id AS job, company.name AS company FROM silver_jobs", data_dir
    ).to_pandas()
    exact_counts = {
        (kind, value): count
        for kind in silver
        for value, count in silver[kind].value_counts().items()
    }
    estimates = {
        (kind, value): count
        for kind, value, count in JOBS["approx_top_redelivered"](
            spark, data_dir
        ).collect()
    }
    assert (
        estimates.keys()
        >= {key for key, count in exact_counts.items() if count > 0.005 * len(silver)}
        != set()
    )
    assert all(
        abs(count - exact_counts[key]) <= 0.001 * len(silver)
        for key, count in estimates.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_similar_jobs_matches_brute_force_jaccard(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    skills = run_reference_query("job_skills", input_dir).to_pandas()
    vectors = pd.crosstab(skills.job_id, skills.skill).to_numpy(float)
    intersections = vectors @ vectors.T
    sizes = vectors.sum(axis=1)
    similarity = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(sizes)
    )
    top_scores = np.sort(similarity)[:, -5:]
    exact, approx = (
        JOBS["similar_jobs"](spark, input_dir, **kwargs).toPandas()
        for kwargs in ({"miss_chance": 1e-6}, {})
    )
    assert sorted(exact.similarity) == sorted(top_scores[top_scores >= 0.5])
    assert approx.similarity.sum() >= 0.999 * exact.similarity.sum()


def test_salary_estimate_beats_median_baseline(spark, large_sample_dir):
    jobs = JOBS["salary_estimate"](spark, large_sample_dir).toPandas().set_index("id")
    salaries = (
        run_reference_query("priced_jobs", large_sample_dir).to_pandas().set_index("id")
    )
    true_index = salaries.pay / salaries.groupby("currency").pay.transform("median")
    assert jobs.actual_index.dropna().to_dict() == pytest.approx(true_index.to_dict())
    assert (jobs.predicted_index > 0).all()
    assert (
        np.log(jobs.predicted_index / jobs.actual_index).abs().median()
        < 0.4 * np.log(true_index).abs().median()
    )


def test_remote_classifier_meets_auc_threshold(spark, large_sample_dir):
    # After an Observation is used, Spark can no longer serialise the session, or a model summary, for a task.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        area_under_curve(JOBS["remote_classifier"](spark, large_sample_dir).toPandas())
        > 0.88
    )


def test_categories_are_predicted_for_tagged_and_untagged_adverts(
    spark, large_sample_dir
):
    adverts = JOBS["category_classifier"](spark, large_sample_dir).toPandas()
    tagged = adverts[adverts.given_tag.notna()]
    assert adverts.predicted_tag.isin(tagged.given_tag).all()
    assert (tagged.predicted_tag == tagged.given_tag).mean() > 0.87


def test_models_use_last_token_of_long_text_to_predict_unlabelled_rows(spark, tmp_path):
    """Odd-numbered rows end with a predictive token. The last two rows are unlabelled; row 0 has an hourly wage."""
    indices, num_labelled = range(122), 120
    texts = [
        "<p>é</p> " + "filler " * 5_000 + ("special" if n % 2 else "") for n in indices
    ]
    salaries = [
        (
            Decimal(20 if n == 0 else 100_000 if n % 2 else 50_000)
            if n < num_labelled
            else None
        )
        for n in indices
    ]
    tags = [
        ("odd" if n % 2 else "even") if n < num_labelled else "unknown" for n in indices
    ]
    adverts = [
        {"id": f"{n:03}", "description": texts[n], "category": {"tag": tags[n]}}
        for n in indices
    ]
    data_dir = write_tables(
        tmp_path,
        silver_jobs=[
            make_delivery(
                n,
                f"{n:03}",
                description=texts[n],
                has_remote=bool(n % 2) if n < num_labelled else None,
            )
            for n in indices
        ],
        jobs_gold=[
            {
                "id": f"{n:03}",
                "job_title": "",
                "job_description": texts[n],
                "salary_currency": "usd",
            }
            | dict.fromkeys(("salary_min", "salary_max"), salaries[n])
            for n in indices
        ],
        legacy_files=[{"file_name": "a.json", "file_text": json.dumps(adverts)}],
    )

    def predict_unlabelled(job_name):
        return [
            row[-1]
            for row in sorted(JOBS[job_name](spark, data_dir).collect())[num_labelled:]
        ]

    assert predict_unlabelled("remote_classifier") == [False, True]
    assert predict_unlabelled("category_classifier") == ["even", "odd"]
    assert predict_unlabelled("salary_estimate") == pytest.approx(
        [2 / 3, 4 / 3], rel=0.15
    )


def test_remote_classifier_has_no_label_leakage(spark, tmp_path):
    """Each job has a unique token and two deliveries, so training on either would leak its random label."""
    rng = random.Random(0)
    labels = [rng.random() < 0.5 for _ in range(400)] * 2
    rows = [
        make_delivery(n, str(n % 400), title=f"word{n % 400}", has_remote=label)
        for n, label in enumerate(labels)
    ]
    predictions = JOBS["remote_classifier"](
        spark, write_tables(tmp_path, silver_jobs=rows)
    ).toPandas()
    assert len(predictions) == 400 and area_under_curve(predictions) < 0.6


def test_every_edge_case_row_gets_a_prediction(spark, odd_dir):
    salaries = JOBS["salary_estimate"](spark, odd_dir).toPandas()
    assert (
        len(salaries) == len(run_sql("FROM jobs_gold", odd_dir))
        and salaries.predicted_index.between(0.01, 100).all()
    )
    remote = JOBS["remote_classifier"](spark, odd_dir).toPandas()
    assert (
        len(remote) == len(run_sql(LAST_DELIVERIES, odd_dir))
        and remote.remote_probability.between(0, 1).all()
    )
    adverts = JOBS["category_classifier"](spark, odd_dir).toPandas()
    assert (
        len(adverts) == len(run_reference_query("latest_adverts", odd_dir))
        and adverts.predicted_tag.notna().all()
    )


def test_models_handle_minimal_training_data(spark, tmp_path):
    salary_fields = {
        "salary_min": Decimal(5),
        "salary_max": Decimal(5),
        "salary_currency": "USD",
    }
    adverts = '[{"id": "a", "category": {"tag": "x"}}, {"id": "b", "category": {"tag": "x"}}, {"id": "c"}]'
    data_dir = write_tables(
        tmp_path,
        silver_jobs=[make_delivery(0, "a", has_remote=False), make_delivery(1, "b")],
        jobs_gold=[
            {"id": job_id, "job_title": ""} | salary_fields for job_id in "abcd"
        ],
        legacy_files=[{"file_name": "a.json", "file_text": adverts}],
        skill_messages=make_messages({"job_id": "a", "skills": ["SQL"]}),
    )
    assert [
        row.predicted_index
        for row in JOBS["salary_estimate"](spark, data_dir).collect()
    ] == [1.0] * 4
    assert [
        row.remote_probability
        for row in sorted(JOBS["remote_classifier"](spark, data_dir).collect())
    ] == [0.5, 0]
    assert [
        row.predicted_tag
        for row in JOBS["category_classifier"](spark, data_dir).collect()
    ] == ["x"] * 3
    assert JOBS["role_clusters"](spark, data_dir).collect() == [("a", 1, 0, "sql")]
    assert [
        row.forecast_jobs >= 0
        for row in JOBS["posting_forecast"](spark, data_dir).collect()
    ] == [True] * 28


def test_role_clusters_are_compact_and_labelled_by_top_skill(spark, data_dir):
    skills = run_reference_query("job_skills", data_dir).to_pandas()
    vectors = pd.crosstab(skills.job_id, skills.skill)
    jobs = (
        JOBS["role_clusters"](spark, data_dir)
        .toPandas()
        .set_index("job_id")
        .sort_index()
    )
    clusters = vectors.groupby(jobs.cluster_no)
    assert jobs.skill_count.to_dict() == vectors.sum(axis=1).to_dict()
    assert jobs.cluster_no.between(0, 11).all()
    assert len(vectors.assign(family=jobs.cluster_no).drop_duplicates()) == len(
        vectors.drop_duplicates()
    )
    assert (jobs.top_skill == jobs.cluster_no.map(clusters.sum().idxmax(axis=1))).all()
    inertia = ((vectors - clusters.transform("mean")) ** 2).to_numpy().sum()
    assert inertia < 0.72 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_forecast_beats_trailing_mean_baseline(spark, large_sample_dir):
    new_jobs_query = f"SELECT coalesce(country, 'unknown') AS country, ingested_at::DATE AS day FROM ({FIRST_DELIVERIES})"
    daily_counts = (
        run_sql(new_jobs_query, large_sample_dir).to_pandas().value_counts().to_dict()
    )
    rows = JOBS["posting_forecast"](spark, large_sample_dir).collect()
    holdout_rows = [row for row in rows if row.actual_jobs is not None]
    holdout_start = min(row.forecast_date for row in holdout_rows)

    def get_trailing_mean(country):
        return np.mean(
            [
                daily_counts.get((country, holdout_start - timedelta(days)), 0)
                for days in range(1, 29)
            ]
        )

    assert (
        len(rows)
        == 2 * len(holdout_rows)
        == 28 * len({country for country, _ in daily_counts})
    )
    assert all(
        row.actual_jobs == daily_counts.get((row.country, row.forecast_date), 0)
        for row in holdout_rows
    )
    error = sum(abs(row.forecast_jobs - row.actual_jobs) for row in holdout_rows)
    assert error < 0.7 * sum(
        abs(get_trailing_mean(row.country) - row.actual_jobs) for row in holdout_rows
    )


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    baseline = [
        make_delivery(day, str(day), hours=24 * day, country="za") for day in range(42)
    ]
    surge = [
        make_delivery(100 + i, f"surge-{i}", hours=24 * 28, country="za")
        for i in range(50)
    ]
    rows = JOBS["posting_forecast"](
        spark, write_tables(tmp_path, silver_jobs=baseline + surge)
    ).collect()
    assert [row.forecast_jobs for row in rows if row.actual_jobs is not None] == [
        1.0
    ] * 14

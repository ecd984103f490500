from datetime import timedelta

import numpy as np
import pytest

from edulake.plain_sql import build_statement
from edulake.plans.models.forecast import school_attendance_forecast
from edulake.plans.models.growth import attendance_growth_regression, fit_least_squares
from edulake.plans.models.patterns import RATE_FEATURES, attendance_pattern_clusters
from edulake.plans.models.risk import (
    QUALITY_TABLE,
    chronic_absence_risk,
    score_absence_risk,
)
from tests.support import assert_same_rows, day, make_mark, make_membership_row, rows


def roc_area(scores, labels) -> float:
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()[None, :]
    return ((positive > negative) + 0.5 * (positive == negative)).mean()


def test_risk_model_predicts_chronic_absence_for_held_out_students(
    spark, rough_source, lake
):
    result_df = chronic_absence_risk(spark, rough_source.folder, lake.folder)
    expected = rough_source.sql(f"""
        SELECT
            studentid,
            avg(absent) FILTER (date <= DATE '2019-10-31') AS early_absence_rate,
            sum(10 * absent - 1) FILTER (date > DATE '2019-10-31') >= 0 AS chronic
        FROM ({build_statement("attendance_fact_deduped")}) WHERE enrolled = 1 GROUP BY studentid
        HAVING early_absence_rate IS NOT NULL AND chronic IS NOT NULL
    """)
    assert_same_rows(result_df.drop("risk"), expected)

    scored_pdf = result_df.toArrow().to_pandas()
    auc = roc_area(scored_pdf.risk, scored_pdf.chronic)
    assert auc > max(
        0.7, roc_area(scored_pdf.early_absence_rate, scored_pdf.chronic) - 0.02
    )
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.chronic.mean(), abs=0.02)
    assert dict(rows(lake.read(QUALITY_TABLE), "predictor", "roc_area"))[
        "risk"
    ] == pytest.approx(auc, abs=0.001)

    rescored_pdf = (
        score_absence_risk(spark, rough_source.folder, lake.folder)
        .toArrow()
        .to_pandas()
    )
    merged_pdf = scored_pdf.merge(rescored_pdf, on="studentid")
    assert (
        len(merged_pdf) == len(scored_pdf)
        and merged_pdf.risk_x.corr(merged_pdf.risk_y) > 0.98
    )


def test_student_label_does_not_leak_into_own_risk_score(spark, source):
    feature_date = "2019-10-01"
    label_date = "2019-12-02"
    source.add_school()
    source.add(
        "membership",
        [
            make_membership_row(student, date)
            for student in range(60)
            for date in (feature_date, label_date)
        ],
    )
    source.add(
        "attendance",
        [make_mark(student, student, feature_date, "A") for student in range(0, 60, 2)],
    )
    source.add(
        "attendance",
        [
            make_mark(100 + student, student, label_date, "A")
            for student in range(3, 60, 3)
        ],
    )
    before = rows(
        chronic_absence_risk(spark, source.folder, folds=2),
        "studentid",
        "chronic",
        "risk",
    )

    source.add("attendance", [make_mark(999, 0, label_date, "A")])
    after = rows(
        chronic_absence_risk(spark, source.folder, folds=2),
        "studentid",
        "chronic",
        "risk",
    )
    assert (before[0][1], after[0][1]) == (False, True)
    assert after[0][2] == pytest.approx(before[0][2], abs=1e-9)
    assert max(abs(old[2] - new[2]) for old, new in zip(before, after)) > 0.01


def test_clusters_have_lower_squared_error_than_absence_quartiles(
    spark, rough_source, lake
):
    result_df = attendance_pattern_clusters(spark, rough_source.folder, lake.folder)
    expected_features = rough_source.sql(f"""
        SELECT
            studentid,
            avg(absent) AS absence_rate,
            avg(if(att_code = 'T', 1, 0)) AS tardy_rate,
            coalesce(avg(absent) FILTER (isodow(date) IN (1, 5)), 0) AS edge_absence_rate
        FROM ({build_statement("attendance_fact_deduped")}) WHERE enrolled = 1 GROUP BY studentid HAVING count(*) >= 20
    """)
    assert_same_rows(result_df.drop("cluster_id"), expected_features)

    students_pdf = (
        result_df.toArrow().to_pandas().sort_values(["absence_rate", "studentid"])
    )
    points = students_pdf[list(RATE_FEATURES)].to_numpy()
    means = students_pdf.groupby("cluster_id")[list(RATE_FEATURES)].mean()
    distances = ((points[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert list(means.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == students_pdf.cluster_id).mean() > 0.98
    quartile_cost = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert (
        distances[np.arange(len(points)), students_pdf.cluster_id].sum() < quartile_cost
    )

    centroids = np.array(rows(lake.read("models/attendance_patterns")))
    assert centroids[:, 1:4] == pytest.approx(means.to_numpy()) and centroids[
        :, 4
    ].sum() == len(students_pdf)


def test_fewer_distinct_points_than_clusters_yields_one_cluster_per_point(
    spark, source
):
    days = [str(day("2019-09-01") + timedelta(days=offset)) for offset in range(20)]
    source.add_school()
    source.add(
        "membership",
        [make_membership_row(student, date) for student in (1, 2, 3) for date in days]
        + [make_membership_row(4, days[0])],
    )
    source.add("attendance", [make_mark(1, 1, days[0], "A")])
    clusters_df = attendance_pattern_clusters(spark, source.folder)
    assert rows(clusters_df, "studentid", "cluster_id") == [(1, 1), (2, 0), (3, 0)]


def test_forecast_has_no_leakage_from_forecast_period(spark, source):
    source.add_school()
    source.add(
        "membership",
        [
            make_membership_row(1, f"2020-01-{day_of_month}")
            for day_of_month in range(13, 25)
        ],
    )
    source.add("attendance", [make_mark(1, 1, "2020-01-13", "H")])
    before = rows(school_attendance_forecast(spark, source.folder), "date", "forecast")

    source.add("attendance", [make_mark(2, 1, "2020-01-18", "A")])
    assert (
        rows(school_attendance_forecast(spark, source.folder), "date", "forecast")
        == before
    )


def test_growth_regression_matches_numpy_least_squares(spark, rough_source):
    students_pdf = rough_source.sql(f"""
        SELECT subject, growth, 1 AS one, fall_score, absence_rate
        FROM ({build_statement("assessment_growth")})
        JOIN (
            SELECT student_number, sum(absent) / sum(enrolled) AS absence_rate
            FROM ({build_statement("attendance_fact")}) GROUP BY ALL HAVING sum(enrolled) > 0
        ) USING (student_number)
    """).to_pandas()

    fits = rows(attendance_growth_regression(spark, rough_source.folder))
    assert fits and len(fits) == students_pdf.subject.nunique()
    for subject, count, *fit in fits:
        subject_pdf = students_pdf[students_pdf.subject == subject]
        coefficients, (residual,), *_ = np.linalg.lstsq(
            subject_pdf[["one", "fall_score", "absence_rate"]], subject_pdf.growth
        )
        assert count == len(subject_pdf)
        assert fit == pytest.approx(
            [*coefficients, 1 - residual / (subject_pdf.growth.var(ddof=0) * count)]
        )


def test_least_squares_returns_null_without_unique_solution(spark):
    cases = {
        "collinear": [(1, 1, 0.1), (5, 2, 0.2), (2, 3, 0.3), (7, 7, 0.7)],
        "constant outcome": [(4, 1, 0.1), (4, 2, 0.5), (4, 3, 0.2)],
        "constant predictor": [(1, 1, 0.1), (5, 2, 0.1), (2, 3, 0.1)],
        "two rows": [(1, 1, 0.1), (5, 2, 0.7)],
    }
    points = [
        (name, *point) for name, case_points in cases.items() for point in case_points
    ]
    df = spark.createDataFrame(points, "name string, y int, a int, b double")
    fits = dict(df.groupBy("name").agg(fit_least_squares("y", "a", "b")).collect())
    assert fits == dict.fromkeys(cases) | {"constant outcome": (4, 0, 0, None)}

"""The report on fitted job clusters adds up to the figures over all jobs."""

from __future__ import annotations

import numpy as np
import pytest

from hirescope.plans import clusters, jobs


def test_cluster_report_adds_up(spark, sf001):
    report = clusters.job_cluster_report(spark, sf001).toPandas()
    rows = jobs.clustering_rows(spark, sf001).toPandas()
    assert report["jobs"].sum() == len(rows) and report["cluster_label"].is_unique
    assert report["pct"].sum() == pytest.approx(100, abs=0.03)
    mean = lambda column: np.average(report[column], weights=report["jobs"])
    assert mean("mean_experience") == pytest.approx(rows["experience_required"].mean(), abs=0.01)
    assert mean("mean_salary") == pytest.approx(rows["salary_num"].mean(), abs=0.01)
    skills = [r["skill"] for r in jobs.top_skills(spark, sf001).orderBy("rank").limit(15).collect()]
    listed = rows["skills"].fillna("").map(lambda s: {x.strip() for x in s.lower().split(",")})
    want = [100 * listed.map(lambda own: skill in own).mean() for skill in skills]
    got = np.average(np.vstack(report["skill_pct"]), axis=0, weights=report["jobs"])
    assert got == pytest.approx(want)
    box = report[["exp_lower_whisker", "exp_q1", "exp_median", "exp_q3", "exp_upper_whisker"]].to_numpy()
    assert (np.diff(box[:, 1:4], axis=1) >= 0).all() and (box[:, 0] <= box[:, 4]).all()

"""The completed India feed: own values stand, models fill the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.plans import jobs, models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completed_postings_keep_own_values_and_have_no_gaps(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    done = models.india_jobs_completed(spark, base).toPandas().set_index("posting_id")
    assert not done.isna().any().any() and set(done["category_from"]) == {"title", "model"}
    assert set(done["salary_from"]) == {"feed", "model"} and (done["salary_lakhs"] >= 0).all() or folder == "odd"
    titles = jobs.title_category(spark, base).toPandas().set_index("posting_id")["category"]
    pay = jobs.india_salary_parse(spark, base).toPandas().set_index("posting_id")
    assert len(done) == len(titles)
    own = titles.dropna()
    assert (done.loc[own.index, "category"] == own).all() and ((done["category_from"] == "title") == titles.notna()[done.index]).all()
    stated = pay["salary_lakhs_loose"].fillna(pay["salary_rupees"] / 100000).dropna()
    assert (done.loc[stated.index, "salary_lakhs"] == stated).all() and (done["salary_from"] == "feed").sum() == len(stated)


def test_filled_values_are_the_models_own(spark, sf001):
    india = jobs.tables.india_postings(spark, sf001)
    model = models.trained_salary_model(spark, sf001)
    filled = models.india_jobs_completed(spark, sf001).where("salary_from = 'model'").join(india.select("posting_id", "title", "skills", jobs.title_level("title").alias("level")), "posting_id")
    per_posting = filled.groupBy("title", "skills").agg(F.countDistinct("salary_lakhs", "category").alias("n"))
    assert per_posting.where("n > 1").count() == 0
    for row in filled.collect():
        level = row["level"]
        count = max(1, len([s for s in (row["skills"] or "").split(",") if s.strip()]))
        band = "Entry-Level Analyst" if level <= 2 else "Mid-Level Specialist"
        c = model.coefficients
        want = model.intercept + c["experience_required"] * level + c["skills_count"] * count
        want += c["location_enc"] * model.location.labels.index("india") + c["job_category_enc"] * model.category.labels.index(band)
        assert row["salary_lakhs"] == pytest.approx(max(0, round(want, 2)), abs=0.011)

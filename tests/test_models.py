"""Salary model and job-family tree: fit laws, scoring rules and reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hirescope.operators import regression as reg
from hirescope.plans import models


def test_salary_fit_laws(spark, sf001):
    model = models.trained_salary_model(spark, sf001)
    trimmed, _, _ = models._salary_frame(spark, sf001)
    split = models._split(trimmed)
    train = split.where(F.col("split") == "train").withColumn("p", model.prediction()).toPandas()
    resid = train["salary_num"] - train["p"]
    scale = max(1.0, train["salary_num"].abs().mean())
    assert abs(resid.sum()) < 1e-6 * scale * len(train)
    for c in reg.FEATURES:
        if train[c].std() > 0:
            assert abs(np.dot(resid, train[c] - train[c].mean())) < 1e-5 * scale * len(train)
    metrics = models.salary_model_training(spark, sf001).collect()
    assert sum(r["rows"] for r in metrics) == split.count()
    assert {r["split"] for r in metrics} == {"train", "test"}
    assert models.salary_model_info(spark, sf001).count() == 5


def test_constant_feature_gets_zero(spark):
    # Made-up training rows where the location never varies.
    rows = [(1.0 * i, 3, 1, i % 3, 2.0 * i + 1.0) for i in range(30)]
    train = spark.createDataFrame(rows, "experience_required double, skills_count int, location_enc int, "
                                        "job_category_enc int, salary_num double")
    m = reg.fit_salary_model(train, reg.LabelCodes(["india"]), reg.LabelCodes(["a", "b", "c"]))
    assert m.coefficients["location_enc"] == 0.0 and m.coefficients["skills_count"] == 0.0
    assert abs(m.coefficients["experience_required"] - 2.0) < 1e-6 and abs(m.intercept - 1.0) < 1e-5


def test_request_sanitising(spark):
    model = reg.SalaryModel({"experience_required": 1.0, "skills_count": 0.0, "location_enc": 0.0,
                             "job_category_enc": 0.0}, 0.0, reg.LabelCodes(["global", "india"]),
                            reg.LabelCodes(["Entry-Level Analyst", "Mid-Level Specialist", "Senior Leadership"]))
    # Made-up requests covering malformed numbers, padding and unknown labels.
    req = spark.createDataFrame([
        (1, "-1", "0", " GLOBAL ", "Unknown"), (2, "25", "99", "mars", None), (3, "abc", "5.7", None, " Senior Leadership "),
        (4, " 6 ", "7.0", "Global\t", "senior leadership"), (5, "inf", "five", "", "Entry-Level Analyst"),
        (6, None, None, "india", "Mid-Level Specialist"),
    ], "request_id long, experience string, skills_count string, location string, job_category string")
    got = {r["request_id"]: r for r in reg.score_requests(req, model).collect()}
    assert (got[1]["experience_used"], got[1]["skills_count_used"], got[1]["location_used"]) == (0.0, 1, "global")
    assert got[1]["job_category_used"] == "Mid-Level Specialist"
    assert (got[2]["experience_used"], got[2]["skills_count_used"], got[2]["location_used"]) == (20.0, 30, "india")
    assert got[2]["job_category_used"] == "Mid-Level Specialist"
    assert (got[3]["experience_used"], got[3]["skills_count_used"]) == (3.0, 3)
    assert got[3]["job_category_used"] == "Senior Leadership"
    assert (got[4]["experience_used"], got[4]["skills_count_used"], got[4]["location_used"]) == (6.0, 3, "global")
    assert got[4]["job_category_used"] == "Mid-Level Specialist"
    assert (got[5]["experience_used"], got[5]["skills_count_used"], got[5]["location_used"]) == (3.0, 3, "india")
    assert got[6]["predicted_salary"] == 3.0


def test_scenarios_equal_request_scoring(spark, sf001):
    model = models.trained_salary_model(spark, sf001)
    sc = {r["scenario"]: r["predicted_salary"] for r in models.salary_scenarios(spark, sf001).collect()}
    req = spark.createDataFrame([(s, e, k, "india", c) for s, e, k, c in models.SCENARIOS],
                                "request_id int, experience string, skills_count string, location string, "
                                "job_category string")
    again = {r["request_id"]: r["predicted_salary"] for r in reg.score_requests(req, model).collect()}
    assert sc == again
    curve = models.salary_curve(spark, sf001).toPandas()
    assert (curve.groupby("job_category").size() == 21).all()


def test_tree_laws(spark, sf001):
    tree = models.trained_category_tree(spark, sf001)
    assert tree.model.depth <= 5
    imp = tree.model.featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9 or imp.sum() == 0
    nodes = models.tree_nodes(spark, sf001, max_depth=5).toPandas()
    leaves = nodes[nodes["is_leaf"]]
    assert (leaves["rows"] >= 20).all()
    quality = models.category_model_training(spark, sf001).toPandas()
    split = models._classifier_split(spark, sf001)
    test_n = split.where(F.col("split") == "test").count()
    assert quality["support"].sum() == test_n
    test = split.where(F.col("split") == "test")
    pred = tree.predict(test).toPandas()
    acc = (pred["predicted_category"] == pred["category"]).mean()
    majority = pred["category"].value_counts(normalize=True).max()
    assert acc >= majority - 0.05
    scored = models.category_request_scoring(spark, sf001).toPandas()
    has = scored["salary_num"].notna()
    assert (scored.loc[has, "confidence"] >= 33.3).all()
    assert scored.loc[~has, "predicted_category"].isna().all()


def test_class_weights_balance(spark, sf001):
    w = models.class_weights(spark, sf001).toPandas()
    prod = w["train_rows"] * w["weight"]
    assert np.allclose(prod, prod.iloc[0])

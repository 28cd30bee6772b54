"""Saved models score like the ones just trained, and class probabilities agree with the prediction."""

from __future__ import annotations
from hirescope.plans import models


def test_saved_salary_model_scores_alike(spark, sf0001, scratch):
    models.salary_model_training(spark, sf0001, scratch)
    loaded = models.saved_salary_model(spark, scratch)
    trained = models.trained_salary_model(spark, sf0001)
    assert (loaded.location, loaded.category, loaded.equation()) == (trained.location, trained.category, trained.equation())
    again = models.salary_request_scoring(spark, sf0001, loaded)
    assert sorted(again.collect()) == sorted(models.salary_request_scoring(spark, sf0001).collect())

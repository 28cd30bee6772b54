"""Fill the gaps of the India feed: job family and yearly salary of every posting.

What a posting says itself always stands.  Only where it says nothing readable do
the trained models speak: the job-family tree and the salary regression.  Both are
applied in the same pass over the rows, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.salary import salary_lakhs_loose, salary_rupees
from ..functions.skills import skills_count
from ..functions.titles import experience_band, title_level
from .classification import CategoryTree, posting_features
from .cleaning import median_of
from .regression import SalaryModel, known_category


def expected_lakhs(model: SalaryModel) -> Column:
    """The model's salary for a posting's title, skills and the India market; never below 0."""
    level = title_level("title").cast("double")
    location = F.coalesce(model.location.code(F.lit("india")), F.lit(0))
    category = F.coalesce(model.category.code(known_category(experience_band(level), model)), F.lit(0))
    return F.greatest(F.lit(0.0), F.round(model.prediction(level, skills_count("skills"), location, category), 2))


def complete_postings(india: DataFrame, tree: CategoryTree, model: SalaryModel) -> DataFrame:
    """``posting_id, category, category_from, salary_lakhs, salary_from`` of every posting.

    The category is the title's, else the tree's; a missing salary is then filled with
    the median of all postings whose title names a family, as when the tree was
    trained.  The salary is the one stated in lakhs, else the one stated in rupees,
    else the model's.  Equal postings get equal results, and none is NULL.
    """
    median = F.coalesce(median_of(posting_features(india).where("category is not null"), "salary_num"), F.lit(0.0))
    stated = F.coalesce(salary_lakhs_loose("salary"), salary_rupees("salary") / 100000.0)
    carried = [stated.alias("stated"), expected_lakhs(model).alias("expected")]
    features = posting_features(india, carried).withColumn("salary_num", F.coalesce("salary_num", median))
    source = lambda own: F.when(F.col(own).isNotNull(), F.lit("title" if own == "category" else "feed")).otherwise(F.lit("model"))
    return tree.predict(features).select(
        "posting_id",
        F.coalesce("category", "predicted_category").alias("category"), source("category").alias("category_from"),
        F.coalesce("stated", "expected").alias("salary_lakhs"), source("stated").alias("salary_from"),
    )

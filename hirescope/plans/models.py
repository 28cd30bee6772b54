"""Salary regression and job-family classification reports.

Training steps collect only model parameters (coefficients, label codes,
split cut-offs); all row-level work stays in Spark.  Fitted models are kept
per session and input folder, so scoring reports reuse one trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import classification as clf
from ..operators import regression as reg
from ..operators import sampling
from ..operators.completion import complete_postings
from ..operators.io import write_parquet
from ..operators.profiling import describe_numeric
from ..session import cut_lineage, new_work_path, spread
from ..sources import tables
from .jobs import jobs_table, once_per_feeds

KEY = ("source", "posting_id")


# --- salary model ------------------------------------------------------------

def _salary_frame(spark: SparkSession, base_dir: str, source: DataFrame | None = None):
    """Conformed rows, encoders fitted before the trim, and the trimmed rows."""
    jobs = source if source is not None else jobs_table(spark, base_dir)
    rows = cut_lineage(reg.conform_salary_input(jobs))
    codes = reg.fit_codes_many(rows, ["source", "job_category"])
    location, category = codes["source"], codes["job_category"]
    encoded = reg.encode(rows, location, category)
    trimmed = reg.trim_top_percent(encoded)
    return trimmed, location, category


def salary_training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The salary model's four features and target per kept job (after the p99 trim)."""
    trimmed, _, _ = _salary_frame(spark, base_dir)
    return trimmed.select(*KEY, "experience_required", "skills_count", "location_enc", "job_category",
                          "job_category_enc", "salary_num")


def _split(trimmed: DataFrame) -> DataFrame:
    return cut_lineage(sampling.exact_split(trimmed, list(KEY), 0.2, 42))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly ceil(20%) seeded-random test rows of the salary training rows."""
    trimmed, _, _ = _salary_frame(spark, base_dir)
    return _split(trimmed).select(*KEY, "split")


def _train_salary(spark: SparkSession, base_dir: str, source: DataFrame | None = None):
    trimmed, location, category = _salary_frame(spark, base_dir, source)
    split = _split(trimmed)
    model = reg.fit_salary_model(split.where(F.col("split") == "train"), location, category)
    scored = split.withColumn("prediction", model.prediction())
    metrics = reg.regression_metrics(scored)
    return model, metrics


def trained_salary_model(spark: SparkSession, base_dir: str) -> reg.SalaryModel:
    """The salary model trained on the merged jobs (trained once per session and folder)."""
    def build():
        model, metrics = _train_salary(spark, base_dir)
        model.metrics = [tuple(r) for r in metrics.collect()]
        return model
    return once_per_feeds(spark, base_dir, "salary", build)


def salary_model_training(spark: SparkSession, base_dir: str, save_to: str | None = None) -> DataFrame:
    """Train the salary model and report rows, MAE, RMSE and R^2 per split.

    The model (coefficients, intercept and label codes) is also written as a
    small table to ``save_to``, by default a new folder under the shared one;
    ``saved_salary_model`` loads it in any session.
    """
    model = trained_salary_model(spark, base_dir)
    write_parquet(salary_model_table(spark, model), save_to or new_work_path(spark, "salary_model"))
    return spark.createDataFrame(model.metrics, "split string, rows bigint, mae double, rmse double, r2 double")


def salary_model_table(spark: SparkSession, model: reg.SalaryModel) -> DataFrame:
    """The fitted salary model as rows: coefficients, intercept and label codes."""
    rows = [("coefficient", name, float(model.coefficients.get(name, 0.0))) for name in reg.FEATURES]
    rows.append(("intercept", "intercept", float(model.intercept)))
    rows += [("location_code", label, float(i)) for i, label in enumerate(model.location.labels)]
    rows += [("category_code", label, float(i)) for i, label in enumerate(model.category.labels)]
    return spark.createDataFrame(rows, "kind string, name string, value double")


def saved_salary_model(spark: SparkSession, path: str) -> reg.SalaryModel:
    """The salary model that ``salary_model_training`` wrote to ``path``."""
    parts = {"coefficient": {}, "intercept": {}, "location_code": {}, "category_code": {}}
    for row in spark.read.parquet(path).collect():
        parts[row["kind"]][row["name"]] = row["value"]
    location, category = (reg.LabelCodes(sorted(parts[k], key=parts[k].get)) for k in ("location_code", "category_code"))
    return reg.SalaryModel(parts["coefficient"], parts["intercept"]["intercept"], location, category)


def salary_model_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients and intercept of the trained salary model, to four decimals."""
    model = trained_salary_model(spark, base_dir)
    rows = [(name, round(float(model.coefficients.get(name, 0.0)), 4)) for name in reg.FEATURES]
    rows.append(("intercept", round(float(model.intercept), 4)))
    return spark.createDataFrame(rows, "term string, value double")


def salary_model_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid locations and categories of the trained salary model with their codes."""
    model = trained_salary_model(spark, base_dir)
    rows = [("location", l, i) for i, l in enumerate(model.location.labels)]
    rows += [("job_category", c, i) for i, c in enumerate(model.category.labels)]
    return spark.createDataFrame(rows, "column_name string, label string, code int")


def salary_model_equation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trained salary model as one equation with signed 4-decimal coefficients."""
    model = trained_salary_model(spark, base_dir)
    return spark.createDataFrame([(model.equation(),)], "model_equation string")


def salary_request_scoring(spark: SparkSession, base_dir: str, model: reg.SalaryModel | None = None) -> DataFrame:
    """Sanitised inputs, predicted salary and a sentence for every salary request.

    Scores with ``model``, or else with one trained on the jobs under ``base_dir``.
    """
    model = model or trained_salary_model(spark, base_dir)
    scored = reg.score_requests(tables.salary_requests(spark, base_dir), model)
    return scored.select(
        "request_id", "experience_used", "skills_count_used", "location_used", "job_category_used",
        "predicted_salary", reg.interpretation().alias("interpretation"),
    )


# Built-in career profiles in the India market: (scenario, years, skills, category).
SCENARIOS = (
    (1, "1", "2", "Entry-Level Analyst"),
    (2, "3", "5", "Mid-Level Specialist"),
    (3, "5", "7", "Mid-Level Specialist"),
    (4, "10", "10", "Senior Leadership"),
)


def salary_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted salaries of four built-in India career profiles."""
    model = trained_salary_model(spark, base_dir)
    req = spark.createDataFrame(
        [(s, e, k, "india", c) for s, e, k, c in SCENARIOS],
        "scenario int, experience string, skills_count string, location string, job_category string",
    )
    scored = reg.score_requests(req, model)
    return scored.select(
        "scenario", F.col("experience_used").alias("experience"), F.col("skills_count_used").alias("skills_count"),
        F.col("location_used").alias("location"), F.col("job_category_used").alias("job_category"),
        "predicted_salary",
    )


def salary_curve(spark: SparkSession, base_dir: str, skills: int = 5, location: str = "india") -> DataFrame:
    """Predicted salary for 0-20 years of experience in each known category."""
    model = trained_salary_model(spark, base_dir)
    cats = F.array(*[F.lit(c) for c in model.category.labels])
    grid = spark.range(21).select(
        F.col("id").cast("double").alias("experience"), F.explode(cats).alias("job_category")
    )
    loc_code = model.location.code(F.lit(location))
    pred = model.prediction("experience", F.lit(skills), F.coalesce(loc_code, F.lit(0)),
                            model.category.code("job_category"))
    return grid.select("experience", "job_category", F.greatest(F.lit(0.0), F.round(pred, 2)).alias("predicted_salary"))


def salary_model_on_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The salary model trained on clustered jobs, with cluster names as category."""
    from .clusters import named_jobs

    clustered = named_jobs(spark, base_dir)
    _, metrics = _train_salary(spark, base_dir, clustered)
    return metrics


# --- job-family classifier ---------------------------------------------------

def category_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled India postings with three skill scores, skill count and rupee salary."""
    india = tables.india_postings(spark, base_dir).select("posting_id", "title", "skills", "salary")
    return clf.category_features(spread(india))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact 80/20 split of the classifier's rows keeping each family's share."""
    feats = cut_lineage(category_features(spark, base_dir))
    return sampling.stratified_split(feats, ["posting_id"], "category", 0.2, 42).select(
        "posting_id", "category", "split"
    )


def _classifier_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return once_per_feeds(spark, base_dir, "category_split", lambda: cut_lineage(
        sampling.stratified_split(cut_lineage(category_features(spark, base_dir)), ["posting_id"], "category", 0.2, 42)
    ))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights from the classifier's train rows."""
    split = _classifier_split(spark, base_dir)
    return clf.class_weights(split.where(F.col("split") == "train"))


def trained_category_tree(spark: SparkSession, base_dir: str) -> clf.CategoryTree:
    def build():
        split = _classifier_split(spark, base_dir)
        train = split.where(F.col("split") == "train")
        return clf.fit_category_tree(train, clf.class_weights(train))
    return once_per_feeds(spark, base_dir, "category_tree", build)


def category_model_training(spark: SparkSession, base_dir: str, save_to: str | None = None) -> DataFrame:
    """Fit the tree and report per-class precision, recall and F1 on test rows.

    Also writes the test confusion matrix and the feature importances as tables,
    and the tree with its label codes to ``save_to``, by default a new folder
    under the shared one; ``CategoryTree.load`` reads it in any session.
    """
    tree = trained_category_tree(spark, base_dir)
    tree.save(spark, save_to or new_work_path(spark, "category_model"))
    test = _classifier_split(spark, base_dir).where(F.col("split") == "test")
    predicted = tree.predict(test)
    confusion = clf.confusion_matrix(predicted, "category", "predicted_category")
    confusion = write_parquet(confusion, new_work_path(spark, "category_confusion"))
    write_parquet(tree_feature_importances(spark, base_dir), new_work_path(spark, "category_importances"))
    return clf.per_class_quality(confusion).select("category", "support", "precision", "recall", "f1")


def tree_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five features ranked by the tree's normalised impurity decrease."""
    tree = trained_category_tree(spark, base_dir)
    imp = tree.model.featureImportances.toArray()
    rows = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(clf.FEATURES)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def tree_nodes(spark: SparkSession, base_dir: str, max_depth: int = 3) -> DataFrame:
    """The trained tree's nodes to depth 3, as the tree diagram shows them."""
    from ..operators.tree import tree_node_table

    tree = trained_category_tree(spark, base_dir)
    return tree_node_table(spark, tree.model, new_work_path(spark, "category_tree_model"), clf.FEATURES,
                           clf.CLASSES, max_depth)


def _scored_categories(spark: SparkSession, base_dir: str, tree: clf.CategoryTree | None) -> DataFrame:
    from ..functions.skills import lexicon_scores, total_skills

    tree = tree or trained_category_tree(spark, base_dir)
    req = tables.category_requests(spark, base_dir).select(
        "request_id", *lexicon_scores("skills_text"), total_skills("skills_text").alias("total_skills"),
        (F.col("salary_lakh") * 100000.0).alias("salary_num"),
    )
    return tree.predict(req)


def category_request_scoring(spark: SparkSession, base_dir: str, tree: clf.CategoryTree | None = None) -> DataFrame:
    """Predicted job family and confidence for every classification request.

    Scores with ``tree``, or else with one trained on the postings under ``base_dir``.
    """
    return _scored_categories(spark, base_dir, tree).select(
        "request_id", "data_score", "engineering_score", "management_score", "total_skills", "salary_num",
        "predicted_category", "confidence",
    )


def india_jobs_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every India posting with a job family and a yearly salary, written as a table.

    Its own where readable, else a trained model's; two columns tell which.
    """
    india = spread(tables.india_postings(spark, base_dir).select("posting_id", "title", "skills", "salary"))
    completed = complete_postings(india, trained_category_tree(spark, base_dir), trained_salary_model(spark, base_dir))
    return write_parquet(completed, new_work_path(spark, "india_jobs_completed"))


def category_request_probabilities(spark: SparkSession, base_dir: str, tree: clf.CategoryTree | None = None) -> DataFrame:
    """The probability of every job family for each classification request that can be scored."""
    scored = _scored_categories(spark, base_dir, tree)
    return scored.select("request_id", F.explode("probabilities").alias("category", "probability"))


def _rule_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_features(spark, base_dir).withColumn("predicted", clf.rule_prediction())


def category_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against rule-predicted job family, all nine cells."""
    return clf.confusion_matrix(_rule_predicted(spark, base_dir))


def category_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, per-class and averaged precision, recall and F1 of the rule prediction."""
    return clf.classification_report(clf.confusion_matrix(_rule_predicted(spark, base_dir)))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the classifier's five features."""
    return describe_numeric(category_features(spark, base_dir), list(clf.FEATURES))


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the text labels used by the salary model and the classifier."""
    rows = reg.conform_salary_input(jobs_table(spark, base_dir))
    feats = category_features(spark, base_dir)

    def codes(df, col, name):
        labels = df.where(F.col(col).isNotNull()).select(F.col(col).alias("label")).distinct()
        return labels.select(
            F.lit(name).alias("column_name"), "label",
            (F.dense_rank().over(Window.orderBy("label")) - 1).cast("int").alias("code"),
        )

    return codes(rows, "source", "source").unionByName(codes(rows, "job_category", "job_category")).unionByName(
        codes(feats, "category", "category")
    )

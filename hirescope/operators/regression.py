"""Salary model: feature building, least-squares fit, metrics and scoring.

Input columns are resolved by alias once per table (from ``df.columns``, no
data scan), so the merged jobs table and the clustering output are both valid
training input.  Encoders are fitted on the rows before the outlier trim.
The fit is MLlib's normal-equation least squares (a distributed Gram-matrix
aggregate, solved on the driver for four features); scoring is a projection
with the coefficients as literals, so it has no shuffle and works unchanged
on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.salary import salary_lakhs_loose
from ..functions.skills import skills_count
from ..functions.text import clamp, parse_integer, parse_number, strip_ws
from ..functions.titles import BANDS, experience_band, title_years
from .cleaning import quantile_of

FEATURES = ("experience_required", "skills_count", "location_enc", "job_category_enc")

# Column aliases, in priority order: the first present wins.
SALARY_ALIASES = ("salary", "salary_num", "salary_inr", "pay", "ctc", "package")
SKILLS_ALIASES = ("skills", "skill", "skill_set", "key_skills", "skills_list")
EXPERIENCE_ALIASES = ("experience_required", "experience", "exp", "years_exp", "min_experience")
TITLE_ALIASES = ("title", "job_title", "position", "role", "jobtitle")
LOCATION_ALIASES = ("source",)
CATEGORY_ALIASES = ("cluster_label",)

DEFAULT_CATEGORY = "Mid-Level Specialist"


def _first_present(df: DataFrame, aliases) -> str | None:
    lowered = {c.strip().lower().replace(" ", "_"): c for c in df.columns}
    for a in aliases:
        if a in lowered:
            return lowered[a]
    return None


def conform_salary_input(df: DataFrame, keys=("source", "posting_id")) -> DataFrame:
    """Resolve the model's inputs by alias into canonical columns.

    Output: keys, salary_num, skills_count, experience_required (unclamped,
    NULL kept), source (NULL when absent) and job_category.
    """
    sal = _first_present(df, SALARY_ALIASES)
    if sal is None:
        raise ValueError("no salary column among " + ", ".join(SALARY_ALIASES))
    is_text = dict(df.dtypes)[sal] == "string"
    salary = salary_lakhs_loose(sal) if is_text else F.col(sal).cast("double")

    sk = _first_present(df, SKILLS_ALIASES)
    skills = skills_count(sk) if sk else F.lit(3)

    ex = _first_present(df, EXPERIENCE_ALIASES)
    ti = _first_present(df, TITLE_ALIASES)
    if ex:
        exp = parse_number(F.col(ex).cast("string")) if dict(df.dtypes)[ex] == "string" else F.col(ex).cast("double")
    elif ti:
        exp = title_years(ti)
    else:
        exp = F.lit(3.0)

    loc = _first_present(df, LOCATION_ALIASES)
    location = F.col(loc) if loc else F.lit(None).cast("string")
    cat = _first_present(df, CATEGORY_ALIASES)

    present_keys = [k for k in keys if k in df.columns and k != "source"]
    out = df.select(
        location.alias("source"),
        *present_keys,
        salary.alias("salary_num"),
        skills.cast("int").alias("skills_count"),
        exp.alias("experience_required"),
        *([F.col(cat).alias("_category")] if cat else []),
    )
    out = out.where(F.col("salary_num").isNotNull())
    out = out.withColumn("experience_required", clamp(F.coalesce("experience_required", F.lit(3.0)), 0.0, 20.0))
    if cat:
        category = F.coalesce(F.col("_category"), F.lit(DEFAULT_CATEGORY))
        out = out.withColumn("job_category", category).drop("_category")
    else:
        out = out.withColumn("job_category", experience_band("experience_required"))
    return out


@dataclass
class LabelCodes:
    """Codes 0, 1, 2 ... over distinct labels in code-point order."""

    labels: list[str]

    def code(self, c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        expr = None
        for i, label in enumerate(self.labels):
            expr = F.when(col == F.lit(label), F.lit(i)) if expr is None else expr.when(col == F.lit(label), F.lit(i))
        return (expr if expr is not None else F.lit(None)).cast("int")


def fit_codes(df: DataFrame, column: str) -> LabelCodes:
    """Distinct non-NULL labels of a low-cardinality column, sorted by code point."""
    return fit_codes_many(df, [column])[column]


def fit_codes_many(df: DataFrame, columns) -> dict:
    """``fit_codes`` for several low-cardinality columns in one aggregation pass."""
    row = df.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return {c: LabelCodes(sorted(row[c] or [], key=lambda s: s.encode("utf-8"))) for c in columns}


def encode(df: DataFrame, location: LabelCodes, category: LabelCodes) -> DataFrame:
    src = location.code("source") if location.labels else F.lit(0)
    return df.withColumn("location_enc", F.coalesce(src, F.lit(0)).cast("int")).withColumn(
        "job_category_enc", category.code("job_category")
    )


def trim_top_percent(df: DataFrame, column: str = "salary_num", q: float = 0.99) -> DataFrame:
    """Keep rows at or below the interpolated ``q`` quantile (upper tail only)."""
    return df.where(F.col(column) <= quantile_of(df, column, q))


@dataclass
class SalaryModel:
    coefficients: dict
    intercept: float
    location: LabelCodes
    category: LabelCodes
    metrics: list = field(default_factory=list)

    def prediction(self, exp="experience_required", skills="skills_count", loc="location_enc",
                   cat="job_category_enc") -> Column:
        cols = {"experience_required": exp, "skills_count": skills, "location_enc": loc, "job_category_enc": cat}
        total = F.lit(float(self.intercept))
        for name in FEATURES:
            b = float(self.coefficients.get(name, 0.0))
            c = cols[name]
            total = total + F.lit(b) * (F.col(c) if isinstance(c, str) else c).cast("double")
        return total

    def equation(self) -> str:
        parts = [f"{self.intercept:.4f}"]
        for name in FEATURES:
            b = float(self.coefficients.get(name, 0.0))
            parts.append(f"{'+' if b >= 0 else '-'} {abs(b):.4f}*{name}")
        return "salary = " + " ".join(parts)


def fit_salary_model(train: DataFrame, location: LabelCodes, category: LabelCodes) -> SalaryModel:
    """Unpenalised least squares with an intercept on the train rows.

    Features that are constant on the train rows get coefficient 0 and are left
    out of the fit.
    """
    stats = train.agg(*[F.stddev_pop(c).alias(c) for c in FEATURES], F.avg("salary_num").alias("_y")).first()
    varying = [c for c in FEATURES if stats[c] is not None and stats[c] > 0]
    coefs = {c: 0.0 for c in FEATURES}
    if not varying:
        return SalaryModel(coefs, float(stats["_y"] or 0.0), location, category)
    assembled = VectorAssembler(inputCols=varying, outputCol="_x").transform(train)
    lr = LinearRegression(featuresCol="_x", labelCol="salary_num", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(assembled)
    for name, b in zip(varying, model.coefficients.toArray()):
        coefs[name] = float(b)
    return SalaryModel(coefs, float(model.intercept), location, category)


def regression_metrics(scored: DataFrame, label: str = "salary_num", pred: str = "prediction",
                       by: str = "split", digits: int = 4) -> DataFrame:
    """Rows, MAE, RMSE and R^2 (against the population variance) per split."""
    e = F.col(label) - F.col(pred)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(label).alias("var"),
    )
    r2 = (
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var"))
        .when(F.col("mse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        by, "rows", F.round("mae", digits).alias("mae"), F.round(F.sqrt("mse"), digits).alias("rmse"),
        F.round(r2, digits).alias("r2"),
    )


def known_category(c: Column, model: SalaryModel) -> Column:
    """The category, or the model's second one in alphabetical order (or only one) where it knows no such."""
    cats = model.category.labels
    fallback = sorted(cats)[1] if len(cats) > 1 else (cats[0] if cats else DEFAULT_CATEGORY)
    return F.when(c.isin(*cats) if cats else F.lit(False), c).otherwise(F.lit(fallback))


def sanitize_requests(df: DataFrame, model: SalaryModel) -> DataFrame:
    """Defaults, clamps and codes for scoring inputs given as text.

    Experience: a plain decimal number, else 3.0, clamped to 0-20.  Skill count:
    an integer numeral, else 3, clamped to 1-30.  Location: 'global' or else
    'india'.  Category: NULL gives Mid-Level Specialist; an unknown one becomes
    the second known category in alphabetical order (or the only one).
    """
    exp = clamp(F.coalesce(parse_number(F.col("experience").cast("string")), F.lit(3.0)), 0.0, 20.0)
    sk = F.coalesce(parse_integer(F.col("skills_count").cast("string")), F.lit(3))
    sk = F.when(sk < 1, F.lit(1)).when(sk > 30, F.lit(30)).otherwise(sk).cast("int")
    loc = F.lower(strip_ws(F.col("location")))
    loc = F.when(loc == "global", F.lit("global")).otherwise(F.lit("india"))
    known = known_category(strip_ws(F.col("job_category")), model)
    cat = F.when(F.col("job_category").isNull(), F.lit(DEFAULT_CATEGORY)).otherwise(known)
    return df.withColumns({
        "experience_used": exp,
        "skills_count_used": sk,
        "location_used": loc,
        "job_category_used": cat,
    })


def score_requests(df: DataFrame, model: SalaryModel) -> DataFrame:
    """Sanitised inputs plus ``predicted_salary`` = max(0, round(prediction, 2))."""
    s = sanitize_requests(df, model)
    loc_code = F.coalesce(model.location.code("location_used"), F.lit(0))
    cat_code = model.category.code("job_category_used")
    pred = model.prediction("experience_used", "skills_count_used", loc_code, cat_code)
    return s.withColumn("predicted_salary", F.greatest(F.lit(0.0), F.round(pred, 2)))


def one_decimal(x: Column) -> Column:
    """A number from 0 to 20 as text with one decimal, rounded from its exact binary value, ties to even."""
    one = 1 << 58
    tenths = ((x - F.floor(x)) * F.lit(float(one))).cast("long") * 10
    digit, rest = F.shiftright(tenths, 58), tenths % one
    up = (rest > one // 2) | ((rest == one // 2) & (digit % 2 == 1))
    rounded = F.floor(x) * 10 + digit + up.cast("int")
    return F.concat_ws(".", F.floor(rounded / 10), rounded % 10)


def interpretation() -> Column:
    """A readable sentence for a scored request."""
    market = F.when(F.col("location_used") == "global", F.lit("Global")).otherwise(F.lit("India"))
    return F.format_string(
        "With %s yr(s) experience, %d skill(s), %s market, %s → Predicted Salary: ₹%.2f Lakhs p.a.",
        one_decimal(F.col("experience_used")), F.col("skills_count_used"), market, F.col("job_category_used"),
        F.col("predicted_salary"),
    )


BANDS_IN_ORDER = BANDS

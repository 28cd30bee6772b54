"""Feature encoding for job clustering: top-skill flags, salary and experience.

Fitting collects only the top-skill list (at most ``top_n`` strings) and one
row of means and deviations; the transform then uses them as literals, so
every row is encoded by a projection with no join or shuffle.  Features stay
an ``array<double>`` until an estimator needs a vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.skills import skills_list
from ..functions.text import EDGE_SPACE
from ..session import cut_lineage
from .skills import top_skills

NUM_FEATURES = ("salary_num", "experience_required")


def fit_top_skills(jobs: DataFrame, top_n: int = 20) -> list[str]:
    """The ``top_n`` most demanded skills in rank order (at most ``top_n`` strings)."""
    return [r["skill"] for r in top_skills(jobs, top_n).orderBy("rank").collect()]


def filtered_skills(skills_col: str, vocab: list[str]) -> Column:
    """Trimmed list items found in ``vocab``, order and repeats kept; else ['other']."""
    allowed = F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>")
    items = F.transform(skills_list(skills_col), lambda x: F.regexp_replace(x, EDGE_SPACE, ""))
    kept = F.filter(items, lambda x: F.array_contains(allowed, x))
    # As the one item of an array, so that the list is parsed once and not for each mention.
    return F.transform(F.array(kept), lambda own: F.when(F.size(own) > 0, own).otherwise(F.array(F.lit("other"))))[0]


def raw_feature_columns(rows: DataFrame, vocab: list[str], top_n: int = 20) -> DataFrame:
    """Rows with ``skills_filtered`` and the unscaled features f0 .. f{top_n+1}.

    A rank without a skill (fewer than ``top_n`` distinct skills) is all zeros.
    """
    with_skills = rows.withColumn("skills_filtered", filtered_skills("skills", vocab))
    flags = []
    for i in range(top_n):
        hit = F.array_contains("skills_filtered", F.lit(vocab[i])).cast("double") if i < len(vocab) else F.lit(0.0)
        flags.append(hit.alias(f"f{i}"))
    nums = [F.col(c).cast("double").alias(f"f{top_n + j}") for j, c in enumerate(NUM_FEATURES)]
    return with_skills.select("*", *flags, *nums)


def restrict_skills(df: DataFrame, vocab: list[str], skills_col: str = "skills",
                    out_col: str = "skills_filtered") -> DataFrame:
    """Keep each row's trimmed list items found in ``vocab`` (an element-wise semi-join)."""
    return df.withColumn(out_col, filtered_skills(skills_col, vocab))


def multi_hot(df: DataFrame, vocab: list[str], list_col: str = "skills_filtered", prefix: str = "skill_") -> DataFrame:
    """One 0/1 column per vocabulary skill, named by rank (skills may contain dots)."""
    return df.select("*", *[
        F.array_contains(list_col, F.lit(v)).cast("int").alias(f"{prefix}{i + 1}") for i, v in enumerate(vocab)
    ])


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std per column, 0 where the std is 0.

    One aggregation pass gives the means and deviations (2 numbers per column),
    which are then applied as literals.
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        out.append((((F.col(c) - F.lit(m)) / F.lit(s)) if m is not None and s else F.lit(0.0)).alias(c))
    return df.select(*[c for c in df.columns if c not in cols], *out)


@dataclass
class JobFeatureEncoder:
    """Fitted encoding: the top skills and each feature's mean and population std."""

    skills: list[str]
    means: list[float]
    stds: list[float]
    top_n: int = 20

    @property
    def columns(self) -> list[str]:
        return [f"f{i}" for i in range(self.top_n + len(NUM_FEATURES))]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``skills_filtered`` and the standardised ``features`` array."""
        return self.scale(raw_feature_columns(rows, self.skills, self.top_n))

    def scale(self, raw: DataFrame) -> DataFrame:
        """Replace the columns of ``raw_feature_columns`` by the standardised ``features`` array."""
        scaled = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            if s is None or s <= 0 or m is None:
                scaled.append(F.lit(0.0))
            else:
                scaled.append((F.col(c) - F.lit(m)) / F.lit(s))
        return raw.select(
            *[c for c in raw.columns if c not in self.columns],
            F.array(*scaled).alias("features"),
        )


def fit_job_features(jobs: DataFrame, top_n: int = 20) -> JobFeatureEncoder:
    """Fit the encoding on the jobs table.

    The top skills are ranked over all merged jobs; means and population
    standard deviations come from one aggregate pass over the rows with a
    salary figure.  Only these few numbers reach the driver.
    """
    skills = fit_top_skills(jobs, top_n)
    return fit_scaling(raw_feature_columns(jobs.where(F.col("salary_num").isNotNull()), skills, top_n), skills, top_n)


def fit_scaling(raw: DataFrame, skills: list[str], top_n: int = 20) -> JobFeatureEncoder:
    """The encoder for ``skills``, with means and deviations of the columns of ``raw_feature_columns``."""
    cols = [f"f{i}" for i in range(top_n + len(NUM_FEATURES))]
    stats = raw.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [stats[f"m{i}"] for i in range(len(cols))]
    stds = [stats[f"s{i}"] for i in range(len(cols))]
    return JobFeatureEncoder(skills, means, stds, top_n)


def job_feature_matrix(jobs: DataFrame, top_n: int = 20, encoder: JobFeatureEncoder | None = None,
                       skills: list[str] | None = None) -> DataFrame:
    """Clusterable jobs (a salary figure present) with ``skills_filtered`` and 22 features.

    Without an ``encoder`` one is fitted, for ``skills`` or else the most demanded ones.  The unscaled features are then written first, so
    that skill lists are parsed once for the fit and the result.
    """
    rows = jobs.where(F.col("salary_num").isNotNull())
    if encoder:
        return encoder.transform(rows)
    skills = fit_top_skills(jobs, top_n) if skills is None else skills
    raw = cut_lineage(raw_feature_columns(rows, skills, top_n), "features")
    return fit_scaling(raw, skills, top_n).scale(raw)

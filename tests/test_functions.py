"""Golden cases for the column expressions, on small rows built here.

Expected values follow the documented behaviour of each parser and keyword
rule, including the odd inputs (padding, tabs, units, NULLs).
"""

from __future__ import annotations

import pytest

from hirescope.functions.experience import capped_years, description_years
from hirescope.functions.posts import engagement_score, short_text, tokens
from hirescope.functions.salary import salary_lakhs, salary_lakhs_loose, salary_rupees
from hirescope.functions.skills import lexicon_scores, skill_items, skills_count, skills_list, total_skills
from hirescope.functions.text import parse_integer, parse_number
from hirescope.functions.titles import experience_band, title_category, title_level, title_years


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


SALARIES = [
    ("7.8L", 7.8, 7.8, 780000.0),
    ("12.8L", 12.8, 12.8, 1280000.0),
    ("10.31", 10.31, 10.31, 10.31),
    ("7.8 l", 7.8, 7.8, 780000.0),
    ("₹7.8L", None, 7.8, None),
    ("₹ 7.8 L", None, 7.8, None),
    ("1,200", 1200.0, 1200.0, None),
    ("50K", None, None, 50000.0),
    ("450K", None, None, 450000.0),
    ("7 8", None, 78.0, None),
    ("7.8 LPA", None, None, None),
    ("5-7L", None, None, None),
    ("5F", None, None, None),
    ("NaN", None, None, None),
    ("inf", None, None, None),
    ("1_0", None, None, None),
    ("Not disclosed", None, None, None),
    ("  \t7.8L\t ", 7.8, 7.8, 780000.0),
    ("", None, None, None),
    (None, None, None, None),
]


def test_salary_parsers(spark):
    df = one_col(spark, [s[0] for s in SALARIES])
    rows = df.select(
        "v", salary_lakhs("v").alias("a"), salary_lakhs_loose("v").alias("b"), salary_rupees("v").alias("c")
    ).collect()
    got = {r["v"]: (r["a"], r["b"], r["c"]) for r in rows}
    for raw, a, b, c in SALARIES:
        ga, gb, gc = got[raw]
        assert ga == pytest.approx(a) if a is not None else ga is None, (raw, ga)
        assert gb == pytest.approx(b) if b is not None else gb is None, (raw, gb)
        assert gc == pytest.approx(c) if c is not None else gc is None, (raw, gc)


DESCRIPTIONS = [
    ("4+ years", 4.0), ("4 + years", 4.0), ("3-5 years", 4.0), ("3 years of exp", 3.0), ("minimum 3", 3.0),
    ("at least 6 years", 6.0), ("5 yrs", 5.0), ("3 TO 6 Years", 4.5), ("2-4 years, ideally 8+ years", 8.0),
    ("3–5 years of experience", 5.0), ("2.5+ years", 5.0), ("1-2 yrs", 2.0), ("minimum 50 employees", 50.0),
    ("minimum of 3 years", None), ("Training provided", None), (None, None),
]


def test_description_years(spark):
    df = one_col(spark, [d[0] for d in DESCRIPTIONS])
    rows = df.select("v", description_years("v").alias("y"), capped_years(description_years("v")).alias("c")).collect()
    got = {r["v"]: (r["y"], r["c"]) for r in rows}
    for text, want in DESCRIPTIONS:
        y, c = got[text]
        assert y == want, text
        assert c == (None if want is None else min(want, 20.0)), text


TITLES = [
    ("Senior Data Scientist", 3, 7.0, "Data"),
    ("Junior Java Developer", 1, 1.0, "Engineering"),
    ("Associate Director", 3, 7.0, "Management"),
    ("Data Architect", 2, 3.0, "Data"),
    ("HTML Engineer", 2, 3.0, "Data"),
    ("Studios Manager", 3, 7.0, "Engineering"),
    ("Doctor", 2, 3.0, "Management"),
    ("International Buyer", 1, 1.0, None),
    ("Sr Analyst", 2, 3.0, None),
    ("VP", 3, 7.0, None),
    ("Staff Nurse", 3, 7.0, None),
    (None, 2, 3.0, None),
]


def test_title_rules(spark):
    df = one_col(spark, [t[0] for t in TITLES])
    rows = df.select("v", title_level("v").alias("l"), title_years("v").alias("y"),
                     title_category("v").alias("c")).collect()
    got = {r["v"]: (r["l"], r["y"], r["c"]) for r in rows}
    for title, level, years, cat in TITLES:
        assert got[title] == (level, years, cat), title


SKILLS = [
    ("python, sql, machine learning, pandas, numpy, tensorflow", 6, 6, (6, 0, 0)),
    ("java, spring, kubernetes, docker, aws, algorithms, data structures", 7, 7, (0, 7, 0)),
    ("leadership, excel, communication, project management, agile, scrum", 6, 6, (0, 0, 6)),
    ("python, aws, spark, hadoop, data visualization, tableau", 6, 6, (5, 1, 0)),
    ("JavaScript, MySQL", 2, 2, (1, 3, 0)),
    ("Power BI", 1, 1, (2, 0, 0)),
    ("SQL,, sql,", 2, 4, (1, 0, 0)),
    (" \t, ,", 1, 3, (0, 0, 0)),
    (None, 1, 0, (0, 0, 0)),
]


def test_skill_counts_and_scores(spark):
    df = one_col(spark, [s[0] for s in SKILLS])
    rows = df.select("v", skills_count("v").alias("n"), total_skills("v").alias("t"), *lexicon_scores("v")).collect()
    got = {r["v"]: (r["n"], r["t"], (r["data_score"], r["engineering_score"], r["management_score"])) for r in rows}
    for text, n, t, scores in SKILLS:
        assert got[text] == (n, t, scores), text


def test_skill_lists(spark):
    df = one_col(spark, ["SQL,, sql,", "Power BI", None, " AWS\t , PostgreSQL"])
    rows = {r["v"]: (r["l"], r["i"]) for r in df.select("v", skills_list("v").alias("l"),
                                                        skill_items("v").alias("i")).collect()}
    assert rows["SQL,, sql,"] == (["sql", "", "sql", ""], ["sql", "sql"])
    assert rows["Power BI"] == (["power bi"], ["power bi"])
    assert rows[None] == ([""], None)
    assert rows[" AWS\t , PostgreSQL"] == ([" aws\t ", "postgresql"], ["aws", "postgresql"])


def test_numerals_too_long_for_64_bits_keep_their_sign(spark):
    df = one_col(spark, ["12345678901234567890", " -12345678901234567890 ", "+99999999999999999999", "00000000000000000000007"])
    assert [r[0] for r in df.select(parse_integer("v")).collect()] == [2**63 - 1, -(2**63), 2**63 - 1, 7]


def test_numbers_and_bands(spark):
    df = one_col(spark, ["4", " 6 ", "2.5", "-1", "abc", "NaN", "inf", "5F", "", "5.7", "7.0", "1e2", None])
    rows = {r["v"]: (r["d"], r["i"]) for r in df.select(
        "v", parse_number("v").alias("d"), parse_integer("v").alias("i")).collect()}
    assert rows["4"] == (4.0, 4) and rows[" 6 "] == (6.0, 6) and rows["2.5"] == (2.5, None)
    assert rows["-1"] == (-1.0, -1) and rows["1e2"] == (100.0, None)
    for bad in ("abc", "NaN", "inf", "5F", "", None):
        assert rows[bad] == (None, None), bad
    assert rows["5.7"] == (5.7, None) and rows["7.0"] == (7.0, None)
    bands = one_col(spark, [2.0, 2.5, 6.0, None], "double").select(experience_band("v").alias("b")).collect()
    assert [r["b"] for r in bands] == ["Entry-Level Analyst", "Mid-Level Specialist", "Senior Leadership", None]


def test_post_expressions(spark):
    df = spark.createDataFrame(
        [(10, 3, 1, "Halo Dunia! naïve café_x a 12"), (None, None, None, "x" * 120)],
        "favorite_count bigint, retweet_count bigint, reply_count bigint, t string",
    )
    rows = df.select(engagement_score().alias("e"), tokens("t").alias("k"), short_text("t").alias("s")).collect()
    assert rows[0]["e"] == 17.5 and rows[1]["e"] == 0.0
    assert rows[0]["k"] == ["halo", "dunia", "naïve", "café_x", "12"]
    assert rows[1]["s"] == "x" * 100 + "..." and rows[0]["s"].endswith("...")


def test_expressions_are_jvm_only(spark):
    """No Python UDF appears in a plan built from the expressions."""
    df = one_col(spark, ["Senior Data Scientist"]).select(
        salary_rupees("v"), title_category("v"), description_years("v"), *lexicon_scores("v"), skills_count("v")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() == 1

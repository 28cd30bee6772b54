"""Salary text parsers.

The three job workloads read the India feed's free-text salary differently,
so each reading is its own expression:

* ``salary_lakhs``: strict lakhs, used by clustering (``7.8L`` -> 7.8).
* ``salary_lakhs_loose``: lakhs that also tolerate the rupee sign and inner
  spaces, used by the salary model.
* ``salary_rupees``: rupees with ``L`` (lakh) and ``K`` (thousand) units, used
  by the job-family classifier (``7.8L`` -> 780000).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, parse_number, strip_ws


def salary_lakhs(c: Column | str) -> Column:
    """Trim, upper-case, delete every ``L`` and comma, trim, parse."""
    s = F.translate(F.upper(strip_ws(c)), "L,", "")
    return parse_number(s)


def salary_lakhs_loose(c: Column | str) -> Column:
    """As ``salary_lakhs``, also deleting the rupee sign and spaces."""
    s = F.translate(F.upper(strip_ws(c)), "L₹, ", "")
    return parse_number(s)


def salary_rupees(c: Column | str) -> Column:
    """``L`` multiplies by 100,000, else ``K`` by 1,000, else the number itself."""
    s = F.upper(strip_ws(col_of(c)))
    return (
        F.when(s.contains("L"), parse_number(F.translate(s, "L", "")) * 100000.0)
        .when(s.contains("K"), parse_number(F.translate(s, "K", "")) * 1000.0)
        .otherwise(parse_number(s))
    )

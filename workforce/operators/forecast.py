"""Headcount forecasts per department."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.temporal import as_date, date_lit, month_ends, month_ends_within, pick_latest
from workforce.operators.assignments import dept_assignments, distinct_people
from workforce.schemas import OPEN_END


def headcount_by_month_end(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame, first: _dt.date,
                           last: _dt.date) -> DataFrame:
    """People employed on every month end from ``first`` to ``last`` by home department."""
    rows = dept_assignments(dept_emp, departments).select(
        "*", F.explode(month_ends_within(F.col("from_date"), F.col("to_date"), first, last)).alias("month_end"))
    home = pick_latest(rows, ["emp_no", "month_end"], "dept_no")
    people = distinct_people(employees).select("emp_no", "hire_date")
    return (home.join(people, "emp_no").where(F.col("hire_date") <= F.col("month_end"))
            .groupBy("month_end", "dept_no").agg(F.count("*").alias("headcount")))


def headcount_forecast(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                       cutoff: str | _dt.date = "2025-12-31", years: int = 3) -> DataFrame:
    """Each department's headcount on the twelve month ends after ``cutoff``, a year's end, forecast and actual.

    The forecast adds to the headcount on the cutoff what a department had gained by the same month of a
    year, on average over the last ``years`` years, and so follows trend and season.
    It sees only rows that had begun by the cutoff, and takes an end after the cutoff as open.
    """
    cutoff = as_date(cutoff)
    if (cutoff.month, cutoff.day) != (12, 31):
        raise ValueError(f"the cutoff has to be a year's last day, not {cutoff}")
    day = date_lit(cutoff)
    open_end = F.when(F.col("to_date") > day, date_lit(OPEN_END)).otherwise(F.col("to_date"))
    past = headcount_by_month_end(employees.where(F.col("hire_date") <= day), departments,
                                  dept_emp.where(F.col("from_date") <= day).withColumn("to_date", open_end),
                                  _dt.date(cutoff.year - years, 12, 31), cutoff)
    # A headcount counts for its own month; one at a year's end is also what the next year starts from.
    month, year_end = F.month("month_end"), F.month("month_end") == 12
    gains = past.groupBy("dept_no").agg(
        F.sum(F.when(F.col("month_end") == day, F.col("headcount"))).alias("now"),
        F.sum(F.when(year_end & (F.col("month_end") < day), F.col("headcount"))).alias("starts"),
        *[F.sum(F.when((month == m) & (F.year("month_end") > cutoff.year - years), F.col("headcount"))).alias(f"m{m}")
          for m in range(1, 13)])
    none = F.lit(0)
    months = F.array(*[F.struct(F.lit(d).alias("month_end"), F.greatest(
        F.coalesce("now", none) + (F.coalesce(f"m{d.month}", none) - F.coalesce("starts", none)) / years, F.lit(0.0)).alias("forecast"))
        for d in month_ends(cutoff.year + 1, cutoff.year + 1)])
    forecast = (departments.select("dept_no", "dept_name").join(gains, "dept_no", "left")
                .select("dept_no", "dept_name", F.inline(months)))
    actual = headcount_by_month_end(employees, departments, dept_emp, _dt.date(cutoff.year + 1, 1, 31), _dt.date(cutoff.year + 1, 12, 31))
    return (forecast.join(actual, ["month_end", "dept_no"], "left")
            .select("month_end", "dept_no", "dept_name", "forecast", F.coalesce("headcount", none).cast("long").alias("actual")))

"""Workforce trends over time: hires, leavers, retention, transfers, title and pay changes.

Year-end headcounts explode each interval row into the year ends it covers
(at most one per year of the span, so a bounded factor) and pick one row per
person and date with a partial top-1, instead of joining every row against
every date. Whole-history sequences per person are first reduced to one row
per person and day, which bounds them by the calendar whatever the input size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.temporal import date_lit, pick_latest, year_ends_within
from workforce.operators.assignments import dept_assignments, distinct_people, manager_assignments
from workforce.schemas import OPEN_END

FIRST_YEAR, LAST_YEAR = 1990, 2026


def _people_gender(employees: DataFrame) -> DataFrame:
    return distinct_people(employees).select("emp_no", "gender", "hire_date", "birth_date")


def headcount_by_year(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                      first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """People employed on each 31 December by home department and gender."""
    rows = dept_assignments(dept_emp, departments).select(
        "*", F.explode(year_ends_within(F.col("from_date"), F.col("to_date"), first_year, last_year)).alias("day"))
    home = pick_latest(rows, ["emp_no", "day"], "dept_no")
    people = _people_gender(employees)
    return (home.join(people, "emp_no").where(F.col("hire_date") <= F.col("day"))
            .groupBy(F.year("day").alias("year"), "dept_no", "dept_name", "gender")
            .agg(F.count(F.lit(1)).alias("headcount")))


def hires_by_year_gender(employees: DataFrame) -> DataFrame:
    """Distinct people hired per calendar year and gender."""
    return (distinct_people(employees).groupBy(F.year("hire_date").alias("year"), "gender")
            .agg(F.count(F.lit(1)).alias("hires")))


def separations_by_year_gender(employees: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """People whose last membership day is before the open end, per year of that day and gender."""
    last = dept_emp.groupBy("emp_no").agg(F.max("to_date").alias("last_day"))
    left = last.where(F.col("last_day") < date_lit(OPEN_END))
    return (left.join(_people_gender(employees), "emp_no")
            .groupBy(F.year("last_day").alias("year"), "gender").agg(F.count(F.lit(1)).alias("separations")))


def retention_by_hire_cohort(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                             years: int = 5, census: str | _dt.date = "2026-12-31") -> DataFrame:
    """Per hire year and gender: hired, eligible (anniversary by the census day) and retained.

    The anniversary is the hire date plus ``years`` calendar years (29
    February maps to 28 February); a person is retained when a membership of
    a known department is active on it.
    """
    people = _people_gender(employees).withColumn("anniv", F.add_months("hire_date", 12 * years))
    eligible = people.where(F.col("anniv") <= date_lit(census))
    # Employed on a day means inside the union of known memberships: merged
    # spells answer that with at most one row per person and start day.
    from workforce.operators.timeline import merge_intervals
    known = dept_assignments(dept_emp, departments).where(F.col("to_date").isNotNull())
    members = merge_intervals(known).select("emp_no", F.col("spell_from").alias("m_from"),
                                            F.col("spell_to").alias("m_to"))
    retained = (eligible.alias("p").join(members.alias("m"), (F.col("p.emp_no") == F.col("m.emp_no"))
                                         & (F.col("m.m_from") <= F.col("p.anniv"))
                                         & (F.col("m.m_to") >= F.col("p.anniv")), "left_semi")
                .select("emp_no", F.lit(True).alias("retained")))
    flags = (people.join(retained, "emp_no", "left")
             .select("emp_no", "gender", "hire_date", (F.col("anniv") <= date_lit(census)).alias("eligible"),
                     F.coalesce("retained", F.lit(False)).alias("retained")))
    return flags.groupBy(F.year("hire_date").alias("hire_year"), "gender").agg(
        F.count(F.lit(1)).alias("hired"), F.count_if("eligible").alias("eligible"),
        F.count_if("retained").alias("retained"))


def tenure_by_dept_gender(snapshot: DataFrame) -> DataFrame:
    """Mean days of service on the snapshot date, by home department and gender."""
    return snapshot.groupBy("dept_no", "dept_name", "gender").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.datediff("as_of", "hire_date").cast("double")).alias("avg_tenure_days"))


def title_changes_by_gender(employees: DataFrame, titles: DataFrame) -> DataFrame:
    """Title rows starting after the person's first title, per year and gender."""
    rows = titles.select("emp_no", "title", "from_date", "to_date").distinct()
    first = rows.groupBy("emp_no").agg(F.min("from_date").alias("first_from"))
    changes = rows.join(first, "emp_no").where(F.col("from_date") > F.col("first_from"))
    return (changes.join(_people_gender(employees).select("emp_no", "gender"), "emp_no")
            .groupBy(F.year("from_date").alias("year"), "gender").agg(F.count(F.lit(1)).alias("title_changes")))


def raise_stats_by_gender(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Count and mean relative size of pay changes per year and gender.

    Salary rows are first reduced to one per person and start day (latest
    end, then greatest amount), a partial aggregate that bounds each
    person's sequence by the calendar; the previous amount is then a ``lag``
    over that short sequence.
    """
    per_day = (salaries.where(F.col("salary").isNotNull())
               .groupBy("emp_no", "from_date").agg(F.max(F.struct("to_date", "salary")).alias("k"))
               .select("emp_no", "from_date", F.col("k.salary").alias("salary")))
    w = Window.partitionBy("emp_no").orderBy("from_date")
    steps = per_day.withColumn("prev", F.lag("salary").over(w)).where(F.col("prev") > 0)
    changes = steps.select("emp_no", "from_date", (F.col("salary") / F.col("prev") - 1).alias("change"))
    return (changes.join(_people_gender(employees).select("emp_no", "gender"), "emp_no")
            .groupBy(F.year("from_date").alias("year"), "gender")
            .agg(F.count(F.lit(1)).alias("changes"), F.avg("change").alias("avg_change")))


def manager_gender_share_by_year(employees: DataFrame, departments: DataFrame, dept_manager: DataFrame,
                                 first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Distinct people managing a known department on each 31 December, by gender."""
    terms = manager_assignments(dept_manager, departments).select(
        "emp_no", F.explode(year_ends_within(F.col("from_date"), F.col("to_date"), first_year, last_year)).alias("day"))
    managing = terms.select("emp_no", F.year("day").alias("year")).distinct()
    return (managing.join(_people_gender(employees).select("emp_no", "gender"), "emp_no")
            .groupBy("year", "gender").agg(F.count(F.lit(1)).alias("managers")))


def manager_tenure(employees: DataFrame, departments: DataFrame, dept_manager: DataFrame,
                   until: _dt.date = _dt.date(2026, 12, 31)) -> DataFrame:
    """Length in days of each management term, beside the mean for its department and the manager's gender.

    A term that still runs on ``until`` counts up to that day. Terms of unknown departments or
    people, terms that start later, and terms that end before they start are left out.
    """
    last = date_lit(until)
    terms = (dept_manager.filter((F.col("from_date") <= last) & (F.col("to_date") >= F.col("from_date")))
             .join(departments.select("dept_no", "dept_name"), "dept_no")
             .join(employees.select("emp_no", "gender").distinct(), "emp_no")
             .withColumn("days", F.datediff(F.least("to_date", last), "from_date") + 1))
    means = terms.groupBy(F.col("dept_no").alias("d"), F.col("gender").alias("g")).agg(F.avg("days").alias("avg_days"))
    return terms.join(means, (F.col("dept_no") == F.col("d")) & F.col("gender").eqNullSafe(F.col("g"))).select(
        "emp_no", "dept_no", "dept_name", "gender", "from_date", "to_date", "days",
        (F.col("to_date") <= last).alias("ended"), "avg_days")


def manager_term_turnover(departments: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """People who were in the managed department at the start and end of each management term, joined and departed.

    Counts follow from two running totals per department, of memberships begun and of those
    ended by a day, so terms and memberships are never paired.
    """
    terms = (dept_manager.where("from_date <= to_date").join(departments.select("dept_no", "dept_name"), "dept_no")
             .select("emp_no", "dept_no", "dept_name", "from_date", "to_date"))
    members = dept_emp.select("emp_no", "dept_no", "from_date", "to_date").where("from_date <= to_date").distinct()
    days = F.array(F.struct(F.col("from_date").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                   F.struct(F.date_add("to_date", 1).alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))
    asked = terms.select("dept_no", F.explode(F.array("from_date", "to_date")).alias("day"), F.lit(0).alias("begun"),
                         F.lit(0).alias("ended"))
    totals = (members.select("dept_no", F.inline(days)).unionByName(asked).groupBy("dept_no", "day")
              .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")))
    upto = Window.partitionBy("dept_no").orderBy("day")  # at most one row per day
    totals = totals.select("dept_no", "day", F.sum("begun").over(upto).alias("begun"), F.sum("ended").over(upto).alias("ended"))

    def at(side: str) -> DataFrame:
        return totals.select("dept_no", F.col("day").alias(f"{side}_date"), F.struct("begun", "ended").alias(side))

    counted = terms.join(at("from"), ["dept_no", "from_date"]).join(at("to"), ["dept_no", "to_date"])
    at_start, joined = F.col("from.begun") - F.col("from.ended"), F.col("to.begun") - F.col("from.begun")
    departed = F.col("to.ended") - F.col("from.ended")
    return counted.select(
        "emp_no", "dept_no", "dept_name", "from_date", "to_date", at_start.alias("at_start"), joined.alias("joined"),
        departed.alias("departed"), (F.col("to.begun") - F.col("to.ended")).alias("at_end"),
        F.when(at_start + joined != 0, departed / (at_start + joined)).alias("turnover"))


def manager_coverage_by_year(departments: DataFrame, dept_manager: DataFrame, first_year: int = FIRST_YEAR,
                             last_year: int = LAST_YEAR) -> DataFrame:
    """Per 31 December: known departments, those with an active manager, and the share without one.

    Terms are exploded into the year ends they cover (at most one per year)
    and reduced to distinct (year, department) pairs; the department count
    comes from the dimension.
    """
    terms = manager_assignments(dept_manager, departments).select(
        "dept_no", F.explode(year_ends_within(F.col("from_date"), F.col("to_date"), first_year, last_year)).alias("day"))
    managed = terms.select(F.year("day").alias("year"), "dept_no").distinct().groupBy("year").agg(
        F.count(F.lit(1)).alias("managed"))
    total = departments.select(F.countDistinct("dept_no")).scalar()
    years = departments.sparkSession.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return (years.join(managed, "year", "left")
            .select("year", total.alias("departments"), F.coalesce("managed", F.lit(0)).cast("long").alias("managed"))
            .withColumn("unmanaged_share", 1 - F.col("managed") / F.col("departments")))


def dept_transfers(departments: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """Moves between consecutive memberships with different departments, per year and pair.

    A person's distinct memberships are ordered by start, end and department.
    Consecutive pairs are found in two parts, neither of which puts a
    person's whole history into one window: pairs inside one start day (a
    window per person and day), and the link from each start day's last row
    to the next start day's first row (a window over one row per person and
    day, bounded by the calendar).
    """
    rows = dept_assignments(dept_emp, departments).select("emp_no", "dept_no", "from_date", "to_date").distinct()
    same_day = Window.partitionBy("emp_no", "from_date").orderBy("to_date", "dept_no")
    inside = (rows.withColumn("prev_dept", F.lag("dept_no").over(same_day))
              .select("from_date", "prev_dept", "dept_no"))
    days = rows.groupBy("emp_no", "from_date").agg(
        F.min(F.struct("to_date", "dept_no"))["dept_no"].alias("first_dept"),
        F.max(F.struct("to_date", "dept_no"))["dept_no"].alias("last_dept"))
    by_day = Window.partitionBy("emp_no").orderBy("from_date")
    across = days.select("from_date", F.lag("last_dept").over(by_day).alias("prev_dept"),
                         F.col("first_dept").alias("dept_no"))
    moves = inside.unionByName(across).where(F.col("prev_dept").isNotNull() & (F.col("prev_dept") != F.col("dept_no")))
    return moves.groupBy(F.year("from_date").alias("year"), F.col("prev_dept").alias("from_dept_no"),
                         F.col("dept_no").alias("to_dept_no")).agg(F.count(F.lit(1)).alias("transfers"))


def completed_years(birth: F.Column, day: F.Column) -> F.Column:
    """Whole years between ``birth`` and ``day``."""
    before_birthday = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth)))
    return F.year(day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def headcount_by_age_band(snapshot: DataFrame) -> DataFrame:
    """Snapshot people by ten-year age band (null for an unknown birth date) and gender."""
    age = completed_years(F.col("birth_date"), F.col("as_of"))
    band = (F.floor(age / 10) * 10).cast("int")
    return snapshot.groupBy(band.alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("headcount"))


def pay_by_years_of_service(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Mean pay by completed years of service at the start of each pay row, and gender.

    Every salary row with an amount counts once per occurrence; rows that
    start before the hire date are left out. A grouped aggregate with
    map-side combine, so a person with a very long pay history adds one
    partial row per task and group.
    """
    people = _people_gender(employees).select("emp_no", "gender", "hire_date")
    rows = (salaries.where(F.col("salary").isNotNull()).select("emp_no", "salary", "from_date")
            .join(people, "emp_no").where(F.col("from_date") >= F.col("hire_date")))
    years = completed_years(F.col("hire_date"), F.col("from_date"))
    return rows.groupBy(years.alias("years"), "gender").agg(
        F.count(F.lit(1)).alias("pay_rows"), F.avg("salary").alias("avg_salary"))


# DuckDB statements of the trend queries.
_PEOPLE = "(SELECT DISTINCT emp_no, gender, hire_date, birth_date FROM employees)"
HIRES_BY_YEAR_GENDER_SQL = f"""
SELECT CAST(year(hire_date) AS INT), gender, count(*) FROM {_PEOPLE} GROUP BY ALL
"""
SEPARATIONS_BY_YEAR_GENDER_SQL = f"""
SELECT CAST(year(l.last_day) AS INT), p.gender, count(*)
FROM (SELECT emp_no, max(to_date) AS last_day FROM dept_emp GROUP BY emp_no) l JOIN {_PEOPLE} p USING (emp_no)
WHERE l.last_day < DATE '9999-01-01' GROUP BY ALL
"""
HEADCOUNT_BY_YEAR_SQL = f"""
WITH ye AS (SELECT make_date(y, 12, 31) AS day FROM range(1990, 2027) t(y)),
home AS (
  SELECT ye.day, e.emp_no, e.dept_no, d.dept_name FROM ye
  JOIN dept_emp e ON e.from_date <= ye.day AND e.to_date >= ye.day
  JOIN departments d ON e.dept_no = d.dept_no
  QUALIFY row_number() OVER (PARTITION BY ye.day, e.emp_no ORDER BY e.from_date DESC, e.to_date DESC, e.dept_no DESC) = 1
)
SELECT CAST(year(h.day) AS INT), h.dept_no, h.dept_name, p.gender, count(*)
FROM home h JOIN {_PEOPLE} p USING (emp_no) WHERE p.hire_date <= h.day GROUP BY ALL
"""
RETENTION_BY_HIRE_COHORT_SQL = f"""
WITH p AS (SELECT *, CAST(hire_date + INTERVAL 5 YEAR AS DATE) AS anniv FROM {_PEOPLE}),
r AS (SELECT DISTINCT p.emp_no FROM p JOIN dept_emp e ON p.emp_no = e.emp_no
      JOIN departments d ON e.dept_no = d.dept_no
      WHERE e.from_date <= p.anniv AND e.to_date >= p.anniv AND p.anniv <= DATE '2026-12-31')
SELECT CAST(year(hire_date) AS INT), gender, count(*), count(*) FILTER (WHERE anniv <= DATE '2026-12-31'),
       count(r.emp_no)
FROM p LEFT JOIN r USING (emp_no) GROUP BY ALL
"""
TITLE_CHANGES_BY_GENDER_SQL = f"""
WITH t AS (SELECT DISTINCT emp_no, title, from_date, to_date FROM titles),
f AS (SELECT emp_no, min(from_date) AS first_from FROM t GROUP BY emp_no)
SELECT CAST(year(t.from_date) AS INT), p.gender, count(*)
FROM t JOIN f USING (emp_no) JOIN {_PEOPLE} p USING (emp_no) WHERE t.from_date > f.first_from GROUP BY ALL
"""
RAISE_STATS_BY_GENDER_SQL = f"""
WITH k AS (
  SELECT emp_no, from_date, salary FROM salaries WHERE salary IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_no, from_date ORDER BY to_date DESC, salary DESC) = 1
), s AS (SELECT *, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date) AS prev FROM k)
SELECT CAST(year(s.from_date) AS INT), p.gender, count(*), avg(s.salary / s.prev - 1)
FROM s JOIN {_PEOPLE} p USING (emp_no) WHERE s.prev > 0 GROUP BY ALL
"""
MANAGER_GENDER_SHARE_BY_YEAR_SQL = f"""
WITH ye AS (SELECT make_date(y, 12, 31) AS day FROM range(1990, 2027) t(y)),
m AS (SELECT DISTINCT year(ye.day) AS y, m.emp_no FROM ye JOIN dept_manager m ON m.from_date <= ye.day
      AND m.to_date >= ye.day JOIN departments d ON m.dept_no = d.dept_no)
SELECT CAST(m.y AS INT), p.gender, count(*) FROM m JOIN {_PEOPLE} p USING (emp_no) GROUP BY ALL
"""
DEPT_TRANSFERS_SQL = """
WITH r AS (SELECT DISTINCT e.emp_no, e.dept_no, e.from_date, e.to_date FROM dept_emp e
           JOIN departments d ON e.dept_no = d.dept_no),
s AS (SELECT *, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, dept_no) AS prev FROM r)
SELECT CAST(year(from_date) AS INT), prev, dept_no, count(*) FROM s WHERE prev IS NOT NULL AND prev <> dept_no
GROUP BY ALL
"""


def headcount_flow_by_month(runs: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per month end and department: opening and closing headcount and the moves between them.

    ``runs`` are snapshot runs (see ``timeline.snapshot_runs``). Each run becomes the range of month
    ends it covers and counts only where that range begins and just after it ends, beside the
    person's neighbouring ranges: someone who comes from or goes to the month
    next to it moves, others join or leave. Headcounts are running sums of these changes per department.
    ``closing = opening + joined + moved_in - left - moved_out`` holds for every row.
    """
    def month(day):
        return F.year(day) * 12 + F.month(day) - 1

    def last_end(day):
        """The month of the last month end on or before ``day``."""
        return month(day) - F.when(F.last_day(day) == day, 0).otherwise(1)

    opens = first.year * 12 + first.month - 2
    closes = F.least(last_end(F.col("valid_to")), last_end(date_lit(last)))
    spans = (runs.select("emp_no", "dept_no", F.greatest(month(F.col("valid_from")), F.lit(opens)).alias("lo"), closes.alias("hi"))
             .where("lo <= hi"))
    by_month = Window.partitionBy("emp_no").orderBy("lo")
    spans = spans.select("dept_no", "lo", "hi",
                         F.when(F.lag("hi").over(by_month) == F.col("lo") - 1, F.lag("dept_no").over(by_month)).alias("before"),
                         F.when(F.lead("lo").over(by_month) == F.col("hi") + 1, F.lead("dept_no").over(by_month)).alias("after"))

    def flag(cond):
        return F.coalesce(cond, F.lit(False)).cast("long")

    zero = F.lit(0).cast("long")
    own = F.col("dept_no")
    begins = F.struct(F.col("lo").alias("month"), F.lit(1).cast("long").alias("change"),
                      flag(F.col("before").isNull()).alias("joined"), flag(F.col("before") != own).alias("moved_in"),
                      zero.alias("left"), zero.alias("moved_out"))
    ends = F.struct((F.col("hi") + 1).alias("month"), F.lit(-1).cast("long").alias("change"), zero.alias("joined"),
                    zero.alias("moved_in"), flag(F.col("after").isNull()).alias("left"),
                    flag(F.col("after") != own).alias("moved_out"))
    moves = ["joined", "moved_in", "left", "moved_out"]
    changes = (spans.select("dept_no", F.explode(F.array(begins, ends)).alias("c")).select("dept_no", "c.*")
               .groupBy("dept_no", "month").agg(*[F.sum(c).alias(c) for c in ["change", *moves]]))
    by_dept = Window.partitionBy("dept_no").orderBy("month")
    closing = F.sum("change").over(by_dept.rowsBetween(Window.unboundedPreceding, 0))
    # The months up to a department's next change repeat its headcount.
    until = F.coalesce(F.lead("month").over(by_dept) - 1, F.col("month"))
    filled = (changes.select("*", closing.alias("closing"), until.alias("until"))
              .select("*", F.explode(F.sequence("month", "until")).alias("m")))
    changed = F.col("m") == F.col("month")
    return (filled.select(F.last_day(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))).alias("as_of"),
                          "dept_no", (F.col("closing") - F.when(changed, F.col("change")).otherwise(zero)).alias("opening"),
                          *[F.when(changed, F.col(c)).otherwise(zero).alias(c) for c in moves], "closing")
            .where((F.col("as_of") >= date_lit(first)) & (F.col("as_of") <= date_lit(last))
                   & ((F.col("opening") > 0) | (F.col("closing") > 0))))


PAY_BY_YEARS_OF_SERVICE_SQL = f"""
SELECT CAST(year(s.from_date) - year(p.hire_date) - CASE WHEN month(s.from_date) < month(p.hire_date)
       OR (month(s.from_date) = month(p.hire_date) AND day(s.from_date) < day(p.hire_date)) THEN 1 ELSE 0 END AS INT),
       p.gender, count(*), avg(s.salary)
FROM salaries s JOIN {_PEOPLE} p USING (emp_no)
WHERE s.salary IS NOT NULL AND s.from_date >= p.hire_date GROUP BY ALL
"""
MANAGER_TENURE_SQL = """
SELECT m.emp_no, m.dept_no, d.dept_name, e.gender, m.from_date, m.to_date,
       CAST(least(m.to_date, DATE '2026-12-31') - m.from_date + 1 AS INT) AS days, m.to_date <= DATE '2026-12-31' AS ended,
       avg(least(m.to_date, DATE '2026-12-31') - m.from_date + 1) OVER (PARTITION BY m.dept_no, e.gender) AS avg_days
FROM dept_manager m JOIN departments d ON m.dept_no = d.dept_no
JOIN (SELECT DISTINCT emp_no, gender FROM employees) e ON m.emp_no = e.emp_no
WHERE m.from_date <= DATE '2026-12-31' AND m.to_date >= m.from_date
"""

MANAGER_COVERAGE_BY_YEAR_SQL = """
WITH ye AS (SELECT CAST(y AS INT) AS year, make_date(y, 12, 31) AS day FROM range(1990, 2027) t(y)),
m AS (SELECT ye.year, count(DISTINCT d.dept_no) AS managed FROM ye JOIN dept_manager m
      ON m.from_date <= ye.day AND m.to_date >= ye.day JOIN departments d ON m.dept_no = d.dept_no GROUP BY ye.year),
n AS (SELECT count(DISTINCT dept_no) AS departments FROM departments)
SELECT ye.year, n.departments, coalesce(m.managed, 0), 1 - coalesce(m.managed, 0) / n.departments
FROM ye CROSS JOIN n LEFT JOIN m ON ye.year = m.year
"""

MANAGER_TERM_TURNOVER_SQL = """
WITH m AS (SELECT DISTINCT emp_no, dept_no, from_date AS f, to_date AS t FROM dept_emp WHERE from_date <= to_date),
c AS (SELECT x.emp_no, x.dept_no, d.dept_name, x.from_date, x.to_date,
             count(m.f) FILTER (m.f <= x.from_date AND x.from_date <= m.t) AS at_start,
             count(m.f) FILTER (x.from_date < m.f AND m.f <= x.to_date) AS joined,
             count(m.f) FILTER (m.f <= x.to_date AND x.from_date <= m.t AND m.t < x.to_date) AS departed,
             count(m.f) FILTER (m.f <= x.to_date AND x.to_date <= m.t) AS at_end
      FROM dept_manager x JOIN departments d ON x.dept_no = d.dept_no LEFT JOIN m ON x.dept_no = m.dept_no
      WHERE x.from_date <= x.to_date GROUP BY ALL)
SELECT *, CASE WHEN at_start + joined <> 0 THEN departed / (at_start + joined) END FROM c
"""

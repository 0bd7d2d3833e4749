"""Ready-to-run jobs: each reads the tables under ``path`` and returns a DataFrame.

Every function takes ``(spark, path)`` plus optional parameters, where
``path`` is a folder holding ``<table>.parquet`` for each table. Jobs that
answer a question "on a date" default to :data:`DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import assignments as asg
from workforce.operators import careers as car
from workforce.operators import equal_pay as eqp
from workforce.operators import forecast as fct
from workforce.operators import graph as grp
from workforce.operators import groups as grs
from workforce.operators import history as hst
from workforce.operators import models as mdl
from workforce.operators import metrics as met
from workforce.operators import pay
from workforce.operators import payroll as prl
from workforce.operators import quality as qlt
from workforce.operators import snapshot as snp
from workforce.operators import timeline as tml
from workforce.operators import trends as trd
from workforce.plans import backfill as bkf
from workforce.plans import deidentify as did
from workforce.plans import dump_export as dmp
from workforce.plans import ingest as ing
from workforce.plans import merge as mrg
from workforce.plans import refresh as rfr
from workforce.plans import report as rpt
from workforce.session import fresh_output_dir
from workforce.sources import dumps
from workforce.sources.tables import read_dump_lines, read_table, read_tables

# Reporting date used when a job is run without one: the last closed year end
# of the bundled examples.
DEFAULT_AS_OF = "2024-12-31"

Date = str | _dt.date


def _snapshot(spark: SparkSession, path: str, as_of: Date) -> DataFrame:
    return snp.employee_snapshot(read_tables(spark, path), as_of)


# --- as-of resolution -----------------------------------------------------

def active_on(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF, table: str = "dept_emp") -> DataFrame:
    from workforce.functions.temporal import active_on as _active_on
    return _active_on(read_table(spark, path, table), as_of)


def hired_as_of(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return snp.hired_as_of(read_table(spark, path, "employees"), as_of)


def employed_as_of(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return snp.employed_as_of(t.employees, t.departments, t.dept_emp, as_of)


def asof_department(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return snp.asof_department(t.dept_emp, t.departments, as_of)


def asof_title(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return snp.asof_title(read_table(spark, path, "titles"), as_of)


def asof_salary(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return snp.asof_salary(read_table(spark, path, "salaries"), as_of)


def asof_managed_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return snp.asof_managed_dept(t.dept_manager, t.departments, as_of)


def employee_snapshot(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Everyone employed on the date; a strict run fails if one of them has a gap in title or pay then."""
    return snp.employee_snapshot(read_tables(spark, path), as_of, strict)


def snapshot_gaps(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return snp.snapshot_gaps(read_tables(spark, path), as_of)


def active_managers(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return snp.active_managers(_snapshot(spark, path, as_of))


# --- joins ------------------------------------------------------------------

def dept_assignments(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.dept_assignments(t.dept_emp, t.departments)


def manager_assignments(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.manager_assignments(t.dept_manager, t.departments)


def join_management(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.join_management(t.employees, t.dept_manager, t.departments)


def join_salaries(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.join_salaries(t.employees, t.dept_manager, t.departments, t.salaries)


def join_titles(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.join_titles(t.employees, t.dept_manager, t.departments, t.salaries, t.titles)


def history_flat(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return asg.history_flat(t.employees, t.departments, t.dept_emp, t.dept_manager, t.titles, t.salaries)


# --- snapshot metrics -------------------------------------------------------

def cohort_members(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.cohort_members(_snapshot(spark, path, as_of))


def dept_gender_metrics(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.dept_gender_metrics(_snapshot(spark, path, as_of))


def headcount_by_dept_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.headcount_by_dept_gender(_snapshot(spark, path, as_of))


def avg_salary_by_dept_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.avg_salary_by_dept_gender(_snapshot(spark, path, as_of))


def max_salary_by_dept_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.max_salary_by_dept_gender(_snapshot(spark, path, as_of))


def headcount_by_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.headcount_by_gender(_snapshot(spark, path, as_of))


def headcount_total(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.headcount_total(_snapshot(spark, path, as_of))


def headcount_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.headcount_by_dept(_snapshot(spark, path, as_of))


def avg_salary_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.avg_salary_by_dept(_snapshot(spark, path, as_of))


def max_salary_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.max_salary_by_dept(_snapshot(spark, path, as_of))


def headcount_sorted(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.headcount_sorted(_snapshot(spark, path, as_of))


def managers_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return met.managers_by_dept(_snapshot(spark, path, as_of))


# --- report -----------------------------------------------------------------

def report_summary(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_summary(_snapshot(spark, path, as_of), as_of)


def report_managers(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_managers(_snapshot(spark, path, as_of)).select("dept_no", "line")


def report_headcount(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_headcount(_snapshot(spark, path, as_of)).select("dept_no", "line")


def report_avg_salary(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_avg_salary(_snapshot(spark, path, as_of)).select("dept_no", "line")


def report_max_salary(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_max_salary(_snapshot(spark, path, as_of)).select("dept_no", "line")


def report_lines(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return rpt.report_lines(_snapshot(spark, path, as_of), as_of)


def report_sink(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF, out_dir: str | None = None
                ) -> DataFrame:
    """Write the report for ``as_of`` as one text file under ``<out_dir>/reports``; return it as written."""
    out_dir = out_dir or fresh_output_dir(spark, "report_sink")
    written = rpt.write_report(rpt.report_lines(_snapshot(spark, path, as_of), as_of), out_dir)
    return rpt.read_report(spark, written)


# --- dump text ----------------------------------------------------------------

def dump_scan(spark: SparkSession, path: str) -> DataFrame:
    return dumps.dump_scan(read_dump_lines(spark, path))


def dump_to_table(spark: SparkSession, path: str, table: str = "titles") -> DataFrame:
    return dumps.dump_to_table(read_dump_lines(spark, path), table)


def load_employees(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "employees")


def load_departments(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "departments")


def load_dept_emp(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "dept_emp")


def load_dept_manager(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "dept_manager")


def load_titles(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "titles")


def load_salaries(spark: SparkSession, path: str) -> DataFrame:
    return dumps.load_table(read_dump_lines(spark, path), "salaries")


def union_salary_shards(spark: SparkSession, path: str) -> DataFrame:
    return dumps.union_salary_shards(read_dump_lines(spark, path))


def dump_rejects(spark: SparkSession, path: str) -> DataFrame:
    return dumps.dump_rejects(read_dump_lines(spark, path))


def dump_ingest(spark: SparkSession, path: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Load the dump files into typed tables; a strict run fails on any refused tuple or line."""
    out_dir = out_dir or fresh_output_dir(spark, "dump_ingest")
    return ing.dump_ingest(spark, read_dump_lines(spark, path), out_dir, strict=strict)


def strict_report_run(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Publish the date's report from the dump files only if every check passes; return the checks."""
    out_dir = out_dir or fresh_output_dir(spark, "strict_report_run")
    return ing.strict_report_run(spark, read_dump_lines(spark, path), as_of, out_dir)


def dump_to_report(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF, out_dir: str | None = None,
                   strict: bool = False) -> DataFrame:
    out_dir = out_dir or fresh_output_dir(spark, "dump_to_report")
    return ing.dump_to_report(spark, read_dump_lines(spark, path), as_of, out_dir, strict)


# --- nested histories -------------------------------------------------------------

def history_table_build(spark: SparkSession, path: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Build and write the nested history table; returns it as written. A strict run fails on a blank employee id."""
    out_dir = out_dir or fresh_output_dir(spark, "history_table_build")
    written = hst.write_history(hst.employee_history(read_tables(spark, path), strict), out_dir)
    return spark.read.parquet(written)


def snapshot_from_history(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return hst.snapshot_from_history(hst.employee_history(read_tables(spark, path)), as_of)


def blank_employee_ids(spark: SparkSession, path: str) -> DataFrame:
    return hst.blank_employee_ids(read_tables(spark, path))


# --- trends --------------------------------------------------------------------------

def headcount_by_year(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.headcount_by_year(t.employees, t.departments, t.dept_emp)


def hires_by_year_gender(spark: SparkSession, path: str) -> DataFrame:
    return trd.hires_by_year_gender(read_table(spark, path, "employees"))


def separations_by_year_gender(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.separations_by_year_gender(t.employees, t.dept_emp)


def retention_by_hire_cohort(spark: SparkSession, path: str, years: int = 5, census: Date = "2026-12-31"
                             ) -> DataFrame:
    t = read_tables(spark, path)
    return trd.retention_by_hire_cohort(t.employees, t.departments, t.dept_emp, years, census)


def tenure_by_dept_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return trd.tenure_by_dept_gender(_snapshot(spark, path, as_of))


def title_changes_by_gender(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.title_changes_by_gender(t.employees, t.titles)


def raise_stats_by_gender(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.raise_stats_by_gender(t.employees, t.salaries)


def manager_gender_share_by_year(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.manager_gender_share_by_year(t.employees, t.departments, t.dept_manager)


def headcount_flow_by_month(spark: SparkSession, path: str, first: Date = "1990-01-31",
                            last: Date = "2026-12-31") -> DataFrame:
    """Opening and closing headcount per department and month end, with joiners, leavers and moves."""
    from workforce.functions.temporal import as_date
    return trd.headcount_flow_by_month(tml.snapshot_runs(read_tables(spark, path)), as_date(first), as_date(last))


def pay_by_years_of_service(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.pay_by_years_of_service(t.employees, t.salaries)


def manager_tenure(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.manager_tenure(t.employees, t.departments, t.dept_manager)


def manager_term_turnover(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.manager_term_turnover(t.departments, t.dept_emp, t.dept_manager)


def manager_coverage_by_year(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.manager_coverage_by_year(t.departments, t.dept_manager)


def dept_transfers(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return trd.dept_transfers(t.departments, t.dept_emp)


def time_to_promotion(spark: SparkSession, path: str, census: Date = "2026-12-31") -> DataFrame:
    t = read_tables(spark, path)
    return car.time_to_promotion(t.employees, t.titles, census)


def retention_gap_by_dept(spark: SparkSession, path: str, census: Date = "2026-12-31") -> DataFrame:
    return car.retention_gap_by_dept(read_tables(spark, path), census)


def career_paths(spark: SparkSession, path: str, min_share: float = 0.01) -> DataFrame:
    t = read_tables(spark, path)
    return car.career_paths(t.employees, t.titles, min_share)


def headcount_forecast(spark: SparkSession, path: str, cutoff: Date = "2025-12-31") -> DataFrame:
    t = read_tables(spark, path)
    return fct.headcount_forecast(t.employees, t.departments, t.dept_emp, cutoff)


def headcount_by_age_band(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return trd.headcount_by_age_band(_snapshot(spark, path, as_of))


# --- pay -----------------------------------------------------------------------------

def pay_gap_by_title(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.pay_gap_by_title(_snapshot(spark, path, as_of))


def pay_gap_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.pay_gap_by_dept(_snapshot(spark, path, as_of))


def salary_percentiles_by_dept_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.salary_percentiles_by_dept_gender(_snapshot(spark, path, as_of))


def salary_band_histogram(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.salary_band_histogram(_snapshot(spark, path, as_of))


def top_earners_by_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.top_earners_by_dept(_snapshot(spark, path, as_of))


def pay_rank_within_dept(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.pay_rank_within_dept(_snapshot(spark, path, as_of))


def salary_outliers(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.salary_outliers(_snapshot(spark, path, as_of))


def title_mix_by_gender(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.title_mix_by_gender(_snapshot(spark, path, as_of))


def manager_span_of_control(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.manager_span_of_control(_snapshot(spark, path, as_of))


def approx_salary_quantiles(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return pay.approx_salary_quantiles(_snapshot(spark, path, as_of))


def pay_comparators(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return eqp.pay_comparators(_snapshot(spark, path, as_of))


def publishable_pay_table(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return eqp.publishable_pay_table(_snapshot(spark, path, as_of))


def payroll_cost_by_month(spark: SparkSession, path: str) -> DataFrame:
    return prl.payroll_cost_by_month(read_tables(spark, path))


def gender_pay_report(spark: SparkSession, path: str) -> DataFrame:
    return prl.gender_pay_report(read_tables(spark, path))


# --- data checks and timelines ---------------------------------------------------------

def overlapping_intervals(spark: SparkSession, path: str) -> DataFrame:
    return qlt.overlapping_intervals(read_tables(spark, path))


def salary_coverage_gaps(spark: SparkSession, path: str, until: Date = "2026-12-31") -> DataFrame:
    return qlt.salary_coverage_gaps(read_tables(spark, path), until)


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return qlt.orphan_references(read_tables(spark, path))


def duplicate_rows(spark: SparkSession, path: str) -> DataFrame:
    return qlt.duplicate_rows(read_tables(spark, path))


def person_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return qlt.person_duplicates(read_table(spark, path, "employees"))


def employment_spells(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return tml.employment_spells(t.departments, t.dept_emp)


def salary_dept_at_start(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return tml.salary_dept_at_start(t.departments, t.dept_emp, t.salaries)


def scd2_employee_timeline(spark: SparkSession, path: str) -> DataFrame:
    return tml.scd2_employee_timeline(read_tables(spark, path))


def snapshot_diff(spark: SparkSession, path: str, before: Date = "2023-12-31", after: Date = DEFAULT_AS_OF
                  ) -> DataFrame:
    return tml.snapshot_diff(read_tables(spark, path), before, after)


def dept_oversight_closure(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return grp.dept_oversight_closure(_snapshot(spark, path, as_of))


def approx_distinct_by_dept(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return grp.approx_distinct_by_dept(t.departments, t.dept_emp)


def misspelt_people(spark: SparkSession, path: str) -> DataFrame:
    return grs.misspelt_people(read_table(spark, path, "employees"))


# --- models ----------------------------------------------------------------------------

def pay_equity_regression(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    return mdl.pay_equity_regression(_snapshot(spark, path, as_of))


def attrition_model(spark: SparkSession, path: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Each current employee's modelled probability of leaving within a year."""
    _, predictions = mdl.attrition_model(read_tables(spark, path), as_of)
    return predictions


# --- backfills -----------------------------------------------------------------------

def snapshot_backfill(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Year-end snapshots 1990-2026 written one partition per date; rerunning resumes."""
    out_dir = out_dir or fresh_output_dir(spark, "snapshot_backfill")
    from workforce.operators.snapshot import SNAPSHOT_COLS
    return bkf.snapshot_backfill(spark, read_tables(spark, path), out_dir).select(*SNAPSHOT_COLS)


def monthly_metrics_backfill(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Month-end department and gender metrics 1990-2026, one partition per month; rerunning resumes."""
    out_dir = out_dir or fresh_output_dir(spark, "monthly_metrics_backfill")
    return bkf.monthly_metrics_backfill(spark, read_tables(spark, path), out_dir)


def metrics_refresh(spark: SparkSession, path: str, out_dir: str | None = None, since: _dt.datetime | None = None
                    ) -> DataFrame:
    """Bring stored month-end metrics up to date with the lines received from ``since`` on; return what changes.

    By default these are the lines of the last 48 hours. A new store is filled with the earlier lines first.
    """
    store = (out_dir or fresh_output_dir(spark, "metrics_refresh")).rstrip("/") + "/metrics_store"
    lines = read_dump_lines(spark, path)
    if since is None:
        since = lines.agg(F.max("loaded_at").alias("last")).first().last - _dt.timedelta(hours=48)
    is_new = F.col("loaded_at") >= F.lit(since)
    if not rfr.has_metrics(spark, store):
        rfr.refresh_metrics(spark, lines.where(~is_new), store)
    return rfr.refresh_metrics(spark, lines.where(is_new), store)


# --- exports ---------------------------------------------------------------------------

def dump_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the six tables as SQL dump files and return their tuples, read back from the files."""
    out_dir = out_dir or fresh_output_dir(spark, "dump_export")
    dmp.dump_export(read_tables(spark, path), out_dir)
    return dmp.read_exported(spark, out_dir)


def deidentified_export(spark: SparkSession, path: str, out_dir: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write copies of the six tables in which codes under ``key`` stand for people; return each code's rows.

    Without a key a new random one is used once and forgotten.
    """
    out_dir = out_dir or fresh_output_dir(spark, "deidentified_export")
    did.deidentified_export(read_tables(spark, path), out_dir, key or secrets.token_bytes(32))
    return did.exported_people(spark, out_dir)


# --- merge -----------------------------------------------------------------------------

def salary_merge(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Merge the dump files into the versioned table ``<out_dir>/salaries``, which starts as the salaries if there is none."""
    table = (out_dir or fresh_output_dir(spark, "salary_merge")).rstrip("/") + "/salaries"
    if not mrg.has_versions(spark, table):
        mrg.create_versioned(read_table(spark, path, "salaries"), table)
    return mrg.merge_into(spark, table, read_dump_lines(spark, path))


def salary_versions(spark: SparkSession, path: str) -> DataFrame:
    return mrg.salary_versions(read_dump_lines(spark, path))


# --- streams ---------------------------------------------------------------------------

def current_salary_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Run the current-salary stream over ``salaries.parquet`` until caught up; return the table."""
    from workforce.streaming import salaries as stm
    out_dir = out_dir or fresh_output_dir(spark, "current_salary_stream")
    stm.current_salary_stream(spark, f"{path}/salaries.parquet", out_dir).awaitTermination()
    return stm.read_current_salaries(spark, out_dir)


def dump_stream_ingest(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Run the salary dump stream over ``dump_lines.parquet`` until caught up; return the table."""
    from workforce.streaming import salaries as stm
    out_dir = out_dir or fresh_output_dir(spark, "dump_stream_ingest")
    stm.dump_stream_ingest(spark, f"{path}/dump_lines.parquet", out_dir).awaitTermination()
    return stm.read_streamed_salaries(spark, out_dir)

"""Fixed schemas of the six HR tables, in dump column order."""

from __future__ import annotations

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in cols])


EMPLOYEES = _schema(("emp_no", StringType), ("birth_date", DateType), ("first_name", StringType),
                    ("last_name", StringType), ("gender", StringType), ("hire_date", DateType))
DEPARTMENTS = _schema(("dept_no", StringType), ("dept_name", StringType))
DEPT_EMP = _schema(("emp_no", StringType), ("dept_no", StringType),
                   ("from_date", DateType), ("to_date", DateType))
DEPT_MANAGER = _schema(("emp_no", StringType), ("dept_no", StringType),
                       ("from_date", DateType), ("to_date", DateType))
TITLES = _schema(("emp_no", StringType), ("title", StringType),
                 ("from_date", DateType), ("to_date", DateType))
SALARIES = _schema(("emp_no", StringType), ("salary", LongType),
                   ("from_date", DateType), ("to_date", DateType))

TABLE_SCHEMAS: dict[str, StructType] = {
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
    "titles": TITLES,
    "salaries": SALARIES,
}

# Genders a valid employees row may carry, in report order.
GENDERS = ["M", "F", "U"]

# Last day of an open-ended interval in the source data.
OPEN_END = "9999-01-01"

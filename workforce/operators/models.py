"""Statistical models over the snapshot: a pay-equity regression and an attrition classifier."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.temporal import as_date, years_before
from workforce.operators.snapshot import employee_snapshot
from workforce.sources.tables import HrTables


def pay_equity_regression(snapshot: DataFrame) -> DataFrame:
    """OLS of ln(salary) on female, tenure years and title and department indicators.

    The design matrix is never built. Rows are grouped by (title,
    department, female), a partial aggregate whose size is bounded by the
    number of titles times departments, and each group contributes its
    count and sums of tenure, tenure squared, log pay and tenure times log
    pay. ``X'X`` and ``X'y`` are assembled from those few sums and solved on
    the driver.
    """
    rows = snapshot.where(F.col("gender").isin("M", "F") & (F.col("salary") > 0)).select(
        "title", "dept_no", (F.col("gender") == "F").cast("int").alias("female"),
        (F.datediff("as_of", "hire_date") / F.lit(365.25)).alias("t"), F.log("salary").alias("y"))
    groups = rows.groupBy("title", "dept_no", "female").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty")).collect()
    spark = snapshot.sparkSession
    schema = "people long, female_coef double, pay_ratio double"
    if not groups:
        return spark.createDataFrame([(0, None, None)], schema)
    titles = sorted({g.title for g in groups})
    depts = sorted({g.dept_no for g in groups})
    # Columns: intercept, female, tenure, titles[1:], depts[1:].
    p = 3 + len(titles) - 1 + len(depts) - 1
    xtx, xty = np.zeros((p, p)), np.zeros(p)
    people = 0
    for g in groups:
        c = np.zeros(p)
        c[0], c[1] = 1.0, float(g.female)
        ti, di = titles.index(g.title), depts.index(g.dept_no)
        if ti > 0:
            c[3 + ti - 1] = 1.0
        if di > 0:
            c[3 + len(titles) - 1 + di - 1] = 1.0
        e = np.zeros(p)
        e[2] = 1.0
        xtx += g.n * np.outer(c, c) + g.st * (np.outer(c, e) + np.outer(e, c)) + g.stt * np.outer(e, e)
        xty += g.sy * c + g.sty * e
        people += g.n
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    coef = float(beta[1])
    return spark.createDataFrame([(people, coef, float(np.exp(coef)))], schema)


def attrition_frame(t: HrTables, as_of: str | _dt.date, horizon_days: int = 365) -> DataFrame:
    """Snapshot on ``as_of`` with features and ``left``: the last membership day falls within the horizon."""
    day = as_date(as_of)
    last = t.dept_emp.groupBy("emp_no").agg(F.max("to_date").alias("last_day"))
    snap = employee_snapshot(t, day).join(last, "emp_no", "left")
    horizon = F.date_add(F.lit(day), horizon_days)
    left = (F.col("last_day") > F.lit(day)) & (F.col("last_day") <= horizon)
    return snap.select(
        "emp_no", "title", "dept_no", F.coalesce("gender", F.lit("?")).alias("gender"),
        F.log1p(F.greatest(F.col("salary"), F.lit(0))).alias("log_pay"),
        (F.datediff("as_of", "hire_date") / F.lit(365.25)).alias("tenure_years"),
        F.coalesce(left, F.lit(False)).cast("double").alias("label"))


def attrition_model(t: HrTables, as_of: str | _dt.date, train_years: int = 3):
    """Fit a logistic regression on ``train_years`` past dates and score ``as_of``.

    Training uses snapshots two, three, ... years before ``as_of``. The snapshot one year
    before, whose outcome is known too, sets the cut-off: there the model predicts as many
    leavers as there were. Returns ``(model, predictions)``,
    where predictions hold each current employee's probability of leaving
    within a year.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    day = as_date(as_of)
    train = None
    for k in range(2, train_years + 2):
        past = years_before(day, k)
        part = attrition_frame(t, past)
        train = part if train is None else train.unionByName(part)
    cats = ["title", "dept_no", "gender"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["log_pay", "tenure_years"] + [f"{c}_oh" for c in cats],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    p_leave = vector_to_array("probability")[1].alias("p_leave")
    held_out = model.transform(attrition_frame(t, years_before(day, 1))).select("label", p_leave)
    share = held_out.agg(F.avg("label")).first()[0] or 0.0
    cut_off = (held_out.approxQuantile("p_leave", [1 - share], 0.001) or [1.0])[0]
    predictions = model.transform(attrition_frame(t, day)).select("emp_no", p_leave).withColumn(
        "predicted_leave", (F.col("p_leave") >= cut_off).cast("int"))
    return model, predictions


def evaluate_attrition(t: HrTables, as_of: str | _dt.date) -> DataFrame:
    """Held-out check: train on years before ``as_of - 1y``, score ``as_of - 1y`` whose outcome is known."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    day = as_date(as_of)
    test_day = years_before(day, 1)
    model, _ = attrition_model(t, test_day)
    scored = model.transform(attrition_frame(t, test_day))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("base_rate")).first()
    spark = scored.sparkSession
    return spark.createDataFrame([(test_day, int(stats.rows), float(stats.base_rate or 0.0), float(auc))],
                                 "test_date date, rows long, base_rate double, auc double")

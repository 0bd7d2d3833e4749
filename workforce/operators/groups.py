"""Groups of records that belong together through links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.quality import normal_name_udf
from workforce.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links(a, b)``: the smallest id that links lead to.

    In each round every id hands the smallest id it knows of to those it knows, and keeps
    a link to it alone; chains halve, so rounds grow with the logarithm of their length.
    Ids must not be null.
    """
    links = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Larger neighbours move to the smallest id known, then smaller ones do.
        large = links.select(F.col("b").alias("x"), F.col("a").alias("y")).join(
            least, F.col("x") == least.a).select(F.col("y").alias("a"), F.col("m").alias("b"))
        own = least.filter("a <> m").select("a", F.col("m").alias("b"))
        stars = stored(large.unionByName(own).filter("a <> b").distinct(), "links")
        low = stars.groupBy("a").agg(F.min("b").alias("m"))
        small = stars.join(low.withColumnRenamed("a", "x"), F.col("a") == F.col("x"))
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("m").alias("b"))
        after = stored(small.filter("a <> b").distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links = after


def _nearly_shared(names: DataFrame) -> DataFrame:
    """Those of ``names`` that may be one typing error from another name with their birth date.

    Two such names become equal when each loses one character at most. Every name sends only
    numbers for itself and these shorter texts, so this is far less than the texts; names whose
    numbers nobody else has are left out.
    """
    names = stored(names.withColumn("at", F.monotonically_increasing_id()), "names")
    size = F.length("name")
    texts = F.concat(F.array("name"), F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(
        F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, size))))
    sent = names.select("at", F.explode(F.array_distinct(F.transform(
        texts, lambda text: F.xxhash64("birth_date", text)))).alias("key"))
    same = Window.partitionBy("key").orderBy("at")
    shared = (sent.select("at", F.lag("at").over(same).alias("before"), F.lead("at").over(same).alias("after"))
              .where("before is not null or after is not null").select("at").distinct())
    return stored(names.join(shared, "at", "left_semi").drop("at"), "names")


def misspelt_people(employees: DataFrame) -> DataFrame:
    """Employee numbers with one birth date whose full names differ by a typing error at most, in groups.

    An error is a character missing, added or replaced, or two neighbours swapped; groups
    follow links through others. Names are never compared in pairs. Each that may have a match leaves its
    text without one character, and with one place left open or two neighbours in alphabetical order, as keys:
    two names that share such a key are one error apart, so all names of a key join its first.
    """
    plain = normal_name_udf()
    people = (employees.where(F.col("birth_date").isNotNull()).select("emp_no", "birth_date", "first_name", "last_name").distinct()
              .select("emp_no", "birth_date", F.concat_ws(" ", plain("first_name"), plain("last_name")).alias("name")))
    people = stored(people, "people")
    everyone = people.groupBy("birth_date", "name").agg(F.min("emp_no").alias("id"))
    names = _nearly_shared(everyone)

    def part(start, size=None):
        """Characters from ``start``, which counts from 0."""
        return F.substring(F.col("name"), start + 1, F.length("name") if size is None else size)

    places = F.sequence(F.lit(0), F.length("name") - 1)
    shorter = names.where("name <> ''").select("id", "birth_date", F.explode(F.transform(
        places, lambda i: F.concat(part(F.lit(0), i), part(i + 1)))).alias("name"))
    missing = shorter.join(names.withColumnRenamed("id", "b"), ["birth_date", "name"]).select(F.col("id").alias("a"), "b")

    def keys(i):
        left, right = part(i, F.lit(1)), part(i + 1, F.lit(1))
        swapped = F.concat(part(F.lit(0), i), F.least(left, right), F.greatest(left, right), part(i + 2))
        return F.array(F.struct(F.lit("replaced").alias("kind"), i.alias("place"),
                                F.concat(part(F.lit(0), i), part(i + 1)).alias("text")),
                       F.struct(F.lit("swapped").alias("kind"), i.alias("place"), swapped.alias("text")))

    keyed = names.where("name <> ''").select("id", "birth_date", F.explode(F.flatten(F.transform(places, keys))).alias("key"))
    firsts = keyed.groupBy("birth_date", "key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    alike = keyed.join(firsts, ["birth_date", "key"]).select(F.col("id").alias("a"), "b")

    found = connected_components(missing.unionByName(alike))
    grouped = (people.join(everyone, ["birth_date", "name"]).join(found, "id", "left")
               .select("emp_no", F.coalesce("component", "id").alias("person_id")))
    sizes = grouped.groupBy("person_id").agg(F.count("*").alias("records")).where("records > 1")
    return grouped.join(sizes, "person_id").select("emp_no", "person_id", "records")


# DuckDB statement of the groups, comparing everyone who shares a birth date; names are normalised in column `name` of `people`.
MISSPELT_PEOPLE_SQL = """
WITH RECURSIVE links AS (
  SELECT a.emp_no AS a, b.emp_no AS b FROM people a JOIN people b ON a.birth_date = b.birth_date
  WHERE damerau_levenshtein(a.name, b.name) <= 1),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
least AS (SELECT a AS emp_no, min(b) AS person_id FROM reach GROUP BY a)
SELECT emp_no, person_id, count(*) OVER (PARTITION BY person_id) AS records FROM least
QUALIFY count(*) OVER (PARTITION BY person_id) > 1
"""

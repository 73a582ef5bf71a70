"""Estimates from stored grades: each student's chance to pass, and fair means of schools."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.facts import real_day_of_key

#: Exams at the overall mean that every student is taken to have sat, so that a few exams say little.
USUAL_EXAMS = 5


def pass_chances(fact: DataFrame, student: DataFrame, year: int) -> DataFrame:
    """For each student known by 1 September of ``year``, the chance to pass an exam of the academic
    year that starts then, with the exams the year brought (``exams``, ``passed``).

    A student's standing is how far earlier grades lie above the overall mean. How standing turns
    into passes is learned from the year before, whose standings come from still earlier exams.
    So nothing from the forecast year on reaches an estimate. Students without earlier exams
    stand at the mean. Exams on impossible days, or of unknown students, are left out.
    """
    before, start, end = (dt.date(y, 9, 1) for y in (year - 1, year, year + 1))
    owner = student.where("student_code IS NOT NULL").select(
        "student_sk", "student_code", F.coalesce(F.col("valid_from") <= start, F.lit(False)).alias("known"))
    exams = (fact.select("student_sk", F.col("grade_value").cast("double").alias("grade"), "is_passing",
                         real_day_of_key(F.col("exam_date_sk")).alias("day"))
             .where("day IS NOT NULL").join(owner, "student_sk"))
    past = exams.where("known")

    def results(rows: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
        return rows.where((F.col("day") >= first) & (F.col("day") < until)).groupBy("student_code").agg(
            F.count(F.lit(1)).alias("exams"), F.count_if("is_passing").alias("passed"))

    def standings(until: dt.date) -> DataFrame:
        graded = past.where((F.col("day") < until) & F.col("grade").isNotNull())
        mean = graded.agg(F.avg("grade")).first()[0] or 0.0
        return graded.groupBy("student_code").agg(
            (F.sum(F.col("grade") - mean) / (F.count(F.lit(1)) + USUAL_EXAMS)).alias("standing"))

    seen = results(past, before, start).join(standings(before), "student_code", "left").fillna(0.0, ["standing"])
    outcomes = seen.select("standing", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("passed").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("exams") - F.col("passed")).cast("double").alias("weight")))))
    # One pass and one failure at the mean: there is something to learn from even without exams.
    usual = fact.sparkSession.createDataFrame([(0.0, 1.0, 1.0), (0.0, 0.0, 1.0)], outcomes.schema)
    rows = VectorAssembler(inputCols=["standing"], outputCol="features").transform(
        outcomes.where("weight > 0").unionByName(usual))
    model = LogisticRegression(weightCol="weight").fit(rows)
    odds = F.exp(model.intercept + float(model.coefficients[0]) * F.coalesce("standing", F.lit(0.0)))
    none = F.lit(0).cast("long")
    return (owner.where("known").select("student_code").distinct()
            .join(standings(start), "student_code", "left").join(results(exams, start, end), "student_code", "left")
            .select("student_code", (odds / (1 + odds)).alias("pass_chance"),
                    F.coalesce("exams", none).alias("exams"), F.coalesce("passed", none).alias("passed")))


def fair_school_means(fact: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                      pull: float = 5.0, tolerance: float = 1e-11) -> DataFrame:
    """Mean grade of each school, plain and after allowing for its students and courses.

    A grade is modelled as a common level plus effects of the student, the school and the course,
    by least squares with ``pull`` times the squared effects added. The adjusted mean is the level
    plus the school's effect. Facts without a grade, or with an unknown student, school or
    course, are left out; schools without any other don't appear.

    A student's effect follows from the others, so only those of schools and courses are solved
    for, by conjugate gradients. They are reference data: one number each is held by the driver.
    Every step is one pass over the grades, summed by student, school and course, which
    stay partitioned by student.
    """
    spark = fact.sparkSession
    owner = student.where("student_code IS NOT NULL").select("student_sk", "student_code")
    cells = (fact.where("grade_value IS NOT NULL").join(owner, "student_sk")
             .join(course.select("course_sk"), "course_sk", "left_semi")
             .join(school.select("school_sk"), "school_sk", "left_semi")
             .groupBy("student_code", "school_sk", "course_sk")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("grade_value").cast("double").alias("total"))
             .repartition("student_code").sortWithinPartitions("student_code").persist())
    own = Window.partitionBy("student_code")

    def sums(rows: DataFrame, points: Column) -> dict[tuple[int | None, int | None], tuple[float, int, float]]:
        """By school and by course: the points that students' own effects leave over, exams and grades."""
        left = points - F.col("n") * F.sum(points).over(own) / (F.sum("n").over(own) + pull)
        found = (rows.withColumn("left", left).groupingSets([["school_sk"], ["course_sk"]], "school_sk", "course_sk")
                 .agg(F.sum("left"), F.sum("n"), F.sum("total")).collect())
        return {(r[0], r[1]): (r[2], r[3], r[4]) for r in found}

    try:
        first = sums(cells, F.col("total"))
        keys = sorted(first, key=lambda k: (k[0] is None, k))
        schools = [k[0] for k in keys if k[0] is not None]
        courses = [k[1] for k in keys[len(schools):]]

        def vector(found: dict) -> np.ndarray:
            """The level's sum, then those of schools and courses."""
            values = np.array([found[k][0] for k in keys])
            return np.concatenate([[values[:len(schools)].sum()], values])

        def apply(x: np.ndarray) -> np.ndarray:
            by_school = spark.createDataFrame(list(zip(schools, x[1:].tolist())), "school_sk int, s double")
            by_course = spark.createDataFrame(list(zip(courses, x[1 + len(schools):].tolist())), "course_sk int, c double")
            # As small as the driver's own numbers; broadcast, they leave the grades where they are.
            rows = cells.join(F.broadcast(by_school), "school_sk").join(F.broadcast(by_course), "course_sk")
            return vector(sums(rows, F.col("n") * (F.col("s") + F.col("c") + float(x[0])))) + np.append(0, pull * x[1:])

        exams = np.array([first[k][1] for k in keys], float)
        scale = np.concatenate([[max(exams[:len(schools)].sum(), 1)], exams + pull])
        rest = vector(first)
        x, goal = np.zeros(len(rest)), tolerance * np.linalg.norm(rest)
        step, size = rest / scale, rest @ (rest / scale)
        while np.linalg.norm(rest) > goal:
            turned = apply(step)
            length = size / (step @ turned)
            x, rest = x + length * step, rest - length * turned
            before, size = size, rest @ (rest / scale)
            step = rest / scale + size / before * step
    finally:
        cells.unpersist()
    means = [(k, first[k, None][1], first[k, None][2] / first[k, None][1], float(x[0] + effect))
             for k, effect in zip(schools, x[1:])]
    found = spark.createDataFrame(means, "school_sk int, exam_count long, avg_grade double, adjusted_grade double")
    return school.select("school_sk", "school_code", "school_name").join(found, "school_sk")

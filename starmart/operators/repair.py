"""Repairing stored tables: rewriting the student history from dated states, and finding
the facts that break the warehouse's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import checks
from starmart.operators.facts import FACT_COLUMNS, attach_version, real_day_of_key

ATTRIBUTES = ["first_name", "last_name", "gender", "birth_date", *schemas.TRACKED]


def history_from_states(dim: DataFrame, lines: DataFrame) -> DataFrame:
    """The student history that dated states give, without keys.

    A stored version is a state from its start; a snapshot line is one from its date and
    counts before a stored one of that date, the last line before earlier ones. A state opens
    a version if a tracked attribute differs from the state before; versions never overlap.
    Rows without a code or a date are left out. States of one student and day are reduced
    before the shuffle, so a student brings at most one row a day to the window.
    """
    none = F.lit(None)
    stored = dim.select("student_code", F.col("valid_from").alias("day"), *ATTRIBUTES, F.struct(
        F.lit(0).alias("line"), none.cast("timestamp").alias("received_at"), none.cast("string").alias("file_name"),
        none.cast("long").alias("line_no"), "student_sk").alias("rank"))
    sent = lines.select("student_code", F.col("snapshot_date").alias("day"), *ATTRIBUTES, F.struct(
        F.lit(1).alias("line"), *schemas.LINE_ORDER, none.cast("long").alias("student_sk")).alias("rank"))
    states = (stored.unionByName(sent).where("student_code IS NOT NULL AND day IS NOT NULL")
              .groupBy("student_code", "day").agg(F.max_by(F.struct(*ATTRIBUTES), "rank").alias("state")))
    by_day = Window.partitionBy("student_code").orderBy("day")
    tracked = F.struct(*[F.col("state")[c].alias(c) for c in schemas.TRACKED])
    opens = states.withColumn("before", F.lag(tracked).over(by_day)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(tracked))
    end = F.lead("day").over(by_day)
    return opens.select("student_code", "state.*", F.col("day").alias("valid_from"),
                        F.coalesce(end, F.lit(schemas.OPEN_END)).alias("valid_to"), end.isNull().alias("is_current"))


def repoint_facts(fact: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Every fact with ``new_sk``, the version of its student in ``after`` that holds on its exam
    date; null if there is none, or if its stored key or date names nothing."""
    owner = before.select("student_sk", "student_code").where("student_sk IS NOT NULL")
    days = (fact.withColumn("exam_date", real_day_of_key(F.col("exam_date_sk")))
            .join(owner, "student_sk", "left").withColumnRenamed("student_sk", "old_sk"))
    return attach_version(days, after, "left").withColumnsRenamed({"student_sk": "new_sk", "old_sk": "student_sk"})


def judge_facts(fact: DataFrame, student: DataFrame, course: DataFrame, school: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """One row for each distinct fact: how often it is stored (``copies``) and the rules it breaks.

    ``reasons`` lists not_null, domain, range, foreign_keys and unique, as far as they apply,
    and is null for a sound fact. Of several sound facts with one grade id the one loaded
    first stays; the others break unique, and so do all if the first were loaded together.
    """
    rows = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = []
    for key, table in (("student_sk", student), ("course_sk", course), ("school_sk", school),
                       ("exam_date_sk", calendar.withColumnRenamed("date_sk", "exam_date_sk"))):
        keys = table.select(F.col(key).cast(fact.schema[key].dataType)).where(F.col(key).isNotNull()).distinct()
        rows = rows.join(keys.withColumn(f"has_{key}", F.lit(True)), key, "left")
        known.append(F.col(f"has_{key}").isNotNull())
    broken = {
        "not_null": F.greatest(*[F.col(c).isNull() for c in FACT_COLUMNS]),
        "domain": checks.outside_domain("exam_type", schemas.EXAM_TYPES),
        "range": checks.grade_out_of_range() | checks.attempt_out_of_range(),
        "foreign_keys": ~F.least(*known),
    }
    rows = rows.select(*FACT_COLUMNS, "copies", F.concat_ws(
        ",", *[F.when(failed, F.lit(name)) for name, failed in broken.items()]).alias("reasons"))
    first = (rows.where("reasons = ''").groupBy("grade_id", "loaded_at").agg(F.count(F.lit(1)).alias("together"))
             .groupBy("grade_id").agg(F.min(F.struct("loaded_at", "together")).alias("first")))
    stays = (F.col("first.loaded_at") == F.col("loaded_at")) & (F.col("first.together") == 1)
    return rows.join(first, "grade_id", "left").select(*FACT_COLUMNS, "copies", F.when(
        F.col("reasons") != "", F.col("reasons")).when(~stays, F.lit("unique")).alias("reasons"))

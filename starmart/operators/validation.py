"""Line typing and whole-file validation of the raw feeds.

Every feed line is typed with strict rules; one invalid line rejects its whole
file. Per-file verdicts come from a partial aggregation (one row per file)
joined back to the lines, so no file is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import grading, parsing


def _first_error(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or null when all pass."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _any_null(cols: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def type_grade_lines(feed: DataFrame, known_valid: bool = False) -> DataFrame:
    """Type grade lines and name the first failing field, in this order:
    grade_id, exam_date, grade_value, exam_type, attempt_number, code.

    Adds ``grade_id`` (long), ``exam_date`` (date), ``raw_value`` (double, the
    unrounded text), ``grade_value`` (decimal(4,1), rounded half away from
    zero), ``value_2dp`` (the text cut after two decimals, exact enough for
    letter bands), ``attempt_number`` (smallint) and ``error``. Typed columns
    are null on invalid lines; raw text columns are kept with a ``_text`` suffix.

    Each field is parsed once into its own column and the checks read those
    columns, so no pattern or conversion runs twice per line. Lines that are
    ``known_valid`` are not checked, so each typed column depends on its own text only.
    """
    parsed = feed.select(
        "file_name", "received_at", "line_no", "student_code", "course_code", "school_code",
        "exam_type",
        F.col("grade_id").alias("grade_id_text"),
        F.col("exam_date").alias("exam_date_text"),
        F.col("grade_value").alias("grade_value_text"),
        F.col("attempt_number").alias("attempt_number_text"),
        parsing.strict_long("grade_id").alias("_gid"),
        parsing.strict_date("exam_date").alias("_date"),
        parsing.hundredths_truncated("grade_value").alias("_v2"),
        parsing.strict_short("attempt_number").alias("_att"),
    ).withColumn("_rounded", parsing.round_one_place(F.col("_v2")))
    checks = [
        ("grade_id", F.col("_gid").isNull()),
        ("exam_date", F.col("_date").isNull()),
        ("grade_value", F.col("_v2").isNull() | (F.col("_rounded") < 0) | (F.col("_rounded") > 20)),
        ("exam_type", ~F.coalesce(F.col("exam_type").isin(*schemas.EXAM_TYPES), F.lit(False))),
        ("attempt_number", F.col("_att").isNull() | (F.col("_att") < 1)),
        ("code", _any_null(("student_code", "course_code", "school_code"))),
    ]
    typed = parsed.withColumn("error", F.lit(None).cast("string") if known_valid else _first_error(checks))
    ok = F.lit(True) if known_valid else F.col("error").isNull()
    return typed.select(
        "file_name", "received_at", "line_no", "student_code", "course_code", "school_code",
        "exam_type", "grade_id_text", "exam_date_text", "grade_value_text", "attempt_number_text",
        F.when(ok, F.col("_gid")).alias("grade_id"),
        F.when(ok, F.col("_date")).alias("exam_date"),
        F.when(ok, F.col("grade_value_text").try_cast("double")).alias("raw_value"),
        F.when(ok, F.col("_rounded").cast("decimal(4,1)")).alias("grade_value"),
        F.when(ok, F.col("_v2")).alias("value_2dp"),
        F.when(ok, F.col("_att")).alias("attempt_number"),
        "error",
    )


#: Text columns of typed grade lines and the typed columns they were read from.
_GRADE_TEXT = ("grade_id", "exam_date", "grade_value", "attempt_number")

#: Columns of grade lines that a line needs no more once all its keys are known.
DELIVERED_COLUMNS = ("student_code", "course_code", "school_code", "exam_date", *[f"{c}_text" for c in _GRADE_TEXT])


def without_plain_text(typed: DataFrame) -> DataFrame:
    """Valid typed grade lines, with delivered text only where the typed value is written otherwise.

    Most values are spelled the plain way (``11.8``, not ``11.80``), so such lines are far
    smaller to shuffle and store. :func:`delivered_text` gives the text back.
    """
    odd = {f"{c}_text": F.when(F.col(f"{c}_text") != F.col(c).cast("string"), F.col(f"{c}_text")) for c in _GRADE_TEXT}
    # A valid value has at most two digits before the point.
    return typed.withColumns({**odd, "value_2dp": F.col("value_2dp").cast("decimal(4,2)")}).drop("raw_value")


def delivered_text() -> dict[str, Column]:
    """Text of each typed field of lines from :func:`without_plain_text`, as it was delivered."""
    return {c: F.coalesce(f"{c}_text", F.col(c).cast("string")) for c in _GRADE_TEXT}


def type_student_lines(feed: DataFrame) -> DataFrame:
    """Type snapshot lines; the first failing check, in the order null,
    birth_date, study_hours_per_week, snapshot_date, gender, names the error.

    ``birth_date``, ``snapshot_date`` (dates) and ``study_hours_per_week``
    (smallint) replace the text columns and are null on invalid lines. Other
    text is kept as delivered, untrimmed.
    """
    parsed = feed.select(
        "file_name", "received_at", "line_no", "student_code", "first_name", "last_name",
        "gender", "city", "parent_education",
        F.col("snapshot_date").alias("snapshot_date_text"),
        _any_null(schemas.STUDENT_FEED_FIELDS).alias("_has_null"),
        parsing.strict_date("birth_date").alias("_birth"),
        parsing.strict_short("study_hours_per_week").alias("_hours"),
        parsing.strict_date("snapshot_date").alias("_snap"),
    )
    checks = [
        ("null", F.col("_has_null")),
        ("birth_date", F.col("_birth").isNull()),
        ("study_hours_per_week", F.col("_hours").isNull()),
        ("snapshot_date", F.col("_snap").isNull()),
        ("gender", ~F.col("gender").isin(*schemas.GENDERS)),
    ]
    typed = parsed.withColumn("error", _first_error(checks))
    ok = F.col("error").isNull()
    return typed.select(
        "file_name", "received_at", "line_no", "student_code", "first_name", "last_name",
        "gender", "city", "parent_education",
        F.when(ok, F.col("_birth")).alias("birth_date"),
        F.when(ok, F.col("_hours")).alias("study_hours_per_week"),
        F.when(ok, F.col("_snap")).alias("snapshot_date"),
        "snapshot_date_text", "error",
    )


def type_school_lines(feed: DataFrame) -> DataFrame:
    """School lines: invalid on a null field or a school type outside the set."""
    checks = [
        ("null", _any_null(schemas.SCHOOL_FEED_FIELDS)),
        ("school_type", ~F.col("school_type").isin(*schemas.SCHOOL_TYPES)),
    ]
    return feed.withColumn("error", _first_error(checks))


def type_course_lines(feed: DataFrame) -> DataFrame:
    """Course lines: invalid on a null field or credit hours that are not a smallint."""
    credits = parsing.strict_short("credit_hours")
    checks = [
        ("null", _any_null(schemas.COURSE_FEED_FIELDS)),
        ("credit_hours", credits.isNull()),
    ]
    error = _first_error(checks)
    return (feed.withColumn("error", error)
            .withColumn("credit_hours", F.when(error.isNull(), credits)))


TYPERS = {
    "school": type_school_lines,
    "course": type_course_lines,
    "student": type_student_lines,
    "grade": type_grade_lines,
}


def file_verdicts(typed: DataFrame, feed: str) -> DataFrame:
    """One row per delivered file: line counts and whether it is accepted.

    A name that arrives again at another time is another file.

    Columns: feed, file_name, received_at, lines, invalid_lines, accepted.
    """
    return (typed.groupBy("file_name", "received_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("error").isNotNull()).alias("invalid_lines"))
            .select(F.lit(feed).alias("feed"), "file_name", "received_at", "lines",
                    "invalid_lines", (F.col("invalid_lines") == 0).alias("accepted")))


def with_file_ok(typed: DataFrame, feed: str) -> DataFrame:
    """Add ``file_ok``: false on every line of a file holding an invalid line.

    The per-file table has one row per file, so it is broadcast and the lines stay where they are.
    """
    verdicts = file_verdicts(typed, feed).select(
        "file_name", "received_at", F.col("accepted").alias("file_ok"))
    return typed.join(F.broadcast(verdicts), ["file_name", "received_at"], "inner")


def accepted_lines(feed_df: DataFrame, feed: str) -> DataFrame:
    """Typed lines of accepted files only; rejected files are dropped whole.

    Joins on a typed column make Spark filter out its nulls right at the scan, where the
    column's whole expression is evaluated again. So grade lines that passed the checks are typed without them.
    """
    typed = TYPERS[feed](feed_df)
    if feed != "grade":
        return with_file_ok(typed, feed).where(F.col("file_ok")).drop("file_ok", "error")
    file = ["file_name", "received_at"]
    accepted = file_verdicts(typed, feed).where("accepted").select(*file)
    return type_grade_lines(feed_df.join(F.broadcast(accepted), file, "left_semi"), known_valid=True).drop("error")


def all_file_verdicts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Verdicts of every file of every feed given as {feed: raw DataFrame}."""
    out = None
    for feed, df in feeds.items():
        part = file_verdicts(TYPERS[feed](df), feed)
        out = part if out is None else out.unionByName(part)
    return out


def grade_bands(typed_grades: DataFrame) -> DataFrame:
    """Letter band and pass flag of typed grade lines, from the unrounded value."""
    v = F.col("value_2dp")
    return typed_grades.withColumn("grade_letter", grading.letter(v)) \
        .withColumn("is_passing", grading.passing(v))

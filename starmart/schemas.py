"""Table layouts of the warehouse and the raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Open end of a Type 2 version's validity interval.
OPEN_END = dt.date(9999, 12, 31)

# Columns that carry a feed line's position: file order is received_at, then
# file_name; line order is line_no.
LINE_ORDER = ("received_at", "file_name", "line_no")
POSITION = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_sk", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.ShortType()),
    T.StructField("quarter", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day_of_month", T.ShortType()),
    T.StructField("day_of_week", T.ShortType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("week_of_year", T.ShortType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("academic_year", T.StringType()),
])

DIM_SCHOOL = T.StructType([
    T.StructField("school_sk", T.IntegerType()),
    T.StructField("school_code", T.StringType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("school_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

DIM_COURSE = T.StructType([
    T.StructField("course_sk", T.IntegerType()),
    T.StructField("course_code", T.StringType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("subject_area", T.StringType()),
    T.StructField("credit_hours", T.ShortType()),
    T.StructField("updated_at", T.TimestampType()),
])

DIM_STUDENT = T.StructType([
    T.StructField("student_sk", T.LongType()),
    T.StructField("student_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("study_hours_per_week", T.ShortType()),
    T.StructField("parent_education", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

FACT_GRADES = T.StructType([
    T.StructField("grade_id", T.LongType()),
    T.StructField("student_sk", T.LongType()),
    T.StructField("course_sk", T.IntegerType()),
    T.StructField("school_sk", T.IntegerType()),
    T.StructField("exam_date_sk", T.IntegerType()),
    T.StructField("exam_type", T.StringType()),
    T.StructField("grade_value", T.DecimalType(4, 1)),
    T.StructField("grade_letter", T.StringType()),
    T.StructField("is_passing", T.BooleanType()),
    T.StructField("attempt_number", T.ShortType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_school": DIM_SCHOOL,
    "dim_course": DIM_COURSE,
    "dim_student": DIM_STUDENT,
    "fact_grades": FACT_GRADES,
}

# Text fields of each raw feed, in the order the files carry them.
SCHOOL_FEED_FIELDS = ("school_code", "school_name", "school_type", "city", "region")
COURSE_FEED_FIELDS = ("course_code", "course_name", "subject_area", "credit_hours")
STUDENT_FEED_FIELDS = ("student_code", "first_name", "last_name", "gender", "birth_date",
                       "city", "study_hours_per_week", "parent_education", "snapshot_date")
GRADE_FEED_FIELDS = ("grade_id", "student_code", "course_code", "school_code", "exam_date",
                     "exam_type", "grade_value", "attempt_number")

FEED_FIELDS = {
    "school": SCHOOL_FEED_FIELDS,
    "course": COURSE_FEED_FIELDS,
    "student": STUDENT_FEED_FIELDS,
    "grade": GRADE_FEED_FIELDS,
}

# Attributes whose change opens a new student version.
TRACKED = ("city", "study_hours_per_week", "parent_education")

# Allowed values, compared exactly (case and white space matter).
SCHOOL_TYPES = ("public", "private")
GENDERS = ("F", "M")
EXAM_TYPES = ("quiz", "midterm", "final")


def feed_schema(feed: str) -> T.StructType:
    """Schema of a raw feed table: position columns then every field as text."""
    return T.StructType(list(POSITION.fields) + [
        T.StructField(name, T.StringType()) for name in FEED_FIELDS[feed]])

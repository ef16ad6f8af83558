"""Fixed schemas.  JSON is never schema-inferred: absent keys become NULL."""

from __future__ import annotations

from pyspark.sql import types as T

DATE_PART = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
])

EDUCATION_ENTRY = T.StructType([
    T.StructField("degree_name", T.StringType()),
    T.StructField("school", T.StringType()),
    T.StructField("field_of_study", T.StringType()),
])

EXPERIENCE_ENTRY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("starts_at", DATE_PART),
    T.StructField("ends_at", DATE_PART),
])

IDENTITY_COLUMNS = [
    "public_identifier", "full_name", "headline", "summary",
    "country", "country_full_name", "city", "state",
]

# The nested profile as read from a lookup body or a landed JSON file.
PROFILE = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY_COLUMNS]
    + [
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("education", T.ArrayType(EDUCATION_ENTRY)),
        T.StructField("experiences", T.ArrayType(EXPERIENCE_ENTRY)),
        T.StructField("volunteer_work", T.ArrayType(
            T.StructType([T.StructField("title", T.StringType())]))),
        T.StructField("certifications", T.ArrayType(
            T.StructType([T.StructField("name", T.StringType())]))),
    ]
)

PROFILE_FIELDS = [f.name for f in PROFILE.fields]

EDUCATION_COLUMNS = [
    "numDegrees", "recent_degree", "recent_field_of_study", "recent_school",
    "previous_degrees", "previous_fields_of_study", "previous_schools",
]

EXPERIENCE_COLUMNS = ["titles", "companies", "total_years_of_experience",
                      "exp_descriptions"]

# The 22 flat text columns of a flattened profile, in document order.
FLAT_COLUMNS = (
    IDENTITY_COLUMNS
    + ["languages"]
    + EDUCATION_COLUMNS
    + ["volunteer_work"]
    + EXPERIENCE_COLUMNS
    + ["certifications"]
)

# A collection document: the flat columns plus the cohort tag.
DOCUMENT_COLUMNS = FLAT_COLUMNS + ["cohort"]

# The stored collection adds an id and the insert time.
COLLECTION_COLUMNS = ["doc_id"] + DOCUMENT_COLUMNS + ["loaded_at"]

COLLECTION = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["doc_id"] + DOCUMENT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ROSTER = T.StructType([
    T.StructField("roster_seq", T.LongType()),
    T.StructField("cohort_label", T.StringType()),
    T.StructField("profile_url", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Landed profiles with where and when they landed; certifications also name their authority.
LANDED_PROFILES = T.StructType(
    [T.StructField("record_id", T.LongType()),
     T.StructField("source_file", T.StringType()),
     T.StructField("file_pos", T.IntegerType()),
     T.StructField("scraped_at", T.TimestampType())]
    + PROFILE.fields[:-1]
    + [T.StructField("certifications", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("authority", T.StringType())])))]
)

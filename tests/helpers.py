"""Builders for small nested profile rows used by the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from cohortlens import schemas

PROFILE_TABLE = T.StructType(
    [T.StructField("record_id", T.LongType()),
     T.StructField("source_file", T.StringType()),
     T.StructField("file_pos", T.IntegerType()),
     T.StructField("scraped_at", T.TimestampType())]
    + [f for f in schemas.PROFILE.fields if f.name != "certifications"]
    + [T.StructField("certifications", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("authority", T.StringType())])))]
)


def profile_row(record_id, education=None, experiences=None, languages=None,
                volunteer_work=None, certifications=None, public_identifier=None,
                source_file="landing/Cohort_1.json", scraped_at=None, **identity):
    """A profiles-table row; dates are (year, month) pairs or None."""
    def edu(e):
        return None if e is None else {"degree_name": e[0], "school": e[1],
                                       "field_of_study": e[2]}

    def part(p):
        return None if p is None else {"year": p[0], "month": p[1]}

    def job(j):
        return None if j is None else {"title": j[0], "company": j[1],
                                       "description": j[2],
                                       "starts_at": part(j[3]), "ends_at": part(j[4])}

    row = {
        "record_id": record_id, "source_file": source_file, "file_pos": 0,
        "scraped_at": scraped_at, "public_identifier": public_identifier,
        "full_name": identity.get("full_name"), "headline": identity.get("headline"),
        "summary": identity.get("summary"), "country": identity.get("country"),
        "country_full_name": identity.get("country_full_name"),
        "city": identity.get("city"), "state": identity.get("state"),
        "languages": languages,
        "education": None if education is None else [edu(e) for e in education],
        "experiences": None if experiences is None else [job(j) for j in experiences],
        "volunteer_work": None if volunteer_work is None
        else [None if t is None else {"title": t} for t in volunteer_work],
        "certifications": None if certifications is None
        else [None if n is None else {"name": n, "authority": "x"} for n in certifications],
    }
    return row


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, PROFILE_TABLE)

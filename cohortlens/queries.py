"""Named queries: one ``(spark, table_dir) -> DataFrame`` function per query.

Each function reads the project's tables from ``table_dir`` (one Parquet file
per table), runs the job over the whole tables and returns the result as a
lazy DataFrame.  Jobs whose purpose is to write (loads, collection rewrites,
extracts, streams) write under the session's shared checkpoint folder and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import education as edu
from cohortlens.functions import experience as exp
from cohortlens.functions import lists
from cohortlens.functions.cohort import cohort_tag_from_path, parse_cohort_id
from cohortlens.operators import (analytics, careers, communities, components, employer_sketches, identities, matching,
                                  names, outreach, search, trace)
from cohortlens.operators import collection as coll
from cohortlens.operators import profiles as prof
from cohortlens.operators import roster as ro
from cohortlens.plans.collection import (append_documents, create_database, drop,
                                         replace_cohorts, save_collection, truncate, write_version)
from cohortlens.plans.ingest import ingest_cohorts
from cohortlens.plans.load import quarantine
from cohortlens.plans.load import load_profiles as load
from cohortlens.plans.repair import repair_audit, repair_files
from cohortlens.session import checkpoint_dir, table_path, work_path
from cohortlens.sources import tables
from cohortlens.sources.landed import json_elements, json_objects, landed_cohorts, raw_file_stats
from cohortlens.sources.profiles_json import profiles_from_bodies
from cohortlens.sources.roster import normalise_roster
from cohortlens.streaming import jobs, retries
from cohortlens.streaming.extract import extract_cohorts_stream


# ---- flattening --------------------------------------------------------------

def flatten_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each nested profile as 22 flat text columns (identity, languages, education, volunteer work, experience, certifications)."""
    return prof.flatten_profiles(tables.profiles(spark, table_dir))


def flatten_education(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identity, languages and education columns, with a pipe between previous values."""
    return prof.flatten_education(tables.profiles(spark, table_dir))


def preview_profiles(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """First rows of the education view in a repeatable order (a top-n)."""
    flat = prof.flatten_education(tables.profiles(spark, table_dir))
    return (flat.orderBy(F.col("public_identifier").asc_nulls_last(),
                         F.col("record_id").asc())
            .limit(n))


def rows_to_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each flat, cohort-tagged profile as one JSON document that keeps null fields."""
    docs = prof.to_documents(tables.profiles(spark, table_dir), keep=["record_id"])
    return prof.document_json(docs, ["record_id"])


def union_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All cohort files as one profile set tagged by cohort, duplicates kept."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id", cohort_tag_from_path("source_file").alias("cohort"),
                    "public_identifier")


def cohort_from_path(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cohort tag of every landed file (file name up to its first dot)."""
    p = tables.profiles(spark, table_dir)
    return (p.select("source_file").distinct()
            .select("source_file", cohort_tag_from_path("source_file").alias("cohort")))


# ---- per-profile pieces --------------------------------------------------------

def join_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each profile's languages joined with single spaces."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id", lists.join_languages("languages").alias("languages"))


def volunteer_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each profile's volunteer titles joined with commas."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id",
                    lists.volunteer_titles("volunteer_work").alias("volunteer_work"))


def certification_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each profile's certification names joined with commas."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id",
                    lists.certification_names("certifications").alias("certifications"))


def education_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Degree count, most recent complete entry and the earlier entries joined, per profile."""
    p = tables.profiles(spark, table_dir)
    s = edu.education_summary("education")
    return p.select("record_id", *[s[c].alias(c) for c in schemas.EDUCATION_COLUMNS])


def count_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of complete education entries per profile, as text."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id", edu.count_degrees("education").alias("numDegrees"))


def recent_education(spark: SparkSession, table_dir: str) -> DataFrame:
    """Degree, field and school of each profile's first complete education entry."""
    p = tables.profiles(spark, table_dir)
    r = edu.recent_education("education")
    return p.select("record_id", r["recent_degree"].alias("recent_degree"),
                    r["recent_field_of_study"].alias("recent_field_of_study"),
                    r["recent_school"].alias("recent_school"))


def previous_education(spark: SparkSession, table_dir: str) -> DataFrame:
    """Degrees, fields and schools of the later complete entries, joined with commas."""
    p = tables.profiles(spark, table_dir)
    r = edu.previous_education("education", sep=",")
    return p.select("record_id", r["previous_degrees"].alias("previous_degrees"),
                    r["previous_fields_of_study"].alias("previous_fields_of_study"),
                    r["previous_schools"].alias("previous_schools"))


def filter_complete_education(spark: SparkSession, table_dir: str) -> DataFrame:
    """Education entries with a degree, a school and a field, as stored."""
    return prof.complete_education_entries(tables.profiles(spark, table_dir))


def strip_education(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every education entry with its values stripped of surrounding white space."""
    return prof.stripped_education_entries(tables.profiles(spark, table_dir))


def experience_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Titles, companies, whole 360-day years of dated work and descriptions, per profile."""
    p = tables.profiles(spark, table_dir)
    s = exp.experience_summary("experiences")
    return p.select("record_id", *[s[c].alias(c) for c in schemas.EXPERIENCE_COLUMNS])


def join_experience_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Experience titles and companies joined with commas, descriptions with newlines."""
    p = tables.profiles(spark, table_dir)
    t = exp.experience_text("experiences")
    return p.select("record_id", t["titles"].alias("titles"),
                    t["companies"].alias("companies"),
                    t["exp_descriptions"].alias("exp_descriptions"))


def filter_experience_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per profile the non-empty titles, descriptions and companies, each filtered on its own."""
    return prof.experience_field_lists(tables.profiles(spark, table_dir))


def filter_dated_jobs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Experience entries that count toward tenure: a company and valid start and end months."""
    return prof.dated_job_entries(tables.profiles(spark, table_dir)).drop("span_days")


def job_span_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days each dated job lasted, first of start month to first of end month."""
    return prof.dated_job_entries(tables.profiles(spark, table_dir)).select(
        "record_id", "entry_pos", "span_days")


def sum_experience_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum of the dated job spans per profile."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id", exp.total_days("experiences").alias("total_days"))


def experience_years(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total dated days floor-divided by 360, as text, per profile."""
    p = tables.profiles(spark, table_dir)
    return p.select("record_id",
                    exp.experience_years("experiences").alias("total_years_of_experience"))


# ---- roster ----------------------------------------------------------------------

def parse_cohort_id_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """The integer cohort id of every roster label."""
    r = tables.roster(spark, table_dir)
    return r.select("roster_seq", "cohort_label",
                    parse_cohort_id("cohort_label").alias("cohort_id"))


def scan_roster_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roster rows with label and link, NULL text read as ''."""
    return normalise_roster(tables.roster(spark, table_dir))


def cohort_paths(spark: SparkSession, table_dir: str, prefix: str = "profiles/") -> DataFrame:
    """Landed-profile and rejected-link file names of every roster cohort."""
    return ro.cohort_paths(tables.roster(spark, table_dir), prefix)


def group_urls_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links per cohort in roster order; unparseable labels are reported to a
    table under the shared folder rather than stopping the job."""
    r = tables.roster(spark, table_dir)
    ro.unparseable_labels(r).write.parquet(work_path(spark, "unparseable_labels"))
    return ro.group_urls_by_cohort(r)


def roster_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per cohort: rows, blank links, distinct links and repeated links."""
    return ro.roster_quality_report(tables.roster(spark, table_dir))


def scan_landed_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cohorts that already have landed output, in either file layout."""
    return landed_cohorts(tables.landed_files(spark, table_dir).select("path"))


def anti_join_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roster rows of cohorts that have not landed yet."""
    landed = landed_cohorts(tables.landed_files(spark, table_dir).select("path"))
    return ro.anti_join_landed(tables.roster(spark, table_dir), landed)


# ---- responses -------------------------------------------------------------------


def ingest_roster_cohorts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take every roster cohort from responses or landed files to documents; returns the collection."""
    return ingest_cohorts(spark, tables.roster(spark, table_dir), tables.responses(spark, table_dir),
                          tables.landed_files(spark, table_dir), out_dir or work_path(spark, "ingested_cohorts"))


def trace_roster_rows(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each roster row's person got; rows without a cohort are also written to a table of their own."""
    roster = tables.roster(spark, table_dir)
    ro.unparseable_labels(roster).write.parquet(out_dir or work_path(spark, "set_aside_rows"))
    return trace.trace_roster_rows(roster, tables.responses(spark, table_dir), tables.profiles(spark, table_dir),
                                   tables.profile_docs(spark, table_dir))


def scan_profiles_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Response bodies that are JSON objects, parsed with the fixed profile schema."""
    return profiles_from_bodies(tables.responses(spark, table_dir))


# ---- landed files ------------------------------------------------------------------

def scan_raw_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Characters, bytes and lines of every landed file."""
    return raw_file_stats(tables.landed_files(spark, table_dir))


def scan_json_elements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every element of every landed JSON array file, with its kind."""
    return json_elements(tables.landed_files(spark, table_dir))


def filter_json_objects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The object elements of landed array files, with key counts."""
    return json_objects(tables.landed_files(spark, table_dir))


def repair_cohort_files(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write repaired array files and a problem report to a new location."""
    out = out_dir or work_path(spark, "repaired_files")
    return repair_files(tables.landed_files(spark, table_dir), out)


def audit_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per cohort: array files and their element counts before and after keeping objects."""
    return repair_audit(tables.landed_files(spark, table_dir))


# ---- load and collection -------------------------------------------------------------

def load_profiles(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten and tag all profiles into a cohort-partitioned table; return it."""
    out = out_dir or work_path(spark, "flat_profiles")
    return load(tables.profiles(spark, table_dir), out)


def quarantine_invalid_profiles(spark: SparkSession, table_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write rows without an identifier to a quarantine table and return them.

    The good rows are handed on to the load, which writes them too."""
    out = out_dir or work_path(spark, "quarantine")
    good = quarantine(tables.profiles(spark, table_dir), f"{out}/bad")
    load(good, f"{out}/flat")
    return spark.read.parquet(f"{out}/bad").select("record_id", "source_file", "file_pos")


def _collection_db(spark: SparkSession) -> str:

    name = "collection_" + uuid.uuid4().hex[:12]
    return create_database(spark, name, work_path(spark, "collection_db"))


def _docs_copy(spark: SparkSession, table_dir: str) -> tuple[str, DataFrame]:
    """Copy the existing documents into a fresh collection table."""
    table = f"{_collection_db(spark)}.profile_docs"
    return table, save_collection(tables.profile_docs(spark, table_dir), table)


def collection_append(spark: SparkSession, table_dir: str) -> DataFrame:
    """Append a fresh load of all profiles to a copy of the collection."""
    table, _ = _docs_copy(spark, table_dir)
    new_docs = coll.new_document(prof.to_documents(tables.profiles(spark, table_dir)))
    out = append_documents(new_docs, table)
    return out.select(*schemas.DOCUMENT_COLUMNS)


def replace_loaded_cohorts(spark: SparkSession, table_dir: str,
                           cohorts: tuple[str, ...] = ("Cohort_3", "Cohort_12", "Cohort_30")) -> DataFrame:
    """Reload some cohorts into a copy of the collection, replacing their documents."""
    table, _ = _docs_copy(spark, table_dir)
    loaded = prof.to_documents(tables.profiles(spark, table_dir)).where(F.col("cohort").isin(list(cohorts)))
    return replace_cohorts(coll.new_document(loaded), table, list(cohorts)).select(*schemas.DOCUMENT_COLUMNS)


def upsert_profile_docs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge each person's newest landed profile into the collection; writes the result."""
    merged = coll.upsert_latest(tables.profile_docs(spark, table_dir),
                                tables.profiles(spark, table_dir))
    written = write_version(merged, work_path(spark, "upserted_collection"))
    return written.select(*schemas.DOCUMENT_COLUMNS)


def refresh_collection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge new profiles, remove documents without a person and duplicates; writes the whole collection."""
    current = coll.refresh(tables.profile_docs(spark, table_dir), tables.profiles(spark, table_dir))
    return write_version(current.select(*schemas.COLLECTION_COLUMNS), work_path(spark, "refreshed_collection"))


def dedupe_profile_docs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove repeated documents, keeping the first loaded; writes the result."""
    kept = coll.dedupe(tables.profile_docs(spark, table_dir))
    return write_version(kept.select(*schemas.COLLECTION_COLUMNS),
                         work_path(spark, "deduped_collection"))


def collection_find(spark: SparkSession, table_dir: str, cohort: str = "Cohort_12",
                    degree: str = "MS") -> DataFrame:
    """Documents of one cohort whose recent degree contains a text, chosen fields only."""
    docs = tables.profile_docs(spark, table_dir)
    cond = (F.col("cohort") == cohort) & F.col("recent_degree").contains(degree)
    return coll.find(docs, cond, ["doc_id", "public_identifier", "recent_degree",
                                  "total_years_of_experience"])


def collection_count(spark: SparkSession, table_dir: str, cohort: str = "Cohort_12") -> DataFrame:
    """Number of documents of one cohort."""
    return coll.count(tables.profile_docs(spark, table_dir), F.col("cohort") == cohort)


def collection_update(spark: SparkSession, table_dir: str, cohort: str = "Cohort_12") -> DataFrame:
    """Set state to 'Remote' and clear city for one cohort's documents; writes the new collection."""
    docs = tables.profile_docs(spark, table_dir).select(*schemas.COLLECTION_COLUMNS)
    updated = coll.update(docs, F.col("cohort") == cohort,
                          {"state": F.lit("Remote"), "city": F.lit(None).cast("string")})
    return write_version(updated, work_path(spark, "updated_collection"))


def collection_delete(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove documents without an identifier or with negative years; writes the survivors."""
    docs = tables.profile_docs(spark, table_dir).select(*schemas.COLLECTION_COLUMNS)
    years = F.col("total_years_of_experience").try_cast("int")
    cond = F.col("public_identifier").isNull() | F.coalesce(years < 0, F.lit(False))
    return write_version(coll.delete(docs, cond), work_path(spark, "surviving_collection"))


def collection_truncate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Empty a copy of the collection, keeping its definition."""
    table, _ = _docs_copy(spark, table_dir)
    return truncate(spark, table)


def collection_drop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop a copy of the collection with its data."""
    table, _ = _docs_copy(spark, table_dir)
    return drop(spark, table)


# ---- reports -------------------------------------------------------------------------

def top_companies_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten employers with most people per cohort."""
    return analytics.top_companies_by_cohort(tables.profiles(spark, table_dir))


def degree_mix_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed profiles per cohort and most recent degree."""
    return analytics.degree_mix_by_cohort(tables.profiles(spark, table_dir))


def language_counts_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed profiles per cohort and language."""
    return analytics.language_counts_by_cohort(tables.profiles(spark, table_dir))


def location_counts_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed profiles and people per cohort, country and city."""
    return analytics.location_counts_by_cohort(tables.profiles(spark, table_dir))


def cohort_experience_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per cohort: profiles, profiles with dated work, and years of experience statistics."""
    return analytics.cohort_experience_summary(tables.profiles(spark, table_dir))


def approx_distinct_companies_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated number of distinct employers per cohort (HyperLogLog)."""
    return analytics.approx_distinct_companies_by_cohort(tables.profiles(spark, table_dir))


def approx_experience_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of years of experience per cohort."""
    return analytics.approx_experience_quantiles(tables.profiles(spark, table_dir))


def cohort_load_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per cohort id: roster rows and links, landed rows and people, collection documents."""
    return analytics.cohort_load_reconciliation(tables.roster(spark, table_dir),
                                                tables.profiles(spark, table_dir),
                                                tables.profile_docs(spark, table_dir))


# ---- matching ----------------------------------------------------------------------------

def profile_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Background tokens of each person's latest profile."""
    return matching.profile_features(tables.profiles(spark, table_dir))


def background_similarity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Jaccard score of every student-alumnus pair sharing a background token."""
    return matching.background_similarity(tables.profiles(spark, table_dir))


def top5_alumni_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five alumni per student with the highest background similarity."""
    return matching.top5_alumni_matches(tables.profiles(spark, table_dir))


def recommend_alumni(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five alumni per current student, written as the matches table."""
    out = out_dir or work_path(spark, "matches")
    matching.top5_alumni_matches(tables.profiles(spark, table_dir)).write.parquet(out)
    return spark.read.parquet(out)


def interest_similarity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tf-idf cosine of students' and alumni's free-text interests."""
    return matching.interest_similarity(tables.profiles(spark, table_dir))


def approx_top5_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """About five similar alumni per student from MinHash candidates, scored exactly."""
    return matching.approx_top5_matches(tables.profiles(spark, table_dir))


def alumni_employer_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """People grouped into networks linked by shared employers."""
    persons = matching.latest_persons(tables.profiles(spark, table_dir),
                                      [F.array_distinct(analytics.stripped_companies())
                                       .alias("companies")])
    return components.connected_components(persons.select("public_identifier"),
                                           components.employer_edges(persons))


def employer_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Communities of people who worked at the same employers; a huge employer binds them less than a small one."""
    persons = matching.latest_persons(tables.profiles(spark, table_dir),
                                      [F.array_distinct(analytics.stripped_companies()).alias("companies")])
    return communities.employer_communities(persons.select("public_identifier"), components.employer_edges(persons))


# ---- careers -------------------------------------------------------------------------------

def career_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each person's stretches of work, overlapping jobs merged, and the gaps between them."""
    return careers.career_timeline(tables.profiles(spark, table_dir))


def career_paths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sequences of job titles that at least 1% of people went through: common ways into a role."""
    return careers.career_paths(tables.profiles(spark, table_dir))


def time_to_role(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long people took to reach each role, counting those who haven't got there yet."""
    return careers.time_to_role(tables.profiles(spark, table_dir))


def cohort_overlap(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employers that any two cohorts share, estimated from one small stored summary per cohort."""
    path = (out_dir or work_path(spark, "cohort-overlap")) + "/summaries"
    employer_sketches.summarise_employers(tables.profiles(spark, table_dir)).write.parquet(path)
    return employer_sketches.cohort_overlap(spark.read.parquet(path))


# ---- finding people ------------------------------------------------------------------------

def resolve_people(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group landed profiles by the person they describe, identifiers aside; written as a table.

    Groups with more than one identifier are reported beside it, in several_identifiers.
    """
    out = out_dir or work_path(spark, "people")
    profiles = tables.profiles(spark, table_dir)
    identities.resolve_people(profiles).write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    identities.several_identifiers(profiles, groups).write.parquet(f"{out}/several_identifiers")
    return groups


def match_roster_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """The likely profiles of roster rows whose link is lost, by name, up to two typing errors apart."""
    return names.match_roster_names(tables.roster(spark, table_dir), tables.profiles(spark, table_dir))


def search_alumni(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten alumni whose profile texts answer each of some questions best."""
    return search.search_alumni(tables.profiles(spark, table_dir))


# ---- streaming ---------------------------------------------------------------------------

def _read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A streamed result table; a stream that saw no rows wrote none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _stream_source(spark: SparkSession, table_dir: str, name: str):
    """(folder, schema, file filter) to stream a table, be it one file or a folder of files."""
    path = table_path(table_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return path, tables.SCHEMAS[name], None
    return table_dir, tables.SCHEMAS[name], f"{name}.parquet"


def stream_load_profiles(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream all landed profiles into the flat table; return the table."""
    source, schema, glob = _stream_source(spark, table_dir, tables.PROFILES)
    out = out_dir or work_path(spark, "stream_flat_profiles")
    jobs.run_to_end(jobs.load_profiles_stream(spark, source, schema, f"{out}/table",
                                              f"{out}/checkpoint", glob=glob))
    cols = ["record_id"] + schemas.DOCUMENT_COLUMNS
    # read with the written schema: no type inference on cohort folder names
    flat = prof.to_documents(spark.createDataFrame([], schema), keep=["record_id"]).schema
    return spark.read.schema(flat).parquet(f"{out}/table").select(*cols)


def stream_route_responses(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of lookup outcomes from a stream of responses; returns the result table."""
    source, schema, glob = _stream_source(spark, table_dir, tables.RESPONSES)
    out = out_dir or work_path(spark, "stream_route_counts")
    jobs.run_to_end(jobs.route_counts_stream(spark, source, schema, f"{out}/table",
                                             f"{out}/checkpoint", glob=glob))
    return _read_result(spark, f"{out}/table", "outcome string, n_rows bigint")


def stream_lookup_audit_hourly(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lookup outcomes per UTC hour from a stream, late rows updating their hour; returns the table."""
    source, schema, glob = _stream_source(spark, table_dir, tables.RESPONSES)
    out = out_dir or work_path(spark, "stream_hourly_audit")
    jobs.run_to_end(jobs.hourly_audit_stream(spark, source, schema, f"{out}/table",
                                             f"{out}/checkpoint", glob=glob))
    return _read_result(spark, f"{out}/table",
                        "window_start timestamp, outcome string, n_rows bigint")


def stream_dedupe_responses(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct response delivery once, from a stream; returns the written rows."""
    source, schema, glob = _stream_source(spark, table_dir, tables.RESPONSES)
    out = out_dir or work_path(spark, "stream_deduped_responses")
    jobs.run_to_end(jobs.dedupe_responses_stream(spark, source, schema, f"{out}/table",
                                                 f"{out}/checkpoint", glob=glob))
    return _read_result(spark, f"{out}/table",
                        "url string, fetched_at timestamp, http_status int, body string")


def retry_failed_lookups(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """When to look failed links up again, from a stream of responses; returns the schedule."""
    source, schema, glob = _stream_source(spark, table_dir, tables.RESPONSES)
    out = out_dir or work_path(spark, "lookup_retries")
    jobs.run_to_end(retries.retry_stream(spark, source, schema, f"{out}/changes", f"{out}/checkpoint", glob=glob))
    return retries.retry_schedule(spark, f"{out}/changes")


# ---- models --------------------------------------------------------------------------------


# ---- further matching and collection checks ----------------------------------------------

def plan_alumni_outreach(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to five similar alumni per student, no alumnus twice, with what they share; written as a table."""
    out = out_dir or work_path(spark, "outreach")
    outreach.plan_outreach(tables.profiles(spark, table_dir)).write.parquet(out)
    return spark.read.parquet(out)


def interest_top5_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five alumni per student with the highest interest similarity."""
    return matching.interest_top5_matches(tables.profiles(spark, table_dir))


def blended_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five alumni per student by background and interest scores combined."""
    return matching.blended_recommendations(tables.profiles(spark, table_dir))


def profile_history(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated versions of each person's profile over repeated landings, written as a table."""
    out = out_dir or work_path(spark, "profile_history")
    trace.profile_history(tables.profiles(spark, table_dir)).write.parquet(out)
    return spark.read.parquet(out)


def profile_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collection documents that differ from their person's latest landed profile."""
    return coll.drift(tables.profile_docs(spark, table_dir), tables.profiles(spark, table_dir))

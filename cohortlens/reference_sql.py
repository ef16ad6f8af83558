"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent formulation of one query's result over the
tables registered as views under their own names (roster, responses,
profiles, landed_files, profile_docs).  The tests run these statements in
DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

# Characters stripped from both ends of a value: Unicode White_Space plus the
# separators U+001C..U+001F (RE2 syntax).
WS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# Unicode White_Space only, for splitting labels into tokens.
SPLIT_WS = (r"[\t\n\x0B\f\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


_KEPT = (f"list_transform(list_filter(education, lambda x: x IS NOT NULL AND "
         f"coalesce(x.degree_name <> '' AND x.school <> '' AND x.field_of_study <> '', false)), "
         f"lambda x: {{'d': {_strip('x.degree_name')}, 's': {_strip('x.school')}, "
         f"'f': {_strip('x.field_of_study')}}})")

_DATED = ("x IS NOT NULL AND coalesce(x.company <> '', false) "
          "AND x.starts_at IS NOT NULL AND x.ends_at IS NOT NULL "
          "AND coalesce(x.starts_at.year BETWEEN 1 AND 9999 AND x.starts_at.month BETWEEN 1 AND 12 "
          "AND x.ends_at.year BETWEEN 1 AND 9999 AND x.ends_at.month BETWEEN 1 AND 12, false)")

_SPAN = ("date_diff('day', make_date(x.starts_at.year, x.starts_at.month, 1), "
         "make_date(x.ends_at.year, x.ends_at.month, 1))")


def _joined(list_expr: str, field: str, sep: str) -> str:
    return (f"array_to_string(list_filter(list_transform({list_expr}, lambda x: x.{field}), "
            f"lambda v: coalesce(v <> '', false)), {sep})")


_STAGED = f"""
staged AS (
  SELECT p.*, {_KEPT} AS kept,
         CASE WHEN experiences IS NOT NULL THEN coalesce(list_sum(list_transform(
              list_filter(experiences, lambda x: {_DATED}), lambda x: {_SPAN})), 0) END AS days
  FROM profiles p
)"""


def _flat_select(prev_sep: str) -> str:
    def prev(f: str) -> str:
        return (f"CASE WHEN len(kept) > 0 THEN array_to_string(list_transform(kept[2:], "
                f"lambda x: x.{f}), '{prev_sep}') END")
    return f"""
  record_id, source_file, public_identifier, full_name, headline, summary, country,
  country_full_name, city, state,
  coalesce(array_to_string(languages, ' '), '') AS languages,
  CASE WHEN education IS NOT NULL THEN CAST(len(kept) AS VARCHAR) END AS numDegrees,
  kept[1].d AS recent_degree, kept[1].f AS recent_field_of_study, kept[1].s AS recent_school,
  {prev('d')} AS previous_degrees, {prev('f')} AS previous_fields_of_study,
  {prev('s')} AS previous_schools"""


_EXP_SELECT = f"""
  coalesce(array_to_string(list_transform(volunteer_work, lambda x: x.title), ','), '') AS volunteer_work,
  {_joined('experiences', 'title', "','")} AS titles,
  {_joined('experiences', 'company', "','")} AS companies,
  CAST(CAST(floor(days / 360) AS BIGINT) AS VARCHAR) AS total_years_of_experience,
  {_joined('experiences', 'description', "chr(10)")} AS exp_descriptions,
  coalesce(array_to_string(list_transform(certifications, lambda x: x.name), ','), '') AS certifications"""

_FLAT = f"""WITH {_STAGED},
flat AS (
  SELECT {_flat_select(',')}, {_EXP_SELECT},
         split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort, days, scraped_at
  FROM staged
)"""

_FLAT_COLS = ("public_identifier, full_name, headline, summary, country, country_full_name, "
              "city, state, languages, numDegrees, recent_degree, recent_field_of_study, "
              "recent_school, previous_degrees, previous_fields_of_study, previous_schools, "
              "volunteer_work, titles, companies, total_years_of_experience, exp_descriptions, "
              "certifications")

FLATTEN_PROFILES = f"{_FLAT} SELECT record_id, {_FLAT_COLS} FROM flat"

LOAD_PROFILES = f"{_FLAT} SELECT {_FLAT_COLS}, cohort FROM flat"

FLATTEN_EDUCATION = f"""WITH {_STAGED}
SELECT {_flat_select('|')} FROM staged""".replace("record_id, source_file,", "record_id,")

EDUCATION_SUMMARY = f"""{_FLAT} SELECT record_id, numDegrees, recent_degree,
  recent_field_of_study, recent_school, previous_degrees, previous_fields_of_study,
  previous_schools FROM flat"""

EXPERIENCE_SUMMARY = f"""{_FLAT} SELECT record_id, titles, companies,
  total_years_of_experience, exp_descriptions FROM flat"""

SUM_EXPERIENCE_DAYS = f"{_FLAT} SELECT record_id, CAST(days AS BIGINT) AS total_days FROM flat"

UNION_COHORTS = f"{_FLAT} SELECT record_id, cohort, public_identifier FROM flat"

FILTER_DATED_JOBS = f"""
SELECT record_id, CAST(i - 1 AS INTEGER) AS entry_pos, x.company AS company,
       x.starts_at.year AS start_year, x.starts_at.month AS start_month,
       x.ends_at.year AS end_year, x.ends_at.month AS end_month
FROM (SELECT record_id, unnest(experiences) AS x,
             unnest(generate_series(1, len(experiences))) AS i
      FROM profiles WHERE len(experiences) > 0)
WHERE {_DATED}"""

JOB_SPAN_DAYS = f"""
SELECT record_id, CAST(i - 1 AS INTEGER) AS entry_pos, CAST({_SPAN} AS INTEGER) AS span_days
FROM (SELECT record_id, unnest(experiences) AS x,
             unnest(generate_series(1, len(experiences))) AS i
      FROM profiles WHERE len(experiences) > 0)
WHERE {_DATED}"""

STRIP_EDUCATION = f"""
SELECT record_id, CAST(i - 1 AS INTEGER) AS entry_pos, {_strip('x.degree_name')} AS degree_name,
       {_strip('x.school')} AS school, {_strip('x.field_of_study')} AS field_of_study
FROM (SELECT record_id, unnest(education) AS x, unnest(generate_series(1, len(education))) AS i
      FROM profiles WHERE len(education) > 0)
WHERE x IS NOT NULL"""

PARSE_COHORT_ID = f"""
SELECT roster_seq, cohort_label,
  CASE WHEN regexp_matches(tok, '^[+-]?[0-9]+$') THEN TRY_CAST(tok AS INTEGER) END AS cohort_id
FROM (SELECT roster_seq, cohort_label,
             regexp_extract(cohort_label, '([^\\t\\n\\x0B\\f\\r\\x20\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+){SPLIT_WS}*$', 1) AS tok
      FROM roster)"""

_ROUTED_RESPONSES = """
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid'
       WHEN json_type(body) = 'OBJECT' THEN 'scraped' ELSE 'dropped' END"""

ROUTE_RESPONSES = f"SELECT url, fetched_at, http_status, {_ROUTED_RESPONSES} AS outcome FROM responses"

COLLECTION_COUNT = "SELECT count(*) FILTER (WHERE cohort = 'Cohort_12') AS n_docs FROM profile_docs"

COLLECTION_FIND = """
SELECT doc_id, public_identifier, recent_degree, total_years_of_experience FROM profile_docs
WHERE cohort = 'Cohort_12' AND contains(recent_degree, 'MS')"""

COLLECTION_DELETE = """
SELECT * FROM profile_docs
WHERE NOT (public_identifier IS NULL
           OR coalesce(TRY_CAST(total_years_of_experience AS INTEGER) < 0, false))"""

DEDUPE_PROFILE_DOCS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_FLAT_COLS}, cohort ORDER BY loaded_at, doc_id) AS rn
  FROM profile_docs) WHERE rn = 1"""

DEGREE_MIX_BY_COHORT = f"""{_FLAT}
SELECT cohort, recent_degree, count(*) AS n_profiles FROM flat GROUP BY ALL"""

LOCATION_COUNTS_BY_COHORT = f"""{_FLAT}
SELECT cohort, country, city, count(*) AS n_profiles,
       count(DISTINCT public_identifier) AS n_people FROM flat GROUP BY ALL"""

COHORT_EXPERIENCE_SUMMARY = f"""{_FLAT}
SELECT cohort, count(*) AS n_profiles,
       count(total_years_of_experience) AS n_with_years,
       avg(CAST(total_years_of_experience AS BIGINT)) AS avg_years,
       min(CAST(total_years_of_experience AS BIGINT)) AS min_years,
       max(CAST(total_years_of_experience AS BIGINT)) AS max_years,
       count(*) FILTER (WHERE CAST(numDegrees AS BIGINT) >= 1) AS n_with_degree
FROM flat GROUP BY cohort"""

TOP_COMPANIES_BY_COHORT = f"""
WITH c AS (
  SELECT DISTINCT split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort,
         {_strip('x.company')} AS company, public_identifier
  FROM (SELECT source_file, public_identifier, unnest(experiences) AS x FROM profiles)
  WHERE public_identifier IS NOT NULL AND x IS NOT NULL
), n AS (
  SELECT cohort, company, count(*) AS n_people FROM c WHERE company <> '' GROUP BY ALL
)
SELECT cohort, CAST(company_rank AS INTEGER) AS company_rank, company, n_people FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY n_people DESC, company) AS company_rank
  FROM n) WHERE company_rank <= 10"""

_PERSONS = f"""
persons AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY public_identifier
                                 ORDER BY scraped_at DESC NULLS LAST, record_id DESC) AS rn
    FROM flat WHERE {_strip('public_identifier')} <> '') WHERE rn = 1
)"""

_FEATURES = f"""{_FLAT}, {_PERSONS},
p AS (SELECT p.public_identifier, p.total_years_of_experience, s.kept, s.experiences,
             s.languages AS langs
      FROM persons p JOIN staged s USING (record_id)),
kv AS (
  SELECT public_identifier, 'degree' AS kind, x.d AS v FROM (SELECT public_identifier, unnest(kept) AS x FROM p)
  UNION ALL SELECT public_identifier, 'field', x.f FROM (SELECT public_identifier, unnest(kept) AS x FROM p)
  UNION ALL SELECT public_identifier, 'school', x.s FROM (SELECT public_identifier, unnest(kept) AS x FROM p)
  UNION ALL SELECT public_identifier, 'title', x.title FROM (SELECT public_identifier, unnest(experiences) AS x FROM p)
  UNION ALL SELECT public_identifier, 'company', x.company FROM (SELECT public_identifier, unnest(experiences) AS x FROM p)
  UNION ALL SELECT public_identifier, 'language', x FROM (SELECT public_identifier, unnest(langs) AS x FROM p)
  UNION ALL SELECT public_identifier, 'tenure',
         CAST(CAST(least(greatest(floor(CAST(total_years_of_experience AS BIGINT) / 5), 0), 4) AS BIGINT) AS VARCHAR)
    FROM p WHERE total_years_of_experience IS NOT NULL
),
t AS (SELECT public_identifier, kind || ':' || {_strip('lower(v)')} AS token,
             {_strip('lower(v)')} AS nv FROM kv),
feats AS (SELECT DISTINCT public_identifier, token FROM t WHERE nv <> '')"""

PROFILE_FEATURES = f"{_FEATURES} SELECT public_identifier, token FROM feats"

_PAIRS = f"""{_FEATURES},
sized AS (
  SELECT f.public_identifier, f.token,
         count(*) OVER (PARTITION BY f.public_identifier) AS n,
         coalesce(pe.cohort = 'Cohort_30', false) AS s
  FROM feats f JOIN persons pe USING (public_identifier)
),
pairs AS (
  SELECT a.public_identifier AS student_id, b.public_identifier AS alumni_id,
         a.n AS ns, b.n AS na, count(*) AS shared
  FROM sized a JOIN sized b ON a.token = b.token AND a.s AND NOT b.s
  GROUP BY ALL
),
scored AS (
  SELECT student_id, alumni_id, shared,
         CAST(shared AS DOUBLE) / (ns + na - shared) AS score FROM pairs
)"""

BACKGROUND_SIMILARITY = f"{_PAIRS} SELECT student_id, alumni_id, shared, score FROM scored"

TOP5_ALUMNI_MATCHES = f"""{_PAIRS}
SELECT student_id, alumni_id, score, CAST(match_rank AS INTEGER) AS match_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, alumni_id) AS match_rank
  FROM scored) WHERE match_rank <= 5"""

def _cohort_id(col: str) -> str:
    """Integer in the last white-space separated token of a label, else NULL."""
    tok = f"regexp_extract({col}, '([^{SPLIT_WS[1:-1]}]+){SPLIT_WS}*$', 1)"
    return (f"CASE WHEN regexp_matches({tok}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({tok} AS INTEGER) END")


def _landed_id(col: str) -> str:
    name = f"regexp_replace({col}, '^.*/', '')"
    return (f"TRY_CAST(CASE WHEN regexp_matches({name}, '^Cohort_[0-9]+[.]') "
            f"THEN regexp_extract({name}, '^Cohort_([0-9]+)[.]', 1) "
            f"WHEN regexp_matches({col}, '(^|/)cohort_id=[0-9]+/') "
            f"THEN regexp_extract({col}, '(^|/)cohort_id=([0-9]+)/', 2) END AS INTEGER)")


SCAN_ROSTER_CSV = """SELECT roster_seq, coalesce(cohort_label, '') AS cohort_label,
  coalesce(profile_url, '') AS profile_url FROM roster"""

COHORT_PATHS = f"""
SELECT cohort_id, 'profiles/Cohort_' || CAST(cohort_id AS VARCHAR) || '.json' AS profiles_path,
       'invalid_profiles/Cohort_' || CAST(cohort_id AS VARCHAR) || '.csv' AS rejects_path
FROM (SELECT DISTINCT {_cohort_id('cohort_label')} AS cohort_id FROM roster)
WHERE cohort_id IS NOT NULL"""

GROUP_URLS_BY_COHORT = f"""
SELECT cohort_id, list(coalesce(profile_url, '') ORDER BY roster_seq) AS urls
FROM (SELECT roster_seq, profile_url, {_cohort_id('cohort_label')} AS cohort_id FROM roster)
WHERE cohort_id IS NOT NULL GROUP BY cohort_id"""

ROSTER_QUALITY_REPORT = f"""
SELECT cohort_id, count(*) AS n_rows, count(*) FILTER (WHERE blank) AS n_blank_url,
       count(DISTINCT CASE WHEN NOT blank THEN profile_url END) AS n_distinct_url,
       count(*) - count(*) FILTER (WHERE blank)
         - count(DISTINCT CASE WHEN NOT blank THEN profile_url END) AS n_repeat_url
FROM (SELECT {_cohort_id('cohort_label')} AS cohort_id, profile_url,
             profile_url IS NULL OR {_strip('profile_url')} = '' AS blank FROM roster)
GROUP BY cohort_id"""

SCAN_LANDED_COHORTS = f"""
SELECT DISTINCT {_landed_id('path')} AS cohort_id FROM landed_files
WHERE {_landed_id('path')} IS NOT NULL"""

ANTI_JOIN_LANDED = f"""
SELECT roster_seq, cohort_id, profile_url FROM (
  SELECT roster_seq, {_cohort_id('cohort_label')} AS cohort_id, profile_url FROM roster)
WHERE cohort_id IS NOT NULL AND cohort_id NOT IN (
  SELECT {_landed_id('path')} FROM landed_files WHERE {_landed_id('path')} IS NOT NULL)"""

SCAN_RAW_FILES = """
SELECT path, CAST(length(content) AS BIGINT) AS n_chars, CAST(strlen(content) AS BIGINT) AS n_bytes,
       CAST(CASE WHEN content = '' THEN 0
                 ELSE length(content) - length(replace(content, chr(10), '')) + 1 END AS BIGINT) AS n_lines
FROM landed_files"""

JOIN_ROSTER_RESPONSES = """
SELECT roster_seq, cohort_label, profile_url, fetched_at, http_status, body
FROM roster LEFT JOIN responses ON profile_url = url"""

_ROUTED = f"""WITH resp AS (
  SELECT url, fetched_at, body, {_ROUTED_RESPONSES} AS outcome FROM responses
), latest AS (
  SELECT url, max(fetched_at) AS t, count(*) AS attempts, min(fetched_at) AS first_at
  FROM resp GROUP BY url
), best AS (
  SELECT r.url, min(CASE outcome WHEN 'scraped' THEN 0 WHEN 'dropped' THEN 1 ELSE 2 END) AS p,
         max(CASE WHEN outcome = 'scraped' THEN body END) AS body
  FROM resp r JOIN latest l ON r.url = l.url AND r.fetched_at = l.t GROUP BY r.url
), routed AS (
  SELECT a.roster_seq, a.cohort_id, a.profile_url, b.body,
         CASE WHEN a.profile_url IS NULL OR a.profile_url = '' OR b.p IS NULL THEN 'invalid'
              WHEN b.p = 0 THEN 'scraped' WHEN b.p = 1 THEN 'dropped' ELSE 'invalid' END AS outcome
  FROM (SELECT roster_seq, {_cohort_id('cohort_label')} AS cohort_id, profile_url FROM roster) a
  LEFT JOIN best b ON a.profile_url = b.url
  WHERE a.cohort_id IS NOT NULL
)"""

LATEST_RESPONSE_PER_URL = f"""{_ROUTED}
SELECT l.url, l.attempts, l.first_at, l.t AS last_at,
       CASE b.p WHEN 0 THEN 'scraped' WHEN 1 THEN 'dropped' ELSE 'invalid' END AS last_outcome
FROM latest l JOIN best b USING (url)"""

AUDIT_LOOKUPS = f"""{_ROUTED}
SELECT cohort_id, count(*) AS attempted, count(*) FILTER (WHERE outcome = 'scraped') AS scraped,
       count(*) FILTER (WHERE outcome = 'invalid') AS invalid,
       count(*) FILTER (WHERE outcome = 'dropped') AS dropped
FROM routed GROUP BY cohort_id"""

SINK_REJECTS_CSV = f"""{_ROUTED}
SELECT cohort_id, roster_seq, coalesce(profile_url, '') AS url FROM routed WHERE outcome = 'invalid'"""

SINK_COHORT_JSON = f"""{_ROUTED}
SELECT cohort_id, roster_seq,
       CASE WHEN json_type(body, '$.public_identifier') = 'VARCHAR'
            THEN json_extract_string(body, '$.public_identifier') END AS public_identifier
FROM routed WHERE outcome = 'scraped'"""

_ELEMENTS = """
arrays AS (
  SELECT path, content FROM landed_files
  WHERE json_valid(content) AND json_type(content) = 'ARRAY'
), elements AS (
  SELECT path, i AS pos, json_extract(content, '$[' || CAST(i AS VARCHAR) || ']') AS el
  FROM (SELECT path, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS i FROM arrays)
), kinds AS (
  SELECT path, CAST(pos AS INTEGER) AS pos, el,
         CASE json_type(el) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              ELSE 'number' END AS kind
  FROM elements
)"""

SCAN_JSON_ELEMENTS = f"""WITH {_ELEMENTS}
SELECT path, pos, kind,
       CASE WHEN kind = 'object' AND json_type(el, '$.public_identifier') = 'VARCHAR'
            THEN json_extract_string(el, '$.public_identifier') END AS public_identifier
FROM kinds"""

FILTER_JSON_OBJECTS = f"""WITH {_ELEMENTS}
SELECT path, pos, CAST(len(json_keys(el)) AS INTEGER) AS n_keys,
       CASE WHEN json_type(el, '$.public_identifier') = 'VARCHAR'
            THEN json_extract_string(el, '$.public_identifier') END AS public_identifier
FROM kinds WHERE kind = 'object'"""

REPAIR_COHORT_FILES = f"""WITH {_ELEMENTS}
SELECT a.path, CAST(json_array_length(a.content) AS BIGINT) AS n_before,
       CAST((SELECT count(*) FROM kinds k WHERE k.path = a.path AND k.kind = 'object') AS BIGINT) AS n_after
FROM arrays a"""

AUDIT_REPAIR = f"""WITH {_ELEMENTS}, per_file AS (
  SELECT a.path, {_landed_id('a.path')} AS cohort_id,
         json_array_length(a.content) AS n_before,
         (SELECT count(*) FROM kinds k WHERE k.path = a.path AND k.kind = 'object') AS n_after
  FROM arrays a
)
SELECT cohort_id, count(*) AS n_files, CAST(sum(n_before) AS BIGINT) AS n_before,
       CAST(sum(n_after) AS BIGINT) AS n_after
FROM per_file WHERE cohort_id IS NOT NULL GROUP BY cohort_id"""

COHORT_FROM_PATH = """
SELECT DISTINCT source_file, split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort
FROM profiles"""

JOIN_LANGUAGES = f"{_FLAT} SELECT record_id, languages FROM flat"
VOLUNTEER_TITLES = f"{_FLAT} SELECT record_id, volunteer_work FROM flat"
CERTIFICATION_NAMES = f"{_FLAT} SELECT record_id, certifications FROM flat"
COUNT_DEGREES = f"{_FLAT} SELECT record_id, numDegrees FROM flat"
RECENT_EDUCATION = f"""{_FLAT} SELECT record_id, recent_degree, recent_field_of_study,
  recent_school FROM flat"""
PREVIOUS_EDUCATION = f"""{_FLAT} SELECT record_id, previous_degrees, previous_fields_of_study,
  previous_schools FROM flat"""
JOIN_EXPERIENCE_TEXT = f"{_FLAT} SELECT record_id, titles, companies, exp_descriptions FROM flat"
EXPERIENCE_YEARS = f"{_FLAT} SELECT record_id, total_years_of_experience FROM flat"
STREAM_LOAD_PROFILES = f"{_FLAT} SELECT record_id, {_FLAT_COLS}, cohort FROM flat"

PREVIEW_PROFILES = f"""{FLATTEN_EDUCATION}
ORDER BY public_identifier NULLS LAST, record_id LIMIT 3"""

FILTER_COMPLETE_EDUCATION = """
SELECT record_id, CAST(i - 1 AS INTEGER) AS entry_pos, x.degree_name AS degree_name,
       x.school AS school, x.field_of_study AS field_of_study
FROM (SELECT record_id, unnest(education) AS x, unnest(generate_series(1, len(education))) AS i
      FROM profiles WHERE len(education) > 0)
WHERE x IS NOT NULL AND coalesce(x.degree_name <> '' AND x.school <> '' AND x.field_of_study <> '', false)"""

FILTER_EXPERIENCE_FIELDS = """
SELECT record_id,
  list_filter(list_transform(experiences, lambda x: x.title), lambda v: coalesce(v <> '', false)) AS titles,
  list_filter(list_transform(experiences, lambda x: x.description), lambda v: coalesce(v <> '', false)) AS descriptions,
  list_filter(list_transform(experiences, lambda x: x.company), lambda v: coalesce(v <> '', false)) AS companies
FROM profiles WHERE experiences IS NOT NULL"""

QUARANTINE_INVALID_PROFILES = f"""
SELECT record_id, source_file, file_pos FROM profiles
WHERE public_identifier IS NULL OR {_strip('public_identifier')} = ''"""

LANGUAGE_COUNTS_BY_COHORT = f"""
SELECT cohort, language, count(*) AS n_profiles FROM (
  SELECT DISTINCT record_id, split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort,
         {_strip('x')} AS language
  FROM (SELECT record_id, source_file, unnest(languages) AS x FROM profiles))
WHERE language IS NOT NULL AND language <> '' GROUP BY ALL"""

_DOC_COLS = _FLAT_COLS + ", cohort"

COLLECTION_APPEND = f"""{_FLAT}
SELECT {_DOC_COLS} FROM profile_docs UNION ALL SELECT {_DOC_COLS} FROM flat"""

REPLACE_LOADED_COHORTS = f"""{_FLAT}
SELECT {_DOC_COLS} FROM profile_docs
WHERE NOT coalesce(cohort IN ('Cohort_3', 'Cohort_12', 'Cohort_30'), false)
UNION ALL
SELECT {_DOC_COLS} FROM flat WHERE cohort IN ('Cohort_3', 'Cohort_12', 'Cohort_30')"""

UPSERT_PROFILE_DOCS = f"""{_FLAT}, newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort, public_identifier
                                 ORDER BY scraped_at DESC NULLS LAST, record_id DESC) AS rn
    FROM flat WHERE {_strip('public_identifier')} <> '') WHERE rn = 1
)
SELECT {_DOC_COLS} FROM profile_docs d
WHERE NOT EXISTS (SELECT 1 FROM newest n
                  WHERE n.cohort = d.cohort AND n.public_identifier = d.public_identifier)
UNION ALL SELECT {_DOC_COLS} FROM newest"""

_COLLECTION_COLS = ["doc_id"] + _DOC_COLS.split(", ") + ["loaded_at"]

COLLECTION_UPDATE = "SELECT " + ", ".join(
    "CASE WHEN cohort = 'Cohort_12' THEN 'Remote' ELSE state END AS state" if c == "state" else
    "CASE WHEN cohort = 'Cohort_12' THEN NULL ELSE city END AS city" if c == "city" else c
    for c in _COLLECTION_COLS) + " FROM profile_docs"

COHORT_LOAD_RECONCILIATION = f"""
WITH r AS (
  SELECT {_cohort_id('cohort_label')} AS cohort_id, count(*) AS roster_rows,
         count(DISTINCT CASE WHEN profile_url <> '' THEN profile_url END) AS roster_urls
  FROM roster GROUP BY 1
), p AS (
  SELECT TRY_CAST(regexp_extract(split_part(regexp_replace(source_file, '^.*/', ''), '.', 1),
                                 '^Cohort_([0-9]+)$', 1) AS INTEGER) AS cohort_id,
         count(*) AS landed_rows, count(DISTINCT public_identifier) AS landed_people
  FROM profiles GROUP BY 1
), d AS (
  SELECT TRY_CAST(regexp_extract(cohort, '^Cohort_([0-9]+)$', 1) AS INTEGER) AS cohort_id,
         count(*) AS docs
  FROM profile_docs GROUP BY 1
), ids AS (
  SELECT cohort_id FROM r UNION SELECT cohort_id FROM p UNION SELECT cohort_id FROM d
)
SELECT ids.cohort_id, coalesce(roster_rows, 0) AS roster_rows, coalesce(roster_urls, 0) AS roster_urls,
       coalesce(landed_rows, 0) AS landed_rows, coalesce(landed_people, 0) AS landed_people,
       coalesce(docs, 0) AS docs
FROM ids LEFT JOIN r USING (cohort_id) LEFT JOIN p USING (cohort_id) LEFT JOIN d USING (cohort_id)
WHERE ids.cohort_id IS NOT NULL"""

STREAM_ROUTE_RESPONSES = f"""
SELECT outcome, count(*) AS n_rows FROM (SELECT {_ROUTED_RESPONSES} AS outcome FROM responses)
GROUP BY outcome"""

STREAM_LOOKUP_AUDIT_HOURLY = f"""
SELECT window_start, outcome, count(*) AS n_rows FROM (
  SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMPTZ) AS window_start,
         {_ROUTED_RESPONSES} AS outcome FROM responses)
GROUP BY ALL"""

STREAM_DEDUPE_RESPONSES = "SELECT DISTINCT url, fetched_at, http_status, body FROM responses"

ALUMNI_EMPLOYER_COMPONENTS = f"""
WITH RECURSIVE persons AS (
  SELECT public_identifier, experiences FROM (
    SELECT *, row_number() OVER (PARTITION BY public_identifier
                                 ORDER BY scraped_at DESC NULLS LAST, record_id DESC) AS rn
    FROM profiles WHERE {_strip('public_identifier')} <> '') WHERE rn = 1
), edges AS (
  SELECT DISTINCT public_identifier, {_strip('x.company')} AS company
  FROM (SELECT public_identifier, unnest(experiences) AS x FROM persons)
  WHERE x IS NOT NULL AND {_strip('x.company')} <> ''
), linked AS (
  SELECT DISTINCT a.public_identifier AS x, b.public_identifier AS y
  FROM edges a JOIN edges b USING (company)
), reach(x, y) AS (
  SELECT public_identifier, public_identifier FROM persons
  UNION
  SELECT r.x, l.y FROM reach r JOIN linked l ON r.y = l.x
)
SELECT x AS public_identifier, min(y) AS component_id, count(*) AS component_size
FROM reach GROUP BY x"""

COLLECTION_TRUNCATE = """
SELECT count(*) AS docs_before, CAST(0 AS BIGINT) AS docs_after, true AS still_exists
FROM profile_docs"""

COLLECTION_DROP = "SELECT true AS existed_before, false AS exists_after"

_FLAT_FIELDS = _FLAT_COLS.split(", ")[1:]

PROFILE_DRIFT = f"""{_FLAT}, newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort, public_identifier
                                 ORDER BY scraped_at DESC NULLS LAST, record_id DESC) AS rn
    FROM flat WHERE {_strip('public_identifier')} <> '') WHERE rn = 1
), compared AS (
  SELECT d.doc_id, d.cohort, d.public_identifier,
         list_filter([{", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _FLAT_FIELDS)}],
                     lambda v: v IS NOT NULL) AS changed_fields
  FROM profile_docs d JOIN newest n ON d.cohort = n.cohort AND d.public_identifier = n.public_identifier
)
SELECT doc_id, cohort, public_identifier, changed_fields, len(changed_fields) AS n_changed
FROM compared WHERE len(changed_fields) > 0"""

INTEREST_SIMILARITY = f"""
WITH persons AS (
  SELECT public_identifier, cohort, text FROM (
    SELECT public_identifier,
           split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort,
           concat_ws(' ', headline, summary,
                     array_to_string(list_transform(experiences, lambda x: x.description), ' '),
                     array_to_string(list_transform(volunteer_work, lambda x: x.title), ' '),
                     array_to_string(list_transform(certifications, lambda x: x.name), ' ')) AS text,
           row_number() OVER (PARTITION BY public_identifier
                              ORDER BY scraped_at DESC NULLS LAST, record_id DESC) AS rn
    FROM profiles WHERE {_strip('public_identifier')} <> '') WHERE rn = 1
), terms AS (
  SELECT public_identifier, cohort = 'Cohort_30' AS is_student, lower(t) AS term
  FROM (SELECT public_identifier, cohort, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+')) AS t
        FROM persons)
), tf AS (
  SELECT public_identifier, is_student, term, count(*) AS tf FROM terms GROUP BY ALL
), df AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), w AS (
  SELECT public_identifier, is_student, term,
         tf * ln(((SELECT count(*) FROM persons) + 1.0) / (df + 1.0)) AS w
  FROM tf JOIN df USING (term)
), n AS (
  SELECT public_identifier, is_student, term, w / sqrt(sum(w * w) OVER (PARTITION BY public_identifier)) AS w
  FROM w
)
SELECT s.public_identifier AS student_id, a.public_identifier AS alumni_id, sum(s.w * a.w) AS score
FROM n s JOIN n a ON s.term = a.term AND s.is_student AND NOT a.is_student
GROUP BY ALL HAVING sum(s.w * a.w) > 0"""

BY_QUERY = {
    "flatten_profiles": FLATTEN_PROFILES,
    "flatten_education": FLATTEN_EDUCATION,
    "load_profiles": LOAD_PROFILES,
    "education_summary": EDUCATION_SUMMARY,
    "experience_summary": EXPERIENCE_SUMMARY,
    "sum_experience_days": SUM_EXPERIENCE_DAYS,
    "union_cohorts": UNION_COHORTS,
    "filter_dated_jobs": FILTER_DATED_JOBS,
    "job_span_days": JOB_SPAN_DAYS,
    "strip_education": STRIP_EDUCATION,
    "parse_cohort_id": PARSE_COHORT_ID,
    "collection_count": COLLECTION_COUNT,
    "collection_find": COLLECTION_FIND,
    "collection_delete": COLLECTION_DELETE,
    "dedupe_profile_docs": DEDUPE_PROFILE_DOCS,
    "degree_mix_by_cohort": DEGREE_MIX_BY_COHORT,
    "location_counts_by_cohort": LOCATION_COUNTS_BY_COHORT,
    "cohort_experience_summary": COHORT_EXPERIENCE_SUMMARY,
    "top_companies_by_cohort": TOP_COMPANIES_BY_COHORT,
    "profile_features": PROFILE_FEATURES,
    "background_similarity": BACKGROUND_SIMILARITY,
    "top5_alumni_matches": TOP5_ALUMNI_MATCHES,
    "recommend_alumni": TOP5_ALUMNI_MATCHES,
    "scan_roster_csv": SCAN_ROSTER_CSV,
    "cohort_paths": COHORT_PATHS,
    "group_urls_by_cohort": GROUP_URLS_BY_COHORT,
    "roster_quality_report": ROSTER_QUALITY_REPORT,
    "scan_landed_cohorts": SCAN_LANDED_COHORTS,
    "anti_join_landed": ANTI_JOIN_LANDED,
    "scan_raw_files": SCAN_RAW_FILES,
    "scan_json_elements": SCAN_JSON_ELEMENTS,
    "filter_json_objects": FILTER_JSON_OBJECTS,
    "repair_cohort_files": REPAIR_COHORT_FILES,
    "audit_repair": AUDIT_REPAIR,
    "cohort_from_path": COHORT_FROM_PATH,
    "join_languages": JOIN_LANGUAGES,
    "volunteer_titles": VOLUNTEER_TITLES,
    "certification_names": CERTIFICATION_NAMES,
    "count_degrees": COUNT_DEGREES,
    "recent_education": RECENT_EDUCATION,
    "previous_education": PREVIOUS_EDUCATION,
    "join_experience_text": JOIN_EXPERIENCE_TEXT,
    "experience_years": EXPERIENCE_YEARS,
    "stream_load_profiles": STREAM_LOAD_PROFILES,
    "preview_profiles": PREVIEW_PROFILES,
    "filter_complete_education": FILTER_COMPLETE_EDUCATION,
    "filter_experience_fields": FILTER_EXPERIENCE_FIELDS,
    "quarantine_invalid_profiles": QUARANTINE_INVALID_PROFILES,
    "language_counts_by_cohort": LANGUAGE_COUNTS_BY_COHORT,
    "collection_append": COLLECTION_APPEND,
    "replace_loaded_cohorts": REPLACE_LOADED_COHORTS,
    "upsert_profile_docs": UPSERT_PROFILE_DOCS,
    "collection_update": COLLECTION_UPDATE,
    "cohort_load_reconciliation": COHORT_LOAD_RECONCILIATION,
    "stream_route_responses": STREAM_ROUTE_RESPONSES,
    "stream_lookup_audit_hourly": STREAM_LOOKUP_AUDIT_HOURLY,
    "stream_dedupe_responses": STREAM_DEDUPE_RESPONSES,
    "alumni_employer_components": ALUMNI_EMPLOYER_COMPONENTS,
    "collection_truncate": COLLECTION_TRUNCATE,
    "collection_drop": COLLECTION_DROP,
    "profile_drift": PROFILE_DRIFT,
}

"""Cohort ids, cohort tags and cohort file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import WHITE_SPACE_CLASS

_LAST_TOKEN = rf"([^{WHITE_SPACE_CLASS}]+){WHITE_SPACE_CLASS}*\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def parse_cohort_id(label: Column | str) -> Column:
    """Integer in the last white-space separated token of a cohort label.

    ``' Cohort\\t012 '`` gives 12.  A token that is not ASCII digits with an
    optional sign, or does not fit an INT, gives NULL, as do empty and NULL
    labels.
    """
    lab = F.col(label) if isinstance(label, str) else label
    token = F.regexp_extract(lab, _LAST_TOKEN, 1)
    return F.when(token.rlike(_SIGNED_DIGITS),
                  token.try_cast("int")).cast("int")


def cohort_tag_from_path(path: Column | str) -> Column:
    """File name of a landed file up to its first dot: ``Cohort_7``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(p, "/", -1), ".", 1)


def cohort_id_from_tag(tag: Column | str) -> Column:
    """The integer after ``Cohort_`` in a cohort tag, else NULL."""
    t = F.col(tag) if isinstance(tag, str) else tag
    digits = F.regexp_extract(t, r"^Cohort_([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def folder_cohort_ids(path: Column | str) -> Column:
    """Cohorts named by the ``cohort_id=<n>`` directories of a path."""
    p = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract_all(p, F.lit(r"(?:^|/)cohort_id=([0-9]+)(?=/)"), F.lit(1))
    return F.array_distinct(F.array_compact(F.transform(digits, lambda d: d.try_cast("int"))))


def landed_cohort_ids(path: Column | str) -> Column:
    """All cohorts a landed path names, in either layout, each once.

    ``.../Cohort_<n>.<anything>`` (the file name) and every ``cohort_id=<n>``
    directory in the path.
    """
    p = F.col(path) if isinstance(path, str) else path
    by_name = F.regexp_extract(F.substring_index(p, "/", -1), r"^Cohort_([0-9]+)\.", 1).try_cast("int")
    return F.array_distinct(F.concat(F.array_compact(F.array(by_name)), folder_cohort_ids(p)))


def profiles_file_name(prefix: Column | str, cohort_id: Column | str) -> Column:
    """``<prefix>Cohort_<n>.json``; the prefix is used as given."""
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    cid = F.col(cohort_id) if isinstance(cohort_id, str) else cohort_id
    return F.concat(pre, F.lit("Cohort_"), cid.cast("string"), F.lit(".json"))


def rejects_file_name(cohort_id: Column | str) -> Column:
    """``invalid_profiles/Cohort_<n>.csv``."""
    cid = F.col(cohort_id) if isinstance(cohort_id, str) else cohort_id
    return F.concat(F.lit("invalid_profiles/Cohort_"), cid.cast("string"),
                    F.lit(".csv"))

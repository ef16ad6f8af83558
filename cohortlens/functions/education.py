"""Education summary expressions.

A profile's education is an array of ``(degree_name, school, field_of_study)``
entries in profile order.  An entry is *kept* when it is non-NULL and all
three values are non-NULL and non-empty (a blank value counts as present).
Kept values are then stripped.  "Recent" means the first kept entry in array
order, not the latest by date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_entry(e: Column) -> Column:
    """Entry with a degree, a school and a field of study (NULL -> false)."""
    return F.coalesce(
        e.isNotNull()
        & (e["degree_name"] != "")
        & (e["school"] != "")
        & (e["field_of_study"] != ""),
        F.lit(False),
    )


def kept_entries(education: Column | str = "education") -> Column:
    """Complete entries, unchanged, in array order (NULL array -> NULL)."""
    return F.filter(_col(education), is_complete_entry)


def stripped_entries(education: Column | str = "education") -> Column:
    """Complete entries with surrounding white space removed."""
    return F.transform(
        kept_entries(education),
        lambda e: F.struct(
            strip(e["degree_name"]).alias("degree_name"),
            strip(e["school"]).alias("school"),
            strip(e["field_of_study"]).alias("field_of_study"),
        ),
    )


def count_degrees(education: Column | str = "education") -> Column:
    """Number of kept entries as text; NULL education gives NULL."""
    edu = _col(education)
    return F.when(edu.isNotNull(), F.size(kept_entries(edu)).cast("string"))


def recent_education(education: Column | str = "education") -> Column:
    """Struct(recent_degree, recent_field_of_study, recent_school)."""
    first = F.get(stripped_entries(education), 0)
    return F.struct(
        first["degree_name"].alias("recent_degree"),
        first["field_of_study"].alias("recent_field_of_study"),
        first["school"].alias("recent_school"),
    )


def previous_education(education: Column | str = "education",
                       sep: str = ",") -> Column:
    """Struct(previous_degrees, previous_fields_of_study, previous_schools).

    Joins kept entries 2..n; one kept entry gives '' and none gives NULL.
    """
    kept = stripped_entries(education)
    n = F.size(kept)

    def later(field: str) -> Column:
        return F.when(n > 0, F.array_join(F.slice(kept[field], 2, n), sep))

    return F.struct(
        later("degree_name").alias("previous_degrees"),
        later("field_of_study").alias("previous_fields_of_study"),
        later("school").alias("previous_schools"),
    )


def education_summary(education: Column | str = "education",
                      sep: str = ",") -> Column:
    """Struct of the seven education columns of a flattened profile.

    NULL education gives seven NULLs; no kept entry gives '0' and six NULLs.
    """
    edu = _col(education)
    kept = stripped_entries(edu)
    n = F.size(kept)
    first = F.get(kept, 0)

    def later(field: str) -> Column:
        return F.when(n > 0, F.array_join(F.slice(kept[field], 2, n), sep))

    return F.struct(
        F.when(edu.isNotNull(), n.cast("string")).alias("numDegrees"),
        first["degree_name"].alias("recent_degree"),
        first["field_of_study"].alias("recent_field_of_study"),
        first["school"].alias("recent_school"),
        later("degree_name").alias("previous_degrees"),
        later("field_of_study").alias("previous_fields_of_study"),
        later("school").alias("previous_schools"),
    )

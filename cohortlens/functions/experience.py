"""Experience summary expressions.

Titles, companies and descriptions are each filtered on their own (NULL and
empty values dropped), so the three lists need not line up.  Tenure counts
only *dated* jobs: a non-empty company and complete start and end months with
years in 1..9999 and months in 1..12.  A job spans the days from the first of
its start month to the first of its end month; spans are summed per profile
(overlaps count twice, negative spans subtract) and floor-divided by a
360-day year once, after summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 360


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty_values(experiences: Column | str, field: str) -> Column:
    """Values of one field over non-NULL entries, NULL and '' dropped."""
    return F.filter(_col(experiences)[field],
                    lambda v: F.coalesce(v != "", F.lit(False)))


def _valid_part(part: Column) -> Column:
    year, month = part["year"], part["month"]
    return (part.isNotNull() & year.between(1, 9999) & month.between(1, 12))


def is_dated_job(e: Column) -> Column:
    """Entry that counts toward tenure (NULL tests count as false)."""
    return F.coalesce(
        e.isNotNull() & (e["company"] != "")
        & _valid_part(e["starts_at"]) & _valid_part(e["ends_at"]),
        F.lit(False),
    )


def month_start(part: Column) -> Column:
    return F.make_date(part["year"].cast("int"), part["month"].cast("int"),
                       F.lit(1))


def span_days(e: Column) -> Column:
    """Days from the start month's first day to the end month's first day."""
    return F.datediff(month_start(e["ends_at"]), month_start(e["starts_at"]))


def dated_jobs(experiences: Column | str = "experiences") -> Column:
    return F.filter(_col(experiences), is_dated_job)


def total_days(experiences: Column | str = "experiences") -> Column:
    """Sum of dated job spans; NULL experiences give NULL."""
    return F.aggregate(dated_jobs(experiences), F.lit(0).cast("long"),
                       lambda acc, e: acc + span_days(e).cast("long"))


def years_from_days(days: Column) -> Column:
    """floor(days / 360) as text, rounding toward minus infinity."""
    whole = (days - F.pmod(days, F.lit(DAYS_PER_YEAR))) / F.lit(DAYS_PER_YEAR)
    return whole.cast("long").cast("string")


def experience_years(experiences: Column | str = "experiences") -> Column:
    return years_from_days(total_days(experiences))


def experience_text(experiences: Column | str = "experiences") -> Column:
    """Struct(titles, companies, exp_descriptions); NULL array -> NULLs."""
    exps = _col(experiences)
    return F.struct(
        F.array_join(non_empty_values(exps, "title"), ",").alias("titles"),
        F.array_join(non_empty_values(exps, "company"), ",").alias("companies"),
        F.array_join(non_empty_values(exps, "description"), "\n")
        .alias("exp_descriptions"),
    )


def experience_summary(experiences: Column | str = "experiences") -> Column:
    """Struct of the four experience columns of a flattened profile."""
    exps = _col(experiences)
    text = experience_text(exps)
    return F.struct(
        text["titles"].alias("titles"),
        text["companies"].alias("companies"),
        experience_years(exps).alias("total_years_of_experience"),
        text["exp_descriptions"].alias("exp_descriptions"),
    )

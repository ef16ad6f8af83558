"""Joined list columns of a flattened profile.

``concat_ws`` skips NULL elements and turns a NULL array into '', which is the
required behaviour for languages, volunteer titles and certification names.
Empty strings are kept, so ``['Tutor', '', 'Coach']`` gives 'Tutor,,Coach'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_languages(languages: Column | str = "languages") -> Column:
    """Non-NULL languages joined with one space; NULL or [] gives ''."""
    return F.concat_ws(" ", _col(languages))


def volunteer_titles(volunteer_work: Column | str = "volunteer_work") -> Column:
    """Every volunteer title joined with ','; NULL entries and titles skipped."""
    return F.concat_ws(",", _col(volunteer_work)["title"])


def certification_names(certifications: Column | str = "certifications") -> Column:
    """Every certification name joined with ','; authority is ignored."""
    return F.concat_ws(",", _col(certifications)["name"])

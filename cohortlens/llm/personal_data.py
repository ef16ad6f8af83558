"""Find personal data and secrets in texts, as Spark expressions only.

E-mail addresses, IP addresses, card and phone numbers have fixed formats: a
pattern proposes them and a check (number range, check digit, digit count)
confirms them.  Other ways to write them are judged in free_formats.  Secrets
such as passwords and access keys have no fixed format.  For them, generous
generators propose overlapping candidates, boosted trees judge each by its
format and context, and a threshold calibrated on examples apart from the
training ones selects what to redact.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.boosting import Trees, fit_trees
from cohortlens.llm.corpus import read
from cohortlens.llm.free_formats import CANDIDATES, accepted, candidates, outside

# Possessive quantifiers and look-behinds keep the patterns linear in long
# runs; they match what the plain patterns in the comments match.  A look-ahead
# in front only repeats how a match begins, to pass over other characters sooner.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"  # [A-Za-z0-9._%+-]+@
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")  # [A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
IP = r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"  # [0-9]+(\.[0-9]+){3}
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"  # [0-9]([\x20-]?[0-9])+ with 13 digits or more
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A long run with a digit in it, and whatever is assigned to a secret's name.
RUN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
KEY = NAME + r"(?:[\\\"']{0,2}\x20{0,3}[=:]\x20{0,3}|\x20is\x20)"  # the name may be quoted, as in JSON
DIGEST = "^(?:[0-9a-f-]+|[0-9A-F-]+)$"  # also commit hashes and UUIDs
ASSIGNED = "(?=[aApPsStT])" + KEY + r"[\\\"']{0,2}[^\s\"']{6,}+[\"']?"

LEAST_PRECISION = 0.995


def matches(text: Column, pattern: str, sign: str = "") -> Column:
    """All matches of a pattern from left to right: array of (start, end, found), in code points.

    Every match contains the characters of sign; texts without them are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("found")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.contains(sign) & text.rlike(pattern), spans).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def fixed_formats(text: Column) -> dict[str, Column]:
    """Confirmed spans by kind; a match that fails its check is dropped, not tried again."""
    return {
        "email": matches(text, EMAIL, "@"),
        "ip": F.filter(matches(text, IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(matches(text, CARD), lambda s: F.length(digits(s["found"])).between(13, 19)
                         & F.call_function("luhn_check", digits(s["found"]))),
        "phone": F.filter(matches(text, PHONE, "+"), lambda s: F.length(digits(s["found"])).between(9, 15)),
    }


def secret_features(found: Column) -> list[Column]:
    """Format and context of a candidate; `secret_numbers` computes the same for examples."""
    value = F.regexp_replace(found, "^" + KEY + r"|[\\\"']", "")
    size = F.greatest(F.length(value), F.lit(1))
    return [F.length(value).cast("double"),
            F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
            F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
            F.length(F.regexp_replace(value, "[^_/+-]", "")) / size,
            F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / size,
            found.rlike("^" + KEY).cast("double"),
            value.rlike(DIGEST).cast("double")]


def secret_numbers(value: str, assigned: bool) -> list[float]:
    size = max(len(value), 1)
    switches = sum(a.isdigit() != b.isdigit() and (a + b).isalnum() for a, b in zip(value, value[1:]))
    return [len(value), sum(map(str.isdigit, value)) / size, sum(map(str.isupper, value)) / size,
            sum(c in "_/+-" for c in value) / size, switches / size, float(assigned),
            float(bool(re.search(DIGEST, value)))]


def secret_examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generated candidates: random keys and passwords, against names, dates, numbers and digests found in prose.

    A hexadecimal value is a secret only where it is assigned to a secret's name.
    """
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choice("bcdfghlmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))

    def key() -> str:
        letters = draw.choice(["0123456789abcdef", string.ascii_uppercase + "234567",
                               string.ascii_letters + string.digits, string.ascii_letters + string.digits + "/+"])
        return "".join(draw.choices(letters, k=draw.randint(14, 64)))

    def plain() -> str:
        number = str(draw.randint(0, 10 ** draw.randint(1, 6)))
        return draw.choice([
            lambda: "".join(draw.choices(string.digits, k=draw.randint(8, 24))),
            lambda: f"{draw.randint(1900, 2100)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}T{draw.randint(0, 23):02}",
            lambda: draw.choice("-_/").join([*(word() for _ in range(draw.randint(2, 5))), number]),
            lambda: "".join(word().title() for _ in range(draw.randint(2, 4))) + number,
            lambda: word() + word() + word() + number,
            lambda: "".join(draw.choices(draw.choice(["0123456789abcdef", "0123456789ABCDEF"]),
                                         k=draw.choice([12, 16, 32, 40, 56, 64, 96, 128]))),
            lambda: str(uuid.UUID(int=draw.getrandbits(128))),
            lambda: draw.choice("-_/").join([word().upper(), number, word()]),
        ])()
    rows, secret = [], []
    for i in range(count):
        secret.append(i % 2)
        if i % 2:
            short = draw.random() < 0.2  # a short password only counts where it is assigned
            value = word() + str(draw.randint(2, 9999)) + draw.choice(["", "", "x", "!", "Z"]) if short else key()
            rows.append(secret_numbers(value, short or draw.random() < 0.5 or bool(re.search(DIGEST, value))))
        else:
            prose = draw.random() < 0.15  # "token: some words"
            rows.append(secret_numbers(word() + word() if prose else plain(), prose))
    return np.array(rows, float), np.array(secret, float)


@cache
def secret_model() -> tuple[Trees, float]:
    """Trees and the log odds above which at least LEAST_PRECISION of fresh examples are secrets."""
    trees = fit_trees(*secret_examples(6000, 1), count=25)
    x, y = secret_examples(6000, 2)
    odds = trees.log_odds(x)
    order = np.argsort(-odds)
    precise = np.cumsum(y[order]) / np.arange(1, len(y) + 1) >= LEAST_PRECISION
    return trees, float(odds[order][np.flatnonzero(precise)[-1]])


def merged(spans: Column) -> Column:
    """Spans in order, those that overlap joined into one."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        rest = F.substring(span["found"], last["end"] - span["start"] + 1, F.length(span["found"]))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                          F.concat(last["found"], rest).alias("found"))
        return F.when(span["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.aggregate(F.array_sort(spans), none, add)


def secrets(text: Column) -> Column:
    """Spans of likely secrets; an assignment and a run that overlap are one secret."""
    trees, threshold = secret_model()

    def likely(spans: Column) -> Column:
        described = F.transform(spans, lambda s: F.struct(
            s.alias("span"), F.array(*secret_features(s["found"])).alias("x")))
        chosen = F.filter(described, lambda s: trees.column(
            [s["x"][i] for i in range(7)]) >= threshold)
        return F.transform(chosen, lambda s: s["span"])
    return merged(likely(F.concat(matches(text, ASSIGNED), matches(text, RUN))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and one array of (start, end, found) per kind: email, ip, card, phone, secret.

    free_form has (kind, start, end, found) of e-mail and IP addresses, card
    and phone numbers in other formats, as far as no span above covers them.
    Positions are code points, end exclusive.  Null texts count as empty; one
    row per row of docs; other columns are not read.
    """
    text = F.col("_text")
    kinds = fixed_formats(text) | {"secret": secrets(text)}
    proposed = {f"_{kind}": matches(text, pattern) for kind, pattern in CANDIDATES.items()}
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id", "_text", *(spans.alias(kind) for kind, spans in (kinds | proposed).items()))
    free = F.concat(*(candidates(kind, F.col(f"_{kind}"), text) for kind in CANDIDATES))
    return found.select("doc_id", *kinds, outside(free, F.concat(*kinds)).alias("_free")).select(
        "doc_id", *kinds, accepted(F.col("_free")).alias("free_form"))


def listed(kinds: list[str], free_form: bool = False) -> Column:
    """kind:start:end of all spans, comma-joined; those in free formats last."""
    def named(spans: str, kind: str | None = None) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(
            ":", F.lit(kind) if kind else s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(F.concat(*(named(k, k) for k in kinds), *([named("free_form")] if free_form else [])), ",")


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and locate personal data and secrets in every document."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(read(spark, table_dir, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed([*base, "secret"], True).alias("spans"))

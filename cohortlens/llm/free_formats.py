"""Personal data in free formats: generous patterns propose, boosted trees judge.

People write phone numbers without a country code, hide e-mail addresses from
harvesters ("name [at] host [dot] org") and log IPv6 addresses.  No pattern
tells these from dates, amounts or article numbers, so each candidate is judged
by its format and the words around it.  All features are counts of regular
expressions, which Spark and Python evaluate alike: the trees learn from
generated examples in Python and score in Spark.
"""

from __future__ import annotations

import ipaddress
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.boosting import Trees, fit_trees

AT = r"(?:\x20?[\[({<]\x20?(?i:at|@)\x20?[\])}>]\x20?|\x20?@\x20?|\x20(?i:at)\x20)"
DOT = r"(?:\.|\x20?[\[({<]\x20?(?i:dot|\.)\x20?[\])}>]\x20?|\x20(?i:dot)\x20)"
GAP = r"[\x20\xA0./-]"
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GROUP = "[0-9A-Fa-f]{0,4}:"
HIDDEN_DOT = r"\x20?[\[({]\x20?(?i:dot|\.)\x20?[\])}]\x20?"
# The look-aheads in front only repeat how a match begins.  Most characters fail them, so the
# slower look-behinds are seldom tried.
CANDIDATES = {
    "email": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++{AT}[\p{{L}}\p{{N}}-]++(?:{DOT}[\p{{L}}\p{{N}}-]++)++",
    "ip": (rf"(?={GROUP}{GROUP})"
           r"(?:(?<![\p{L}\p{N}:.])|(?<=[g-zG-Z]\p{L}{0,8}:))(?=:*[0-9A-Fa-f])"
           rf"(?:{GROUP}){{2,8}}"
           rf"(?:{BYTE}(?:\.{BYTE}){{3}}|[0-9A-Fa-f]{{1,4}}|(?<=::))(?![\p{{L}}\p{{N}}]|:[0-9A-Fa-f:])"
           rf"|(?=[0-9])(?<![0-9.]){BYTE}(?:{HIDDEN_DOT}{BYTE}){{3}}(?![0-9])"),
    "card": rf"(?=[0-9])(?<![0-9])[0-9]{{4}}(?:{GAP}{{1,3}}[0-9]{{3,6}}){{2,4}}+(?![0-9])",
    "phone": (r"(?=[+(0-9])(?<![\p{L}\p{N}_]|[0-9][.,:/-])(?:"
              rf"(?:(?:\+|00)?[0-9]{{1,3}}{GAP}?)?\([0-9]{{1,5}}\){GAP}{{0,2}}[0-9]{{2,9}}(?:{GAP}[0-9]{{2,5}}){{0,4}}+"
              rf"|(?:1{GAP})?[0-9]{{3}}{GAP}[0-9]{{3}}{GAP}[0-9]{{4}}"
              rf"|[0-9]{{2,5}}(?:{GAP}[0-9]{{2,4}}){{2,5}}+|0[0-9]{{1,5}}{GAP}[0-9]{{4,9}}|[0-9]{{3}}-[0-9]{{4}}|[0-9]{{7,15}}+"
              r")(?![\p{L}\p{N}_]|[.,:/-][0-9])"),
}

BEFORE, AFTER = 30, 12
PHONE_WORDS = r"(?i)phone|telefon|t[eé]l[eé]|\btel|\bcall|\bfax|mobil|m[oó]vil|\bcell|handy|whatsapp|\bsms\b|\bdial|\bring |anruf|appel|llam|\b(?:my|your|our|his|her) number"
IP_WORDS = r"(?i)\bip|address|adress|direcci|host|server|serv(?:eur|idor)|\bping|\bssh|\bnode|gateway|client|\bfrom "
MAIL_WORDS = r"(?i)mail|contact|kontakt|write to|schreib|[eé]cri|escrib|correo"
NUMBER_WORDS = (r"(?i)(?:isbn|issn|order|invoice|number|\bno|\bnr|\bid|version|ref|case|page|item|part|serial|ticket|"
                r"account|article|sku|date|year|since|total|sum|about|population|commande|facture|rechnung|pedido)(?:\x20(?:is|at))?[\x20.:#=]*$")
UNITS = r"(?i)^\x20?(?:%|€|\$|£|euro|dollar|people|km|kg|years|items|bytes|words|units|times)"
FEATURES = [
    *(("found", p) for p in (
        "[0-9]", "[0-9]+", r"\(", "[0-9]{4}$", "^(?:1[5-9]|20)[0-9][0-9](?:[^0-9]|$)", "(?:1[5-9]|20)[0-9][0-9]$",
        "^(?:1[^0-9])?[2-9][0-9]{2}[^0-9][2-9][0-9]{2}[^0-9][0-9]{4}$", "[0-9]{7}", r"^[+]?0", "[./]", "::", "[0-9A-Fa-f]{3,4}(?=:|$)", r"[\[({<]\x20?(?:[Aa][Tt]|@)", "\\x20[Aa][Tt]\\x20",
        "[Dd][Oo][Tt]|[\\[({]\\x20?[.]", "@", r"\x20@\x20", "[.][a-z]{2,}$")),
    *(("before", p) for p in (PHONE_WORDS, IP_WORDS, MAIL_WORDS, NUMBER_WORDS, r"[$€£#]\x20?$")),
    ("after", UNITS)]
# Eight groups, or fewer with one "::"; the last two may be written as an IPv4 address.
VALID_IP = (r"^(?:[^:]+:){7}[^:.]+$|^(?:[^:]+:){6}[0-9.]+$|^(?!.*::.*::)(?!.*:::)(?!(?:[^:]*:){8})(?!:[^:]).*::.*$"
            r"|[\[({]")
KINDS = list(CANDIDATES)
LEAST_PRECISION = 0.995
CANDIDATE = "array<struct<start:int,minus_end:int,kind:string,found:string,before:string,after:string>>"


def numbers(kind: str, parts: dict[str, str]) -> list[float]:
    return [KINDS.index(kind), *(len(re.findall(p, parts[part])) for part, p in FEATURES)]


def features(candidate: Column) -> list[Column]:
    return [(F.array_position(F.array(*map(F.lit, KINDS)), candidate["kind"]) - 1).cast("double"),
            *(F.regexp_count(candidate[part], F.lit(p)).cast("double") for part, p in FEATURES)]


def examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generated candidates of each kind with words around them; half are personal data."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choice("bcdfghlmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))

    def d(shape: str) -> str:
        return "".join(draw.choice("0123456789") if c == "d" else draw.choice("23456789") if c == "n" else c for c in shape)

    def introduced(words: str) -> str:
        return f"{word()} {word()} {draw.choice(words.split('|'))}{draw.choice([' ', ': ', ' at ', ' is '])}"[-BEFORE:]

    def plain() -> str:
        return f"{word()} {word()} {word()} {word()} "[-BEFORE:]
    calls, counts = "phone|tel|call|fax|mobile|telefon|téléphone|móvil|cell|my number|her number", "order|invoice|isbn|id|ref|serial|item|total|about"

    def host() -> str:
        return f"{word()}{draw.choice(['', '-' + word()])}"

    def card() -> str:
        body = d("n" + "d" * 14)
        last = next(c for c in "0123456789" if sum(
            x // 10 + x % 10 for x in (int(v) * (1 + i % 2) for i, v in enumerate(reversed(body + c)))) % 10 == 0)
        return body + last

    def personal(kind: str) -> tuple[str, str]:
        either = draw.choice([introduced(calls), plain()])
        if kind == "phone":
            gap = draw.choice("-. ")
            return draw.choice([
                (either, d("(nnd) nnd-dddd")), (either, d("(nnd)nnd-dddd")), (either, d("(0dd) dddddd")),
                (either, d(f"nnd{gap}nnd{gap}dddd")), (either, d("1-nnd-nnd-dddd")), (either, d("0n dd dd dd dd")),
                (introduced(calls), d("0ndd dddddd")), (introduced(calls), d("0nddd dddddd")), (introduced(calls), d("0nd/ddddddd")), (introduced(calls), d("nnd-dddd")),
                (introduced(calls), d("nndnnddddd")), (introduced(calls), d("0ndddddddd")), (introduced(calls), d("ndd dd dd dd"))])
        if kind == "ip":
            full = ipaddress.IPv6Address(draw.getrandbits(128) if draw.random() < 0.4 else
                                         (draw.choice([0x20010DB8, 0xFE800000, 0x2A000000]) + draw.getrandbits(12) << 96)
                                         + draw.getrandbits(draw.choice([8, 16, 32, 64])))
            hidden = draw.choice(["[.]", "(.)", "[dot]", " [dot] "]).join(str(draw.randint(1, 255)) for _ in range(4))
            return draw.choice([plain(), introduced("ip|address|host|server")]), draw.choice(
                [str(full), str(full), full.exploded, hidden])
        if kind == "card":
            n = card()
            return plain(), draw.choice([".", "  ", "/", " - "]).join(n[i:i + 4] for i in range(0, 16, 4))
        at = draw.choice([" [at] ", "[at]", " (at) ", "(at)", " at ", "@", " @ ", " {at} ", "[@]"])
        dot = " dot " if at == " at " else draw.choice([".", " [dot] ", "[dot]", "(dot)", " dot "])
        return draw.choice([plain(), introduced("mail|contact|write to")]), word() + draw.choice(
            ["", "." + word(), d("dd")]) + at + host() + dot + draw.choice(["org", "com", "net", "de", "fr", "es", "edu"])

    def other(kind: str) -> tuple[str, str]:
        if kind == "phone":
            year, month, day = draw.randint(1500, 2099), draw.randint(1, 12), draw.randint(1, 28)
            return draw.choice([
                (plain(), f"{year}-{month:02}-{day:02}"), (plain(), f"{day:02}.{month:02}.{year}"),
                (plain(), f"{month:02}/{day:02}/{year}"), (plain(), f"{year}{month:02}{day:02}"),
                (plain(), d("nd ddd ddd")), (plain(), d("ndd ddd ddd")), (plain(), d("nd.ddd.ddd")), (plain(), d("ndd-dddd")),
                (plain(), d("n" + "d" * draw.randint(6, 14))), (introduced(counts), d("n" + "d" * draw.randint(6, 14))),
                (introduced(counts), d("978-n-dd-dddddd-d")), (introduced(counts), d("ndd-ddd-dddd")),
                (plain(), " ".join(d("dd") for _ in range(draw.randint(3, 6)))), (plain(), d("dddd dddd dddd")),
                (plain(), d(f"({year}) ndd")), (plain(), d("(d) dddd")), (plain(), d("(dd) dd dd"))])
        if kind == "ip":
            return plain(), draw.choice(["a::b", "abc::add", "face::", "::add", "c::", "bad::cafe", "::a", "dead::beef"])
        if kind == "card":
            return introduced(counts), draw.choice([d("dddd-ddd-ddd-ddd"), d("dddd.ddddd.ddddd"), d("dddd-dddd-ddddd")])
        return plain(), draw.choice([
            f"{word()} at {host()}.{draw.choice(['com', 'org', word(), word().title()])}", f"{word()} @ {d('d.dd')}",
            f"{word()} at {d('dd.dd')}", f"{word()} @ {word()}.{word().title()}"])
    rows, wanted = [], []
    for i in range(count):
        kind, yes = KINDS[i // 2 % len(KINDS)], i % 2
        before, found = (personal if yes else other)(kind)
        after = draw.choice([" ", ". ", ", "]) + word()
        if not yes and kind == "phone" and draw.random() < 0.2:
            after = draw.choice([" people", " euro", " km", "%"])
        rows.append(numbers(kind, {"found": found, "before": before, "after": after[:AFTER]}))
        wanted.append(yes)
    return np.array(rows, float), np.array(wanted, float)


@cache
def model() -> tuple[Trees, dict[str, float]]:
    """Trees and, by kind, the log odds above which at least LEAST_PRECISION of fresh examples are personal data."""
    trees = fit_trees(*examples(16_000, 1), count=40)
    x, y = examples(16_000, 2)
    odds, limits = trees.log_odds(x), {}
    for k, kind in enumerate(KINDS):
        own, right = odds[x[:, 0] == k], y[x[:, 0] == k]
        order = np.argsort(-own, kind="stable")
        # equal odds are accepted or rejected together
        last = np.append(np.diff(own[order]) != 0, True)
        precise = last & (np.cumsum(right[order]) / np.arange(1, len(own) + 1) >= LEAST_PRECISION)
        # just below the last accepted odds, as Spark may add up the leaves in another order
        limits[kind] = max(own[order][np.flatnonzero(precise)[-1]] - 1e-9, 0.0) if precise.any() else np.inf
    return trees, limits


def candidates(kind: str, spans: Column, text: Column) -> Column:
    """Spans of a kind's candidate pattern with the words around them."""
    between = F.split(text, CANDIDATES[kind], -1)
    around = F.zip_with(F.slice(between, 1, F.size(between) - 1), F.slice(between, 2, F.size(between)), lambda a, b: F.struct(
        F.substring(a, -BEFORE, BEFORE).alias("before"), F.substring(b, 1, AFTER).alias("after")))
    described = F.zip_with(spans, around, lambda s, a: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), F.lit(kind).alias("kind"), s["found"].alias("found"),
        a["before"].alias("before"), a["after"].alias("after")))

    def digits(c: Column) -> Column:
        return F.regexp_replace(c["found"], "[^0-9]", "")
    valid = {
        "email": lambda c: F.lit(True),
        "ip": lambda c: c["found"].rlike(VALID_IP),
        "card": lambda c: F.length(digits(c)).between(13, 19)
        & F.call_function("luhn_check", digits(c)),
        "phone": lambda c: F.length(digits(c)).between(7, 15),
    }[kind]
    none = F.array().cast(CANDIDATE)
    return F.when(F.size(spans) > 0, F.filter(described, valid)).otherwise(none)


def outside(proposed: Column, known: Column) -> Column:
    """Candidates that do not lie within a known span, in order."""
    marked = F.transform(known, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), F.lit("").alias("kind"), F.lit("").alias("found"),
        F.lit("").alias("before"), F.lit("").alias("after")))

    def add(state: Column, c: Column) -> Column:
        is_known = c["kind"] == ""
        new = ~is_known & (-c["minus_end"] > state["reach"])
        return F.struct(F.when(is_known, F.greatest(state["reach"], -c["minus_end"])).otherwise(state["reach"]).alias("reach"),
                        F.when(new, F.concat(state["left"], F.array(c))).otherwise(state["left"]).alias("left"))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(CANDIDATE).alias("left"))
    return F.aggregate(F.array_sort(F.concat(marked, proposed)), start, add)["left"]


def accepted(proposed: Column) -> Column:
    """(kind, start, end, found) of the candidates that the trees take for personal data."""
    trees, limits = model()
    described = F.transform(proposed, lambda c: F.struct(c.alias("c"), F.array(*features(c)).alias("x")))
    chosen = F.filter(described, lambda d: trees.column([d["x"][i] for i in range(len(FEATURES) + 1)])
                      >= F.element_at(F.array(*(F.lit(float(limits[k])) for k in KINDS)), d["x"][0].cast("int") + 1))
    return F.transform(chosen, lambda d: F.struct(
        d["c"]["kind"].alias("kind"), d["c"]["start"].alias("start"), (-d["c"]["minus_end"]).alias("end"),
        d["c"]["found"].alias("found")))

"""Careers: time worked without double counting, ways into a role and how long they take.

Each report starts from persons, the latest profile of everybody.  What a
single profile says is worked out within its row; only counts are shuffled.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.experience import dated_jobs
from cohortlens.functions.text import strip
from cohortlens.operators.matching import latest_persons, materialised

MONTH_RUN = "array<struct<first:int,last:int>>"


def month_number(part: Column) -> Column:
    """Months since year 0 of a struct with year and month; NULL unless both are valid."""
    valid = part["year"].between(1, 9999) & part["month"].between(1, 12)
    return F.when(valid, part["year"] * 12 + part["month"] - 1).cast("int")


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def work_runs(experiences: str = "experiences") -> Column:
    """Runs of months covered by at least one dated job, in order; last is the month after the run."""
    def run(first: Column, last: Column) -> Column:
        return F.array(F.struct(first.alias("first"), last.alias("last"))).cast(MONTH_RUN)

    def add(runs: Column, job: Column) -> Column:
        latest = F.try_element_at(runs, F.lit(-1))
        longer = F.concat(F.slice(runs, 1, F.size(runs) - 1), run(latest["first"], F.greatest(latest["last"], job["last"])))
        return F.when(latest["last"] >= job["first"], longer).otherwise(F.concat(runs, run(job["first"], job["last"])))

    jobs = F.transform(dated_jobs(experiences), lambda e: F.struct(
        month_number(e["starts_at"]).alias("first"), month_number(e["ends_at"]).alias("last")))
    forward = F.array_sort(F.array_distinct(F.filter(jobs, lambda j: j["last"] > j["first"])))
    return F.aggregate(forward, F.array().cast(MONTH_RUN), add)


def career_timeline(profiles: DataFrame) -> DataFrame:
    """public_identifier, span_no, kind ('work' or 'gap'), start_month, end_month, n_months.

    Overlapping and touching jobs are one stretch of work; a gap lies between
    two of them.  end_month is the month after the stretch.
    """
    persons = latest_persons(profiles, [work_runs().alias("runs")])
    one = persons.select("public_identifier", "runs", F.posexplode("runs").alias("at", "run"))
    before = F.get("runs", F.col("at") - 1)["last"]
    work = F.struct((F.col("at") * 2 + 1).alias("span_no"), F.lit("work").alias("kind"),
                    F.col("run.first").alias("first"), F.col("run.last").alias("last"))
    gap = F.struct((F.col("at") * 2).alias("span_no"), F.lit("gap").alias("kind"),
                   before.alias("first"), F.col("run.first").alias("last"))
    spans = one.select("public_identifier", F.explode(
        F.when(F.col("at") == 0, F.array(work)).otherwise(F.array(gap, work))).alias("s")).select("public_identifier", "s.*")
    return spans.select("public_identifier", "span_no", "kind", _first_day(F.col("first")).alias("start_month"),
                        _first_day(F.col("last")).alias("end_month"), (F.col("last") - F.col("first")).alias("n_months"))


def _title(entry: Column) -> Column:
    """A job's title in lower case without outer white space; NULL if blank."""
    return F.nullif(strip(F.lower(entry["title"])), F.lit(""))


def career_paths(profiles: DataFrame, least_share: float = 0.01, least_people: int = 2) -> DataFrame:
    """path (two or more titles in order), n_people, share: job sequences that many people went through.

    Other titles may lie between those of a path.  The frequent titles are
    kept on the driver; careers stay distributed.
    """
    titles = F.reverse(F.array_compact(F.transform("experiences", _title)))
    careers = materialised(latest_persons(profiles, [titles.alias("titles")]).where(F.size("titles") > 0).select(
        F.transform("titles", lambda t: F.array(t)).alias("sequence")))
    people = careers.count()
    schema = "path array<string>, n_people long, share double"
    if people < least_people:
        return careers.sparkSession.createDataFrame([], schema)
    # the miner rounds the share up to a number of people; start just below and compare whole numbers
    share = max(least_share * (1 - 1e-9), (least_people - 0.5) / people)
    found = PrefixSpan(minSupport=min(share, 1.0), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(careers)
    return found.where(F.size("sequence") > 1).where(
        (F.col("freq") >= least_people) & (F.col("freq") >= F.lit(people * least_share - 1e-9))).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("n_people"),
        (F.col("freq") / F.lit(people)).alias("share"))


def time_to_role(profiles: DataFrame) -> DataFrame:
    """role, months, n_waiting, n_reached, share_waiting: how long people took to reach each role.

    Those who haven't got there count as waiting for as long as their career
    lasts so far (the Kaplan-Meier estimate).  Careers without a start are left
    out, and so are, for one role, people who held it at an unknown time.
    """
    entries = F.filter("experiences", lambda e: e.isNotNull())
    starts = F.transform(entries, lambda e: month_number(e["starts_at"]))
    ends = F.transform(entries, lambda e: month_number(e["ends_at"]))
    roles = F.transform(entries, lambda e: F.struct(_title(e).alias("role"), month_number(e["starts_at"]).alias("at")))
    persons = materialised(latest_persons(profiles, [
        F.array_min(starts).alias("start"), F.array_max(F.concat(starts, ends)).alias("end"),
        roles.alias("roles")]).where("start is not null").withColumn("lasts", F.col("end") - F.col("start")))

    reached = persons.select("public_identifier", "start", "lasts", F.explode("roles").alias("r")).where(
        "r.role is not null").groupBy("public_identifier", F.col("r.role").alias("role")).agg(
        (F.min("r.at") - F.first("start")).alias("months"), F.first("lasts").alias("lasts"))
    # per role and month: who reaches it, whose career ends, and who is left out and whose career ends
    known = F.col("months").isNotNull()
    events = reached.where(known).groupBy("role", "months").agg(
        F.count("*").alias("n_reached"), F.lit(0).cast("long").alias("gone")).union(
        reached.groupBy("role", F.col("lasts").alias("months")).agg(F.lit(0).cast("long"), F.count("*")))
    monthly = events.groupBy("role", "months").agg(F.sum("n_reached").alias("n_reached"), F.sum("gone").alias("gone"))
    unknown = reached.where(~known).groupBy("role").agg(F.count("*").alias("unknown"))

    # all careers by length, at most one row per month of the longest
    lengths = persons.groupBy("lasts").agg(F.count("*").alias("n"))
    longest_first = Window.orderBy(F.col("lasts").desc())
    alive = lengths.select("lasts", F.sum("n").over(longest_first).alias("alive"))
    earlier = Window.partitionBy("role").orderBy("months").rowsBetween(Window.unboundedPreceding, -1)
    running = monthly.join(unknown, "role", "left").select(
        "role", "months", "n_reached", F.coalesce("unknown", F.lit(0)).alias("unknown"),
        F.coalesce(F.sum("n_reached").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("gone").over(earlier), F.lit(0)).alias("gone"))
    # of those who have or had the role at any time, all but the ones reaching it from now on don't wait
    still = _careers_lasting(running.where("n_reached > 0"), alive)
    waiting = still.withColumn("n_waiting", F.col("alive") - (F.col("before") + F.col("unknown") - F.col("gone")))
    so_far = Window.partitionBy("role").orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return waiting.select("role", "months", "n_waiting", "n_reached",
                          F.product(1 - F.col("n_reached") / F.col("n_waiting")).over(so_far).alias("share_waiting"))


def _careers_lasting(rows: DataFrame, alive: DataFrame) -> DataFrame:
    """Add `alive`, the careers that last at least `months`; someone's career lasts exactly until any later row."""
    wanted = rows.select(F.col("months").alias("lasts")).distinct().withColumn("alive", F.lit(None).cast("long"))
    later = Window.orderBy(F.col("lasts").desc(), F.col("alive").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = wanted.union(alive).withColumn("filled", F.last("alive", ignorenulls=True).over(later))
    by_month = filled.groupBy(F.col("lasts").alias("_months")).agg(F.max("filled").alias("alive"))
    return rows.join(by_month, F.col("months") == F.col("_months")).drop("_months")

"""Communities of people who worked at the same employers.

Plain links through employers join nearly everybody, because somebody always
worked at a huge one.  Here an employer with n people ties any two of them by
1/n only, and a division into communities is good if people share more with
their own community than chance would give (modularity).

People start with their rarest employer.  These groups join each other, and
then people move one by one, round by round, to the community that suits them
best.  Each looks at the communities in which one of their employers is most
common, so the work per round grows with the number of jobs, not with the pairs
of colleagues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.matching import materialised
from cohortlens.operators.skew import salted_join
from cohortlens.session import work_path

# Ties are whole multiples of this share, so that sums don't depend on the order of rows.
UNIT = 1 << 30
COMMUNITIES_PER_EMPLOYER = 8
# Moves that gain less than this many ties aren't made.
LEAST_GAIN = 0.0004
SETTLED = 0.008
MOST_ROUNDS = 60
MERGE_ROUNDS = 8


def _alone(node: Column) -> Column:
    return F.concat(F.lit("alone:"), node)


def _nodes(rows: DataFrame) -> DataFrame:
    """Add `jobs`, all jobs of a node, to rows of node, company, tie and held (the node's jobs at that company)."""
    jobs = rows.groupBy("node").agg(F.sum("held").alias("jobs"))
    return materialised(rows.join(jobs, "node"))


def _best_moves(placed: DataFrame, total: int) -> DataFrame:
    """node, label, best and gain for every node, from its jobs with its current label."""
    shared = materialised(placed.groupBy("company", "label").agg(F.sum("held").alias("members")))
    sizes = shared.groupBy("label").agg(F.sum("members").alias("size"))
    common = Window.partitionBy("company").orderBy(F.col("members").desc(), "label")
    likely = shared.withColumn("rank", F.row_number().over(common)).where(
        F.col("rank") <= COMMUNITIES_PER_EMPLOYER).select("company", F.col("label").alias("other"))
    own = placed.select("node", F.col("label").alias("other"))
    options = placed.join(likely, "company").select("node", "other").union(own).distinct()

    # ties to each community, without the node's own jobs
    everyone = placed.join(options, "node").join(shared.withColumnRenamed("label", "other"), ["company", "other"], "left")
    stays = (F.col("other") == F.col("label")).cast("int")
    others = F.coalesce("members", F.lit(0)) - stays * F.col("held")
    scored = everyone.groupBy("node", "label", "jobs", "other").agg(
        F.sum(F.col("tie") * F.col("held") * others).alias("ties")).join(
        sizes.withColumnRenamed("label", "other"), "other")
    by_chance = F.col("jobs") * (F.col("size") - stays * F.col("jobs")) / F.lit(total)
    score = F.round(F.col("ties") / F.lit(UNIT) - by_chance, 9)
    found = scored.select("node", "label", "other", score.alias("score"))
    best = found.groupBy("node", "label").agg(
        F.max(F.struct("score", "other")).alias("best"),
        F.max(F.when(F.col("other") == F.col("label"), F.col("score"))).alias("now"))
    # being alone scores 0 and is always possible
    alone = F.col("best.score") < 0
    return best.select("node", "label",
                       F.when(alone, _alone(F.col("node"))).otherwise(F.col("best.other")).alias("best"),
                       (F.greatest(F.col("best.score"), F.lit(0.0)) - F.col("now")).alias("gain"))


def _written(df: DataFrame) -> DataFrame:
    """df as a table in the shared folder.

    A checkpoint would do, but keeps what Spark inferred about its columns,
    and over many rounds that grows until planning takes longer than the work.
    """
    path = work_path(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _settled(nodes: DataFrame, labels: DataFrame, total: int, most_rounds: int) -> DataFrame:
    """Labels (node, label) after nodes have moved until few could still gain.

    Each round puts the communities into a new random order and lets nodes move
    down in it only, so that two groups never swap places.
    """
    count = labels.count()
    for number in range(most_rounds if count else 0):
        moves = _written(_best_moves(nodes.join(labels, "node"), total))
        wanted = F.col("gain") > LEAST_GAIN
        if moves.where(wanted).count() <= SETTLED * count:
            break
        turn = F.xxhash64("best", F.lit(number)) < F.xxhash64("label", F.lit(number))
        labels = moves.select("node", F.when(wanted & turn, F.col("best")).otherwise(F.col("label")).alias("label"))
    return labels


def employer_communities(people: DataFrame, edges: DataFrame) -> DataFrame:
    """public_identifier, community_id (its least public_identifier) and community_size.

    people has one row per person, edges one per person and company.  People
    without companies are alone.  At most 0.8% of people could still gain by
    moving, unless that takes more than MOST_ROUNDS rounds.
    """
    ties = edges.groupBy("company").agg(F.round(F.lit(UNIT) / F.count("*")).cast("long").alias("tie"))
    tied = salted_join(ties, edges, ["company"], "public_identifier")
    persons = _nodes(tied.select(F.col("public_identifier").alias("node"), "company", "tie", F.lit(1).alias("held")))
    total = persons.count()
    rarest = F.min(F.struct((-F.col("tie")).alias("tie"), "company"))["company"]
    groups = materialised(persons.groupBy("node").agg(rarest.alias("group")))

    members = persons.join(groups, "node").groupBy(F.col("group").alias("node"), "company", "tie").agg(
        F.sum("held").alias("held"))
    merged = _settled(_nodes(members), groups.select(F.col("group").alias("node"), F.col("group").alias("label")).distinct(),
                      total, MERGE_ROUNDS)
    start = materialised(groups.join(merged.withColumnRenamed("node", "group"), "group").select("node", "label"))
    labels = _settled(persons, start, total, MOST_ROUNDS)

    placed = people.join(labels.withColumnRenamed("node", "public_identifier"), "public_identifier", "left").select(
        "public_identifier", F.coalesce("label", _alone(F.col("public_identifier"))).alias("label"))
    found = placed.groupBy("label").agg(F.min("public_identifier").alias("community_id"),
                                        F.count("*").alias("community_size"))
    return salted_join(found, placed, ["label"], "public_identifier").select(
        "public_identifier", "community_id", "community_size")

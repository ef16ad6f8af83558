"""Resolve not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each revisit is joined to the latest earlier full response of the same
canonical address.  Its validators must agree; then the stored response
stands, with the headers that a 304 may update taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import stored

# Headers that a 304 response carries to update the stored one (RFC 9110, 15.4.5).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """Address without scheme, user, default port, fragment and case of the host; query parts in order.

    An address without "//" stays as it is, without its fragment.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"\.$", "")
    path = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    parts = F.array_join(F.array_sort(F.split(query, "&")), "&")
    whole = F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), parts))
                     .otherwise(""))
    return F.when(bare.rlike("^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"), whole).otherwise(bare)


def lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last counts."""
    return F.aggregate(F.map_entries(headers), F.create_map().cast("map<string,string>"), lambda kept, e: F.map_concat(
        F.map_filter(kept, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def latest_response(records: DataFrame) -> DataFrame:
    """(revisit_id, response_id): for each revisit the latest earlier response of its address, or null.

    records has record_id, is_response, address and captured_at.  Rows are
    ranged by address and time, so the captures of a hot address spread over
    many slices.  Each slice is scanned on its own; what was current at its
    start comes from one row per address and slice.
    """
    ranged = records.repartitionByRange("address", "captured_at", "record_id")
    sliced = stored(ranged.withColumn("slice", F.spark_partition_id()))
    response = F.when(F.col("is_response"), F.struct("captured_at", "record_id"))
    ends = sliced.groupBy("address", "slice").agg(F.max(response).alias("newest"))
    earlier = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(F.col("address").alias("_address"), F.col("slice").alias("_slice"),
                         F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    # a response and a revisit at the same moment: the response comes first
    order = Window.partitionBy("address", "slice").orderBy(
        "captured_at", F.col("is_response").desc(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = sliced.withColumn("seen", F.last(response, ignorenulls=True).over(order)).where(~F.col("is_response"))
    joined = seen.join(starts, F.col("address").eqNullSafe(F.col("_address")) & (F.col("slice") == F.col("_slice")))
    return joined.select(F.col("record_id").alias("revisit_id"),
                         F.coalesce("seen", "carried")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, response_id, outcome, headers, body.

    records has record_id, record_type ('response' or 'revisit'), url,
    captured_at, headers (map) and body.  outcome is 'resolved', 'no response'
    (none earlier; also for a null url or time) or 'changed' (the validators
    disagree: entity tags where both records have one, else modification
    dates).  Only resolved revisits get headers and a body.  Rows of one type
    that repeat a record_id are one record; revisits without an id each give a
    row and have no response.  Further columns are not read.
    """
    known = records.where("record_id is not null and url is not null and captured_at is not null").select(
        "record_id", (F.col("record_type") == "response").alias("is_response"),
        canonical_url(F.col("url")).alias("address"), "captured_at").dropDuplicates(["record_id", "is_response"])
    found = latest_response(known.where("is_response is not null"))
    revisits = records.where("record_type = 'revisit'").select(
        "record_id", "url", "captured_at", lower_keys(F.col("headers")).alias("new"))
    revisits = revisits.where("record_id is not null").dropDuplicates(["record_id"]).union(
        revisits.where("record_id is null"))
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("_response_id"), lower_keys(F.col("headers")).alias("old"), "body").dropDuplicates(
        ["_response_id"])
    paired = revisits.join(found, F.col("record_id") == F.col("revisit_id"), "left").join(
        responses, F.col("response_id") == F.col("_response_id"), "left")

    def tag(side: str) -> Column:
        return F.regexp_replace(F.col(side)["etag"], "^W/", "")
    agree = F.coalesce(tag("old") == tag("new"), F.col("old")["last-modified"] == F.col("new")["last-modified"],
                       F.lit(True))
    outcome = F.when(F.col("_response_id").isNull(), "no response").when(agree, "resolved").otherwise("changed")
    updates = F.map_filter(F.coalesce("new", F.create_map().cast("map<string,string>")),
                           lambda k, _: k.isin(PERMITTED))
    merged = F.map_concat(F.map_filter(F.coalesce("old", F.create_map().cast("map<string,string>")),
                                       lambda k, _: ~F.map_contains_key(updates, k)), updates)
    resolved = F.col("outcome") == "resolved"
    return paired.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("body")).alias("body"))

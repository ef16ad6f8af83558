import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlens.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, record_type string, url string, captured_at timestamp, headers map<string,string>, "
          "body string, outcome string")


def at(minute):
    return None if minute is None else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


def table(spark, rows):
    return spark.createDataFrame([(i, kind, url, at(m), headers, body, "x") for i, kind, url, m, headers, body in rows],
                                 SCHEMA)


def test_canonical_urls(spark):
    urls = ["HTTP://user@Example.com:80/a?b=2&a=1#x", "https://example.com./a?a=1&b=2", "//EXAMPLE.com:443/a?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert {r[0] for r in rows} == {"example.com/a?a=1&b=2"}


def test_addresses_without_a_host_part_stay_apart(spark):
    urls = ["dns:example.com", " dns:example.org#x", "example.com/a?b=1", "example.com/b?b=1"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["dns:example.com", "dns:example.org", "example.com/a?b=1", "example.com/b?b=1"]


def test_latest_earlier_response_of_a_hot_address(spark):
    draw, rows = random.Random(4), []
    for i in range(1500):
        url = "http://hot.example/" if draw.random() < 0.5 else f"http://h{draw.randint(0, 30)}.example/p"
        kind = draw.choice(["response", "revisit", "revisit"])
        rows.append((i, kind, url, draw.randint(0, 400), {}, f"body {i}" if kind == "response" else None))
    found = {r.record_id: r for r in resolve_revisits(table(spark, rows)).collect()}
    for i, kind, url, minute, _, _ in rows:
        if kind == "revisit":
            earlier = [(m, j) for j, k, u, m, _, _ in rows if k == "response" and u == url and m <= minute]
            wanted = max(earlier)[1] if earlier else None
            assert found[i].response_id == wanted and found[i].body == (f"body {wanted}" if earlier else None)


def test_validators_and_headers(spark):
    old = {"ETag": '"a"', "Last-Modified": "mon", "Content-Type": "text/html", "Date": "old"}
    rows = [(1, "response", "http://x/", 0, old, "page"),
            (2, "revisit", "http://x/", 1, {"etag": 'W/"a"', "Date": "new", "Content-Type": "no"}, None),
            (3, "revisit", "http://x/", 1, {"ETAG": '"b"', "Last-Modified": "mon"}, None),
            (4, "revisit", "http://x/", 1, {"Last-Modified": "tue"}, None),
            (5, "revisit", "http://x/", 1, None, None), (6, "revisit", None, 1, {}, None),
            (7, "revisit", "http://x/", None, {}, None), (8, "revisit", "http://y/", 1, {}, None),
            (9, None, "http://x/", 1, None, None)]
    found = {r.record_id: r for r in resolve_revisits(table(spark, rows)).collect()}
    assert {i: r.outcome for i, r in found.items()} == {
        2: "resolved", 3: "changed", 4: "changed", 5: "resolved", 6: "no response", 7: "no response", 8: "no response"}
    assert found[2].headers == {"etag": 'W/"a"', "last-modified": "mon", "content-type": "text/html", "date": "new"}
    assert found[2].body == "page" and found[3].body is None


def test_repeated_rows_are_one_record(spark):
    rows = [(1, "response", "http://x/", 0, {}, "page"), (2, "revisit", "http://x/", 1, {}, None),
            (None, "revisit", "http://x/", 1, {}, None)]
    found = resolve_revisits(table(spark, rows * 2)).collect()
    assert sorted((str(r.record_id), r.outcome, r.body) for r in found if r.record_id) == [("2", "resolved", "page")]
    assert [r.outcome for r in found if r.record_id is None] == ["no response"] * 2


def test_empty_table(spark):
    assert resolve_revisits(table(spark, [])).collect() == []

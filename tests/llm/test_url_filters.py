from collections import defaultdict

from pyspark.sql import functions as F

from ticketlens.llm import url_filters
from ticketlens.llm.url_filters import RULES, FilterCascade, judge_urls

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    return rest[:end].translate(ASCII_LOWER), path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]


def expected(rows):
    ruled = {}
    shares = defaultdict(list)
    for page_id, url in rows:
        host, path = parts(url)
        fits = [r for r in RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        ruled[page_id] = host, path, rule
        shares[host].append(rule is not None and RULES[rule] == "block")
    return {i: (h, p, r, RULES[r] if r else "block" if sum(shares[h]) * 2 >= len(shares[h]) else "allow")
            for i, (h, p, r) in ruled.items()}


def test_rules_and_listed_hosts(spark, monkeypatch):
    hosts = ["a.net", "B.Net", "example.com", "www.example.com", "www.Example.COM", "notexample.com", "x.org", "com", "ÄB.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/es/2?x=/fr/", "/fr/3#t", "/fr", "?q=://y/", "/EN/")]
    urls += [f"https://h{i}.net/{'es' if i % 3 else 'de'}/{j}" for i in range(80) for j in range(2)]
    urls += [None, "", "no scheme", "://", "a://b://c/d", "http://a.net/es/\nline", "http://a.net/es/", "http://a.net/es/"]
    rows = list(enumerate(urls))
    df = spark.createDataFrame([(i, u, "v") for i, u in rows], "page_id long, url string, verdict string")
    want = expected(rows)
    assert {r[0]: tuple(r[1:]) for r in judge_urls(df).collect()} == want
    monkeypatch.setattr(url_filters, "MOST_WORDS", 4)  # long lists are split into several cascades
    assert {r[0]: tuple(r[1:]) for r in judge_urls(df).collect()} == want
    assert judge_urls(df.limit(0)).collect() == []


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = FilterCascade(keys)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_plan_has_neither_python_nor_joins(spark):
    df = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    plan = judge_urls(df)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan and "Arrow" not in plan

from ledgerlens.llm.url_filter import judge_urls


def pages(spark, urls):
    return spark.createDataFrame([(i, u, f"extra {i}") for i, u in enumerate(urls, 1)], "page_id long, url string, suffix string")


def test_rules_and_parts_of_urls(spark):
    cases = [
        ("http://a.COM/x?y#z", "a.com", "/x", "com/", "allow"),
        ("https://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("ftp://b.net/fr/", "b.net", "/fr/", "net/fr/", "block"),
        ("http://b.net/FR/://c.com/", "b.net", "/FR/://c.com/", None, None),
        ("http://a.com?x", "a.com", "", None, None),
        ("no scheme.com/", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    got = judge_urls(pages(spark, [case[0] for case in cases])).orderBy("page_id").collect()
    for r, (_, host, path, rule, verdict) in zip(got, cases, strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.suffix == f"extra {r.page_id}"
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_look_decides_where_no_rule_fits(spark):
    plain = lambda host, i: f"https://{host}/garden/river{'abcdefgh'[i % 8]}"
    spam = lambda host, i: f"https://{host}/{i * 7919 % 10007}/{i * 104729}/x?id={i * 31}&ref={i * 17}&s=1"
    urls = [plain("good.com", i) for i in range(150)] + [spam("bad.com", i) for i in range(150)]
    urls += [plain("other.org", i) for i in range(20)] + [spam("other.org", i) for i in range(20)]
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, urls), (("allow", "good.com/"), ("block", "bad.com/"))).collect()}
    assert all(got[i] == "allow" for i in range(301, 321)) and all(got[i] == "block" for i in range(321, 341))


def test_empty_table(spark):
    assert judge_urls(pages(spark, [])).collect() == []

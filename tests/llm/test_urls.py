import random
import time

from vitrina.llm import urls

URLS = {
    "https://WWW.Example.ORG/es/1?x=1": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/15#top": ("example.org", "/en/15", "example.org/en/1", "block"),
    "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "ftp://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
    "x://b.com/de/É://c": ("b.com", "/de/É://c", "com/de/", "block"),
    "http://shop.net?u=/fr/": ("shop.net", "", None, None),
    "http://example.org": ("example.org", "", None, None),
    "no scheme.org/es/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(None, None, "x"), (0, next(iter(URLS)), "x")],
                                  "page_id long, url string, host string")
    rows = urls.judge_urls(pages).collect()
    assert len(rows) == len(URLS) + 2
    for r in rows:
        host, path, rule, verdict = URLS[None if r.page_id is None else list(URLS)[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).collect() == []


def test_the_models_tell_spellings_apart(spark):
    """Made-up hosts: what the rules say of .org hosts carries over to .net hosts of the same kinds."""
    rules = [("allow", "org/"), *[("block", f"casino{i}.org/") for i in range(60)]]
    made = [f"http://{kind}{i}.{end}/{i}" for kind in ("casino", "library") for end in ("org", "net") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    rows = urls.judge_urls(pages, rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == ("casino" in r.host) for r in rows)
    assert len(rows) == 120 and right >= 110


def test_grams_add_up_to_the_longest_known_context(spark):
    known = spark.createDataFrame([("abab", True), ("abba", False)] * 3, "spelling string, accepted boolean")
    model = {r.gram: r.gain for r in urls.train_url_models(known, order=2, weight=1.0).collect()}

    def estimate(gram, texts):
        if not gram:
            return 1 / 256
        padded = ["^^" + t + "$" for t in texts]
        ends = [p[i - len(gram):i] for p in padded for i in range(3, len(p) + 1) if i >= len(gram)]
        context = sum(e[:-1] == gram[:-1] for e in ends)
        return (ends.count(gram) + estimate(gram[1:], texts)) / (context + 1)

    from math import isclose, log
    for gram in ("bab", "abb", "^^a", "ba$"):
        gain = sum(model[gram[i:]] for i in range(3))
        assert isclose(gain, log(estimate(gram, ["abab"] * 3) / estimate(gram, ["abba"] * 3)), rel_tol=1e-9)


def test_very_long_urls_are_judged_in_seconds(spark):
    """Made-up URLs; time must not grow with the square of their length."""
    made = ["http://a.org/b", "http://a.com/de/c", "http://long.net/" + "aé/" * 33_000, "http://long.org/" + "x" * 50_000]
    start = time.monotonic()
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(made)), "page_id long, url string")).collect()
    assert len(rows) == 4 and time.monotonic() - start < 60


def test_the_models_keep_every_run_of_characters(spark, monkeypatch):
    monkeypatch.setattr(urls, "PIECE", 7)
    rnd = random.Random(3)
    texts = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30)) for _ in range(2000)]
    known = spark.createDataFrame([(t, i % 2 == 0) for i, t in enumerate(texts)], "spelling string, accepted boolean")
    padded = ["^" * urls.ORDER + t + "$" for t in texts]
    grams = {p[end - size:end] for p in padded for end in range(urls.ORDER + 1, len(p) + 1) for size in range(1, urls.ORDER + 2)}
    assert len(grams) > 100_000
    assert {r.gram for r in urls.train_url_models(known).collect()} == grams

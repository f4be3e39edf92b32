"""Verdicts by rules, and exact membership in the host list."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import url_filter as uf


@pytest.mark.parametrize("listed", [0, 1, 500, 20_000])
def test_cascade_is_exact_over_its_keys(listed):
    keys = np.random.default_rng(listed).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    member = np.arange(len(keys)) < listed
    assert (uf.Cascade.build(keys, member).holds(keys) == member).all()


def test_rules_and_list(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "HTTP://U:p@Blog.EXAMPLE.com/en/1?q=/#z": ("u:p@blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/fr/": ("x.net", "/fr/", "net/fr/", "block"),
        "http://bad.org/": ("bad.org", "/", None, "block"),
        "http://bad.org?a://b": ("bad.org", "", None, "block"),
        "http://good.org/": ("good.org", "/", None, "allow"),
        "bad.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1, "old") for u in [*cases, *cases]], "url string, listed int, verdict string")
    listed = spark.createDataFrame([("bad.org",), ("bad.org",), ("elsewhere.org",), (None,)], "host string")
    got = uf.judge_urls(pages, listed).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r
        assert r.listed == 1
    assert uf.judge_urls(pages.limit(0), listed).count() == 0


def test_lists_in_several_parts_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(uf, "PART_KEYS", 300)
    monkeypatch.setattr(uf, "BLOCK_BYTES", 100)
    hosts = spark.range(1500).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 3 == 0).alias("listed"))
    got = uf.with_listed(hosts.withColumnRenamed("listed", "truth"), "host", uf.build_cascades(hosts))
    assert got.where("truth <> listed").count() == 0 and got.count() == 1500

"""Url rules one by one, and trust and distrust over links against plain iteration."""

import numpy as np
import pytest

from quarry.llm.url_filters import ALLOW, BLOCK, Rule, host_links, judged_pages, propagated

PAGES = "page_id bigint, url string, html string, host int, verdict string"
RULES = [Rule("com", "/", ALLOW), Rule("bad.com", "/x/", BLOCK), Rule("www.bad.com", "/x/", ALLOW), Rule("spam.net", "", BLOCK)]
URLS = {"http://a.com/": ("a.com", "/", "com/", ALLOW), "http://a.com": ("a.com", "", None, ALLOW),
        "HTTP://M.Bad.COM/x/1?q=/": ("m.bad.com", "/x/1", "bad.com/x/", BLOCK),
        "http://www.bad.com/x/#a": ("www.bad.com", "/x/", "www.bad.com/x/", ALLOW),
        "http://notbad.com/x/": ("notbad.com", "/x/", "com/", ALLOW), "//a.com/": ("", "", None, ALLOW),
        "http://É.org?u=http://a.com/": ("É.org", "", None, ALLOW), "": ("", "", None, ALLOW), None: ("", "", None, ALLOW)}


def test_rules(spark):
    pages = [(i, url, None, 1, "x") for i, url in enumerate(URLS)]
    pages += pages[:1]
    got = judged_pages(spark.createDataFrame(pages, PAGES), RULES).collect()
    assert len(got) == len(pages)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url]
    assert judged_pages(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    """A made-up farm of hosts links to a blocked host; another host is linked from a trusted one."""
    link = lambda *hosts: "x" * 1000 + "".join(f'<a href="https://{h}/p">x</a><a HREF=\'/own\'>' for h in hosts)
    pages = [("farm1.org", link("spam.net", "SPAM.net")), ("farm2.org", link("farm1.org", "spam.net")), ("spam.net", None),
             ("a.com", link("good.org")), ("good.org", ""), ("alone.org", link("good.org")), ("mixed.org", link("spam.net", *["good.org"] * 9))]
    frame = spark.createDataFrame([(i, f"http://{h}/", t, 1, "x") for i, (h, t) in enumerate(pages)], PAGES)
    links = {(r.source, r.target): r.links for r in host_links(frame).collect()}
    assert links["farm1.org", "spam.net"] == 2 and ("good.org", "good.org") not in links and len(links) == 7
    verdicts = {r.host: r.verdict for r in judged_pages(frame, RULES, least=0.25).collect()}
    assert {h for h, v in verdicts.items() if v == BLOCK} == {"spam.net", "farm1.org", "farm2.org"}


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_propagation_equals_iteration(spark, damping):
    r = np.random.default_rng(1)
    shares = r.random((12, 12)) * (r.random((12, 12)) < 0.3)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
    seed = np.where(np.arange(12) < 4, r.random(12), 0)
    want = np.linalg.solve(np.eye(12) - damping * shares.T, (1 - damping) * seed)
    seeds = spark.createDataFrame([("a", str(i), float(s)) for i, s in enumerate(seed) if s], "kind string, host string, score double")
    flows = spark.createDataFrame([("a", str(i), str(j), float(shares[i, j])) for i, j in np.argwhere(shares)],
                                  "kind string, source string, target string, share double")
    got = {r.host: r.score for r in propagated(seeds, flows, damping=damping, tolerance=1e-7).collect()}
    assert np.allclose([got.get(str(i), 0) for i in range(12)], want, atol=1e-5)

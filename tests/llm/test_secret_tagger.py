"""Secrets that no pattern knows.  All words and credentials are made up for the test."""

import string

import numpy as np

from quarry.llm import secret_spans

WORDS = [a + b for a in "ka le mi no pu ra si to".split() for b in "ber dan fel gor hin jal".split()]
KEYS = ('pwd = {}', 'credential={}', 'auth: "{}"')


def test_finds_credentials_under_unknown_keys(spark):
    r = np.random.default_rng(4)
    rows, places = [], {}
    for i in range(900):
        words = [str(r.integers(10 ** 9)) if r.random() < 0.02 else str(r.choice(WORDS)) for _ in range(80)]
        words[60] = "name: " + words[60]
        if i % 9 == 0:
            value = "".join(r.choice(list(string.ascii_letters + string.digits), 24))
            words[30] = KEYS[i // 9 % 3].format(value)
            start = " ".join(words).index(value)
            places[i] = (start, start + 24)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {x.doc_id: [(s.start, s.end) for s in x.spans]
             for x in secret_spans.find_secrets(df, secret_spans.train_tagger(df)).collect()}
    assert all(not secret_spans.pattern_spans(rows[i][1]) for i in places)
    assert sum(places[i] in found[i] for i in places) >= 0.9 * len(places)
    assert sum(len(x) for i, x in found.items() if i not in places) <= 2


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_spans.find_secrets(none, secret_spans.train_tagger(none)).count() == 0

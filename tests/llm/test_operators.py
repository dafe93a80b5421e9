"""Each operator against a brute-force version on small rows, odd ones included."""

import collections
import hashlib
import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (components, crf, lines, mixing, multi_index, order_minhash, packing, secret_spans, surrogates,
                        toxicity, vector_dedup, warc)

# Invented word salad; the insults and credentials are made up for the tests.
WORDS = [a + b for a in "ka le mi no pu ra si to".split() for b in "ber dan fel gor hin jal".split()]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, label string, h1 int"


def salad(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = salad(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150)]
    shared = "This line stands in many of the documents here."
    texts = [None, "", " \n\t", "one", " ".join(base), *near, " ".join(base), "x" * 50_000, salad(2, 3000)]
    texts += [f"{salad(k, 30)}\n {shared.upper() if k % 2 else shared} \n{salad(k + 50, 9)}" for k in range(10, 18)]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "s", "l", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None, None)], DOCS).cache()


def test_crf_matches_enumeration():
    r = np.random.default_rng(0)
    for states, n in itertools.product((2, 3), (1, 2, 6)):
        scores, moves, begins = r.normal(size=(n, states)) * 2, r.normal(size=(states, states)), r.random(n) < 0.3
        begins[0] = True
        model = crf.ChainCRF(np.zeros((1, states)), moves)
        weight = {p: sum(scores[i, s] for i, s in enumerate(p))
                  + sum(moves[p[i - 1], p[i]] for i in range(1, n) if not begins[i])
                  for p in itertools.product(range(states), repeat=n)}
        total = sum(np.exp(list(weight.values())))
        want = [[sum(np.exp(w) for p, w in weight.items() if p[i] == s) / total for s in range(states)] for i in range(n)]
        assert np.allclose(model.marginals(scores, begins)[0], want)
        assert tuple(model.best(scores, begins)) == max(weight, key=weight.get)


def test_secrets_keep_pattern_spans(spark):
    rows = [(1, 'x password: "hunter22" y'), (2, "token = abc"), (3, "AKIA" + "A1" * 9), (4, None), (5, "é " + "0a" * 12)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in secret_spans.find_secrets(df, secret_spans.train_tagger(df)).collect()}
    assert got[1][0] == ("assign", 2, 21) and got[4] == [] and got[2] == []
    assert got[3][0] == ("access", 0, 22) and got[5][0] == ("hex", 2, 26)


def test_toxicity_on_held_out_texts(spark):
    insults = ["gitface", "dolthead", "nitwart"]
    def text(i):
        words = salad(i, 60).split()
        for k in range(5 * (i % 3 == 0)):
            words.insert((i * 7 + k * 11) % 60, insults[(i + k) % 3])
        return " ".join(words)
    df = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df, toxicity.train(df, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400))
    assert scores[1000] == scores[1001] < 0.5


def test_lines_match_brute_force(docs):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    at = collections.defaultdict(set)
    for i, t in rows:
        for x in t.split("\n"):
            at[key(x)].add(-1 if i is None else i)
    gone = lambda i, x: len(key(x)) >= 40 and len(at[key(x)]) >= 5 and i != max(at[key(x)])
    want = sorted((str(i), "\n".join(x for x in t.split("\n") if not gone(i, x))) for i, t in rows)
    got = lines.without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in got.collect()) == want


def test_lines_across_partitions_stay_in_one_document(spark):
    shared = [f"Line {k} stands in every one of these twenty documents." for k in range(6)]
    df = spark.createDataFrame([(i, "\n".join(shared)) for i in range(20)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(df).collect()}
    assert got == {i: "\n".join(shared) if i == 19 else "" for i in range(20)}


def test_near_duplicates_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    assert all(got[i] == 4 for i in range(4, 9))
    assert all(got[i] == i for i in got if i is not None and not 4 <= i <= 8)
    kept = order_minhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id between 4 and 8").count() == 1


def test_large_groups_keep_their_links(spark):
    """Copies with up to six changed words, and texts around a shared passage, near the limit of similarity."""
    r = np.random.default_rng(5)
    base, passage = salad(11, 150).split(), salad(12, 150)
    texts = []
    for i in range(120):
        copy = list(base)
        for k in r.choice(len(base), i % 7, replace=False):
            copy[k] = f"w{i}x{k}"
        texts += [" ".join(copy), f"{salad(100 + i, int(r.integers(4, 50)))} {passage}"]
    sets = []
    for text in texts:
        seen = collections.Counter()
        words = text.split()
        for k in range(len(words) - 4):
            seen[tuple(words[k:k + 5])] += 1
        sets.append({(s, i) for s, n in seen.items() for i in range(n)})
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(df).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_mix_meets_targets_and_repeats(docs):
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mixed(docs).collect()))
    chance, weight = np.full(1000, 0.3), np.arange(1.0, 1001)[::-1]
    out = mixing.round_pairs(chance, weight, np.random.default_rng(0).random(1000))
    assert ((out > 0) & (out < 1)).sum() <= 1 and np.isclose((out * weight).sum(), (chance * weight).sum())


def test_packing_fills_sequences(docs):
    from tokenizers import Tokenizer

    rows = packing.packed_sequences(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    size = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r.length for r in rows) == size
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "a" * 300_000), (2, "é\r\n\r\n" * 50), (3, "é\r\n\r\n" * 50), (4, None), (5, "short"), (6, "short")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, html string"), path)
    responses, revisits = warc.read_archives(spark, path)
    assert {r.page_id: bytes(r.payload).decode() for r in responses.collect()} == {i: h or "" for i, h in pages if i != 3}
    assert [(r.page_id, r.refers_to) for r in revisits.collect()] == [(3, 2)]


def test_surrogates_are_distinct_and_consistent(spark):
    text = "Anna Schmidt, a.b@mail.example.com, 4111 1111 1111 1111, 10.0.0.1; Schmidt"
    out = surrogates.with_surrogates(spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id bigint, text string"),
                                      b"made up")
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[2].text is None and rows[3].text == "clean" and len(rows[1].entities) == 5
    assert rows[1].text.split(",")[0].split(" ")[1] == rows[1].text.split("; ")[1]
    names = surrogates.Surrogates(b"k")
    assert len({names.permuted(f"{i:04}", "n") for i in range(10_000)}) == 10_000


def test_surrogates_find_people_and_phones():
    # Names and numbers are made up for the test.
    names = surrogates.Surrogates(b"k")
    def found(text):
        return [text[a:b] for a, b, _ in surrogates.entities(text)]
    assert found("Then Kevin Miller met Anna Li. Anna left, Kevin too.") == ["Kevin Miller", "Anna Li", "Anna", "Kevin"]
    assert found("Ask Dr. Okonkwo; Okonkwo knows John F. van der Berg.") == ["Okonkwo", "Okonkwo", "John F. van der Berg"]
    assert found("Kind regards,\nTamsin Oyelaran") == ["Tamsin Oyelaran"] and found("Kind regards,\nThe Team") == []
    assert found("My name is Zebedee. Anna über alles") == ["Zebedee"]
    for phone in ("+14155550123", "+33 1 23 45 67 89", "+4915112345678", "+1 (415) 555-0123", "01 23 45 67 89", "415-555-0123"):
        assert found(f"Call {phone}, now") == [phone]
        assert names.of("phone", phone) != phone
    assert names.of("phone", "+14155550123")[:2] == "+1"
    full = names.of("name", "Anna Li").split(" ")
    assert full == [names.of("given", "Anna"), names.of("surname", "Li")]
    assert len({names.given(a + b) for a in ("An", "Le", "Ja", "Ni") for b in ("na", "on", "ne", "ta", "an", "na")}) == 20


def test_vectors_match_brute_force(spark):
    r = np.random.default_rng(0)
    v = r.normal(size=(300, 16))
    v[100:140] = v[0] + r.normal(size=(40, 16)) * 0.05
    v[140:150] = v[0]
    rows = [(i, x.astype("f4").tolist(), i % 2) for i, x in enumerate(v)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    x = np.array([a[1] for a in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(300)[:, None] % 2 == np.arange(300) % 2
    want = ((unit @ unit.T >= 0.98) & same).sum(1) - 1
    got = {a.vec_id: a for a in vector_dedup.linked_vectors(df).collect()}
    assert [got[i].n_links for i in range(300)] == want.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))
    found = multi_index.nearest(df, df.where("vec_id = 7"), k=5, share=1.0).orderBy("rank").collect()
    score = np.append(x @ x[7], x[0] @ x[7])
    score[7] = -np.inf
    assert np.allclose([f.score for f in found], np.sort(score)[::-1][:5])


def test_large_groups_of_near_vectors_keep_their_links(spark):
    r = np.random.default_rng(3)
    v = r.normal(size=(36_000, 64))
    v[:30_000] = v[0] + r.normal(size=(30_000, 64)) * 0.16
    x = v.astype("f4").astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.98).sum(1) for i in range(0, len(x), 1000)]) - 1
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(v.astype("f4")),
                                         "label": np.ones(len(x), int)}))
    got = vector_dedup.linked_vectors(df).toPandas().sort_values("vec_id").n_links.to_numpy()
    assert want.sum() > 1_000_000 and (got <= want).all()
    assert got.sum() >= 0.999 * want.sum()


def test_empty_tables(docs):
    none = docs.where("false")
    assert lines.without_repeated_lines(none).count() == 0
    assert order_minhash.near_duplicates(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert packing.packed_sequences(none).count() == 0

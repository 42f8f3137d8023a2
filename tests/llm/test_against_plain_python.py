"""Fingerprints, spans, targets and the whole pipeline against plain Python versions."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadlake.llm import mixing, personal_data, secrets, simhash, sketches
from cadlake.llm.spans import redacted
from cadlake.session import staged

WORDS = "stone river light over under seven bright small house garden winter table paper green letter corner".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÄÖ Two x three", "again " * 9, "A b C d E f G h", _prose(random.Random(8), 300)])
def test_simhash_bits(text):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("joined", [1, 2, 3])
def test_close_pairs_meet_however_many_anchors_there_are(joined):
    rng = random.Random(joined)
    for limit in range(2, 9):
        for _ in range(60):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, limit + 1)))
            row, key, own = simhash.anchors(np.array([a, b], np.uint64), limit, joined)
            assert set(key[(row == 0) & own]) & set(key[row == 1])
    assert simhash.blocks_to_join(10**6, 4) == 1 and simhash.blocks_to_join(10**10, 4) == 3


@pytest.mark.parametrize("joined", [2, 3])
def test_links_connect_the_same_fingerprints(spark, joined):
    rng = random.Random(joined)
    bits = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        bits.append(rng.choice(bits) ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, 8))))
    bits = sorted(set(bits))
    table = spark.createDataFrame([(k, b - (b >> 63 << 64)) for k, b in enumerate(bits)], "id long, bits long")
    close = [(i, j) for i, j in itertools.combinations(range(len(bits)), 2) if (bits[i] ^ bits[j]).bit_count() <= 4]

    def groups(pairs):
        root = list(range(len(bits)))
        while any(root[i] != root[j] for i, j in pairs):
            for i, j in pairs:
                root[i] = root[j] = min(root[i], root[j])
        return root

    found = [(r["u"], r["v"]) for r in simhash.links(table, 4, joined).collect()]
    assert {tuple(sorted(p)) for p in found} <= set(close)
    assert groups(found) == groups(close)


# Made-up fragments that make whole, broken and touching addresses, numbers and credentials.
PERSONAL = ["a.b", "@", "x-y.example", ".", "c", " ", "1", "255", "256", ".7", "1.2.3.4", "4111 1111 1111 1111", "-", "+49", " (30) ", "12345678", "é", "\n"]
CREDENTIAL = ["password", "Token", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdefghijkl", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "x", "/", "é", "\n"]


def _mixtures(pieces, number=1500):
    rng = random.Random(len(pieces))
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(number)] + ["", None]


def _luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _spans(text, patterns):
    return [(kind, m.start(), m.end()) for kind, (pattern, is_one) in patterns.items() for m in re.finditer(pattern, text or "") if is_one(m)]


def _found(spark, texts, spans):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return {r["id"]: [tuple(s)[:3] for s in r["spans"]] for r in rows.select("id", spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()}


def test_personal_patterns(spark):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m[0])) <= 15),
    }
    texts = _mixtures(PERSONAL)
    assert _found(spark, texts, personal_data.pattern_spans) == {k: _spans(t, patterns) for k, t in enumerate(texts)}


def test_credential_patterns(spark):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assign, lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    texts = _mixtures(CREDENTIAL)
    by_start = lambda spans: sorted(spans, key=lambda s: (s[1], list(patterns).index(s[0])))
    assert _found(spark, texts, secrets.pattern_spans) == {k: by_start(_spans(t, patterns)) for k, t in enumerate(texts)}


def test_redacted_text(spark):
    text = "write to a.b@c.example or +49 30 1234567, é"  # a made-up address and number
    row = spark.createDataFrame([(text,)], "text string").select(redacted(F.col("text"), personal_data.pattern_spans(F.col("text")))).first()
    assert row[0] == "write to [email] or [phone], é"


def test_edited_texts_and_likeness(spark):
    rng = random.Random(6)
    texts = {3 * k: _prose(rng, rng.randrange(1, 400)) for k in range(40)} | {200: None, 201: "", 202: "é🙂x", 203: "é🙂x"}
    got = {r["doc_id"]: r for r in sketches.compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()}
    order = sorted(texts, reverse=True)

    def shingles(text):
        words = _words(text)
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    for here, after in zip(order, order[1:] + order[:1]):
        own, following = texts[here] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert (got[here]["n_chars"], got[here]["edited"]) == (len(own), edited)
        a, b = shingles(own), shingles(edited)
        small = got[here]["sketch"], got[here]["edited_sketch"]
        merged = sorted(set(small[0]) | set(small[1]))[: sketches.SIZE]
        estimate = len(set(small[0]) & set(small[1]) & set(merged)) / len(merged) if merged else 1.0
        assert abs(estimate - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.2
    assert got[202]["sketch"] == got[203]["sketch"]


def test_mix_targets(spark):
    rng = random.Random(9)
    rows = [(k, _prose(rng, rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", "B", "é", None])) for k in range(600)]
    size = {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(_words(text))
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(size.values())
    while True:  # sources that would exceed twice their size stop there, and the others share the rest
        share = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        full = {s for s in free if share[s] > 2 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        free -= full
    source = {k: s for k, _, s in rows}
    taken = dict.fromkeys(names, 0)
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r["source_size"] == size[source[r["doc_id"]]] and r["target"] == pytest.approx(target[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in names)


def test_pipeline_keeps_one_of_each_harmless_text(spark, tmp_dir):
    rng = random.Random(7)
    rows, labels, harmless = [], [], set()
    for k in range(400):
        toxic = k % 4 == 0  # "grumbold" stands in for an insult
        text = f"{_prose(rng, 40)} {'grumbold grumboldish ' if toxic else ''}{_prose(rng, 9)}"
        rows += [(k, text, f"s{k % 3}"), (1000 + k, text.replace(" ", "\n ", 5), "s0"), (2000 + k, text.title(), None)]
        labels.append((k, int(toxic)))
        harmless |= set() if toxic else {k}
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, tmp_dir), "stage")
        left.append({r["doc_id"] for r in docs.select("doc_id").distinct().collect()})
    assert left[0] == {k + more for k in harmless for more in (0, 1000, 2000)}
    assert left[1] == {k + more for k in harmless for more in (0, 2000)}
    assert left[2] == harmless
    assert left[4] == left[3] <= harmless and len(left[3]) > len(harmless) / 2

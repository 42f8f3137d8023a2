"""Each operator against a brute-force version, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import pytest

from cadlake.llm import exact_dedup, html_text, mixing, packing, personal_data, secrets, simhash, sketches, substring_dedup, toxicity

WORDS = "stone river light over under seven bright small house garden winter table paper green letter corner".split()
# Columns that carry the names the operators use inside.
COLUMNS = "doc_id long, text string, source string, key int, row int, size int, bits int"


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage, copy = _prose(rng, 30), _prose(rng, 60)
    out = [f"{_prose(rng, 25)}\t{passage} {_prose(rng, 12)}" for _ in range(12)]
    out += [copy, copy.replace(" ", "  \n", 3), copy, None, "", " \n", "one", "again " * 70, _prose(rng, 5000)]
    return out + [_prose(rng, rng.randrange(1, 90)) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, t, None if k % 7 == 0 else f"s{k % 3}", 1, 2, 3, 4) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def odd(spark, texts):
    """Repeated rows, a null id, and nulls everywhere."""
    rows = [(k // 2, texts[k // 2], None, None, None, None, None) for k in range(30)] + [(None, None, None, None, None, None, None), (None, texts[0], "s1", 1, 1, 1, 1)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def test_exact_groups(docs, texts):
    plain = {k * 3: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in enumerate(texts)}
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, bucket_bytes=2000).collect()}
    for i, t in plain.items():
        same = [j for j in plain if plain[j] == t]
        want = (min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest())
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == want
    assert {r["doc_id"] for r in exact_dedup.deduplicated(docs).collect()} == {i for i in got if got[i]["kept"]}


def test_directory_doubles_only_where_needed():
    depth, buckets = exact_dedup.build_directory({0: 10, 1: 10, 7: 1}, capacity=10, max_depth=3)
    assert (depth, buckets) == (3, [0, 1, 2, 2, 3, 3, 3, 3])


def test_passages(docs, texts):
    seen, want = set(), {}
    for k, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone |= set(range(a, a + 20))
            seen.add(window)
        want[k * 3] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want


def test_simhash_links_and_components(docs):
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs, max_distance=4).collect()}
    root = {i: i for i in got}
    for _ in got:
        for i, j in itertools.combinations(sorted(got), 2):
            if (got[i][0] ^ got[j][0]).bit_count() <= 4:
                root[i] = root[j] = min(root[i], root[j])
    assert {i: c for i, (_, c) in got.items()} == root


def test_anchors_meet_every_close_pair():
    import numpy as np

    rng = random.Random(1)
    for limit in (1, 3, 4):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, limit + 1)))
            row, key, own = simhash.anchors(np.array([a, b], np.uint64), limit)
            assert set(key[(row == 0) & own]) & set(key[row == 1])


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [k * 3 for k in range(len(texts))]
    assert all(0 <= r["copies"] <= 2 for r in rows)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    for target in {r["target"] for r in rows}:
        own = [r for r in rows if r["target"] == target]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(r["size"] for r in own)


def test_flight_keeps_both_totals():
    rng = random.Random(2)
    size = [rng.randrange(1, 500) for _ in range(400)]
    done = mixing.fly(size, [0.3] * 400, rng)
    assert sum(0.000001 < p < 0.999999 for p in done) <= 2
    assert abs(sum(done) - 120) < 1e-6 and abs(sum(p * s for p, s in zip(done, size)) - 0.3 * sum(size)) < 1e-3


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packing.pack_documents(docs, path, capacity=256, keep_ids=True)
    ends = {}
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    tokenizer = Tokenizer.from_file(path)
    whole = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
    for k, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert whole[k * 3] == b"".join(i.to_bytes(4, "little") for i in ids)
    assert sum(len(r["ids"]) for r in packing.sequences(placed).collect()) == sum(map(len, whole.values()))


def test_encoder_equals_tokenizer_on_rare_signs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = packing.word_encoder(path)
    for text in ["Naïve ÇA! I'LL İ ß Σς x<|endoftext|>y \x85 \xa0 \x1c 你好 🙂 12a3 º\xad", "".join(map(chr, range(1, 1200)))]:
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_sketches_estimate_overlap(spark):
    from pyspark.sql import functions as F

    rng = random.Random(3)
    a, b = _prose(rng, 900), _prose(rng, 900)
    pair = spark.createDataFrame([(a, a + " " + b), ("", None), ("x", "x")], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    near = pair.select(sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")), sketches.distinct_shingles(F.col("a"))).collect()
    assert abs(near[0][0] - 0.5) < 0.15 and near[0][1] > 0.75 and abs(near[0][2] - 896) < 270
    assert tuple(near[1]) == (1.0, 1.0, 0.0) and tuple(near[2]) == (1.0, 1.0, 1.0)
    parts = pair.select(F.lit(1).alias("k"), F.explode(F.array("a", "b")).alias("sketch"))
    assert len(sketches.merge_parts(parts, "k").first()["sketch"]) == sketches.SIZE


def test_pages_follow_their_host(spark):
    text = "A long enough paragraph of the article about rivers &amp; stones. " * 3
    page = '<html><body><nav><li>Menu</li></nav><div class="ad">Buy</div><div class="story-{0}"><h1>Title {0}</h1><p>{1}<p>second\n line<br>end</div><div class=comments><p>{1}{1}</p></div><footer>f</footer>'
    rows = [(k, f"http://h.example/{k}", page.format(k, text)) for k in range(4)] + [(9, None, None), (10, "x", ""), (11, "http://h.example/n", "<p>bare")]
    got = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Title 2\n" + " ".join(text.replace("&amp;", "&").split()) + "\nsecond line end"
    assert (got[9], got[10], got[11]) == ("", "", "bare")


@pytest.mark.parametrize("tag", ["article", "main", "div class=post"])
def test_articles_with_inner_containers_stay_whole(tag):
    long = "A sentence about rivers and stones. " * 9
    inner = f"<section id=intro><p>{long}</section><section id=methods><p>{long * 2}<ul><li>item</ul></section><table><tr><td>cell</table><blockquote>quote</blockquote>"
    page = f"<html><body><div class=logo><a href=/>Site</a></div><{tag}><h1>Heading</h1><div class=body>{inner}</div><p>End</{tag.split()[0]}><footer>f</footer>"
    want = ["Heading", long.strip(), (long * 2).strip(), "item", "cell", "quote", "End"]
    found = html_text.blocks(page)
    assert html_text.text_in(found, None).split("\n") == want
    assert html_text.text_in(found, ">".join([*html_text.article_path(found), "div.body"])).split("\n") == want


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "main class='no-sidebar'", "article class='post comments-open'"])
def test_wrappers_named_after_clutter_keep_their_text(wrapper):
    text = "A sentence about rivers and stones. " * 9
    beside = f"<div class='share-buttons'>Share</div><div class=comment-list><article class=comment><p>{text * 3}</article></div>"
    for inner in (f"<h1>Heading</h1><p>{text}", f"<article><h1>Heading</h1><p>{text}</article>"):
        page = f"<html><body><{wrapper}>{inner}{beside}</{wrapper.split()[0]}>{beside}"
        assert html_text.text_in(html_text.blocks(page), None) == f"Heading\n{text.strip()}"


def test_personal_data_and_revealing_terms(spark):
    # Invented addresses and numbers.
    place = [f"{w} wrote from Zanzifoo to a.b@c.example about {w}" for w in ("rain", "snow", "wind", "hail")]
    rows = [(k, t) for k, t in enumerate(place)] + [(10 + k, f"plain words about weather {k} rain snow wind hail wrote from") for k in range(30)]
    rows += [(90, "ip 1.2.3.4.5.6.7.300 card 4111 1111-1111 1111 tel +49 (30) 1234567. x"), (91, None), (92, "1" * 20_000 + "@" * 50)]
    got = {r["doc_id"]: r for r in personal_data.digest(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")), ["email", "ip", "card", "phone"]).collect()}
    assert got[90]["spans"] == "ip:3:10,card:26:45,phone:50:66"
    assert "term:16:24" in got[0]["spans"] and got[0]["n_email"] == 1
    assert got[91]["spans"] == got[92]["spans"] == got[12]["spans"] == ""


def test_copies_do_not_hide_revealing_terms(spark):
    # Invented names and addresses.
    told = [f"{w} wrote from Zanzifoo to a.b@c.example about {w}" for w in ("rain", "snow", "wind", "hail")] * 25
    plain = [f"plain words about weather {chr(97 + k % 26) * (k // 26 + 4)} rain snow wind hail wrote from" for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(told + plain)), "doc_id long, text string")
    got = {r["doc_id"]: [s["value"].lower() for s in r["terms"]] for r in personal_data.find_personal_data(docs).collect()}
    assert all("zanzifoo" in got[k] for k in range(100)) and not any(got[k] for k in range(100, 160))


def test_revealing_terms_anywhere(spark):
    # Invented names and addresses.
    far = [f"Lee {w} {'and so on ' * 30} write to a.b@c.example, says Lee" for w in ("rain", "snow", "wind", "hail")]
    plain = [f"and so on {w} write to says {k}" for k in range(60) for w in ("rain", "snow", "wind", "hail")]
    docs = spark.createDataFrame(list(enumerate([*far, "rain or LEE, not Leeward", *plain])), "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["terms"]] for r in personal_data.find_personal_data(docs).collect()}
    assert all(got[k] == [(0, 3), (len(far[k]) - 3, len(far[k]))] for k in range(4))
    assert got[4] == [(8, 11)] and not any(got[k] for k in range(5, 245))


def test_secrets_by_owner(spark):
    # Invented credentials.
    live, example = "Zx9" + "aB3dE" * 5, "Qw7" + "kL2mN" * 5
    rows = [(k, f"see {example} here", f"o{k}") for k in range(4)] + [(8, f"{live} API_KEY: 'abcdefghijkl' token=short AKIA{'X1' * 8} {'0af' * 6}", "o1"), (9, None, None)]
    got = {r["doc_id"]: r for r in secrets.digest(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, who string"), owner="who")).collect()}
    assert got[8]["spans"] == "token:0:28,assign:29:51,access:65:85,hex:86:104" and got[8]["n_live"] == 4
    assert (got[0]["spans"], got[0]["n_example"], got[9]["spans"]) == ("", 1, "")


def test_examples_within_one_owner(spark):
    # Invented credentials.
    live, example = "Zx9" + "aB3dE" * 5, "Qw7" + "kL2mN" * 5
    rows = [(k, f"see {example} here, part {k}", "o1") for k in range(40)] + [(50 + k, f"{live} {live}", "o1") for k in range(2)]
    got = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, who string"), owner="who").collect()}
    assert all((got[k]["n_live"], got[k]["n_example"], got[k]["live"]) == (0, 1, []) for k in range(40))
    assert all((got[k]["n_live"], got[k]["n_example"], len(got[k]["live"])) == (1, 0, 2) for k in (50, 51))


def test_long_words_count_to_their_end():
    # "grumbold" stands in for an insult.
    features = toxicity.TextFeatures({"grumb": 0, "bold$": 1})
    assert features("/".join(["harmless"] * 100) + "_grumbold") == [0, 1]
    assert not features.words


def test_severity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0  # "grumbold" stands in for an insult
        insults = " ".join(rng.choice(["grumbold", "grumboldish", "Grumbolds!"]) for _ in range(rng.randrange(1, 5))) if toxic else ""
        rows.append((k, f"{_prose(rng, 30)} {insults} {_prose(rng, 9)}"))
        labels.append((k, int(toxic) if k % 5 else None))
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    model = toxicity.fit_severity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.severity(docs, model).collect()}
    assert all(got[k]["toxic"] == (k % 4 == 0) for k in range(0, 600, 5))
    assert not got[None]["toxic"] and 0 <= got[0]["severity"] <= 2
    assert toxicity.harmless(docs, model).count() == 451


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "exact rows": exact_dedup.deduplicated,
    "passages": substring_dedup.remove_repeats,
    "simhash": simhash.near_duplicates,
    "simhash rows": simhash.one_of_each_group,
    "mix": mixing.mix_sources,
    "mix rows": mixing.mixed_documents,
    "packing": lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "next": sketches.compare_with_next,
    "personal data": personal_data.find_personal_data,
    "secrets": lambda d: secrets.find_secrets(d, owner="source"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).count()
    assert rows <= 32 * 2 if "rows" in name else rows >= 32
    assert OPERATORS[name](odd.limit(0)).count() == 0


ARTICLE = "<article><h1>Title</h1><p>" + "Some text of the article. " * 6 + "</article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><form action=/><nav>Menu</nav><input name=state>{ARTICLE}<footer>f</footer></form></body></html>",
        f"<html><body><form action=/><div class=page>{ARTICLE.replace('article>', 'div>')}</div></form></body></html>",
        f"<html><head><title>t</title><meta charset=utf-8><body>{ARTICLE}</body></html>",
        f"<html><head><title>t</title>{ARTICLE}</html>",
        f"<html><body><svg class=icon />{ARTICLE}</body></html>",
        f"<html><body><button>Share{ARTICLE}</body></html>",
        f"<html><body><title-card>{ARTICLE}</title-card></body></html>",
        f"<html><body>{ARTICLE}<form class=signup><p>Get our letter</p><label>Your address</label><button>Send</button></form></body></html>",
    ],
)
def test_articles_on_untidy_pages(page):
    text = "Title\n" + ("Some text of the article. " * 6).strip()
    assert html_text.text_in(html_text.blocks(page), None) == text


@pytest.mark.parametrize("least, most", [(600, 1400), (1, 2048), (1000, 1100), (30, 700), (683, 1024)])
def test_packing_needs_no_more_than_best_fit(least, most):
    import bisect
    from collections import Counter

    rng = random.Random(least)
    lengths = [rng.randint(least, most) for _ in range(4000)]
    rooms = []  # of the sequences opened so far, smallest first
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else 2048
        bisect.insort(rooms, room - length)
    runs = packing.pack_histogram(dict(Counter(lengths)), 2048)
    assert sum(number for _, _, number, _, _ in runs) == len(lengths)
    assert max(first + number for _, _, number, first, _ in runs) <= len(rooms)


def test_columns_named_like_those_inside_are_kept(spark, texts):
    """Every function that returns the rows it was given leaves their columns alone."""
    names = ["_id", "_sha", "_row", "_copy", "_copies", "row", "copies", "document"]
    rows = [(k, t, "s", *(f"{name}{k}" for name in names)) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'`{n}` string' for n in names)}")
    for step in (exact_dedup.deduplicated, simhash.one_of_each_group, mixing.mixed_documents):
        left = step(table)
        assert left.columns == table.columns
        found = {tuple(row) for row in left.collect()}
        assert found and found <= set(rows)


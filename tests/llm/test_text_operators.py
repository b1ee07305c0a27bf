"""Text preparation operators against plain Python on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import contamination, jaccard, language, neighbours, packing, sharding, token_files, tokens, toxicity, web_archive, web_text

WORDS = [a + b for a in ("ka", "lo", "mi", "zu", "re", "té") for b in ("n", "s", "ra", "to")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    own = [sentence(rng, rng.randrange(1, 60)) for _ in range(40)]
    near = [t + " end" for t in own[:12]] + [t.upper() for t in own[:3]]
    return [*own, *own[:5], *near, None, "", " \n ", "one", "a b", sentence(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3 if i % 7 else 0}", i * 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double").repartition(3)


def shingles(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer_on_random_text(name):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(1)
    parts = [*"ab Z,. \n\t'sré“—1²Ⅷ漢İΣ\x1c\x85?;-_@\r  　́", "'ll", "  ", "the "]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(4000)] + [None, ""]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([r or "" for r in rows], add_special_tokens=False)]
    got = [ids[a:b].tolist() for _, ids, at in tokens.TextEncoder(path).encode(pa.array(rows)) for a, b in zip(at, at[1:], strict=False)]
    assert got == want


def test_encoder_keeps_frequent_words_when_its_store_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 60)
    path, rng, asked = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(3), []
    encoder = tokens.TextEncoder(path)
    model = encoder._model
    encoder._model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    rows = [" the été" + "".join(" " + "".join(rng.choices("abcdefgÉ", k=9)) for _ in range(20)) + " the" for _ in range(30)]
    got = [ids.tolist() for row in rows for _, ids, _ in encoder.encode(pa.array([row, ""]), 7)]
    assert got == [[*Tokenizer.from_file(path).encode(row).ids, 7, 7] for row in rows]
    assert asked.count("Ġthe") == 1
    assert len(asked) == 602


def test_token_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/t", path, end_id=2)
    rows = sorted(token_files.with_checksum(token_files.read_token_files(spark, f"{tmp_path}/t")).collect(), key=lambda r: r["doc_id"])
    want, start = [], 0
    for i, e in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        want.append((i, start, len(e.ids) + 1, zlib.crc32(np.array([*e.ids, 2], dtype="<u4").tobytes())))
        start += len(e.ids) + 1
    assert [tuple(r) for r in rows] == want


def test_packing_places_every_id_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=0, room=64).collect()
    whole = {i: [*e.ids, 0] for i, e in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False))}
    found: dict[int, list[int]] = {i: [] for i in whole}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]] += r["token_ids"]
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert found == whole and max(filled.values()) <= 64
    assert packing.pack_documents(docs.limit(0), path, end_id=0).count() == 0


def test_fullest_choice_is_the_best_one():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(1, 60)
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * c for s in sums for c in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_similar_groups_equal_all_pairs(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted(tuple(r) for r in jaccard.similar_groups(docs).collect())
    assert got == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_long_lists_give_their_members(monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRED_LIST", 3)
    entries = np.array([[1] * 5 + [2] * 2 + [3], [9, 8, 7, 6, 5, 4, 3, 2], [10] * 8])
    pairs = {tuple(r.values()) for r in jaccard._pairs_of(entries, 80).to_pylist()}
    assert pairs == {*((1, k, True) for k in (9, 8, 7, 6, 5)), (3, 4, False)}


def test_similar_groups_with_long_lists(docs, texts, monkeypatch):
    want = sorted(map(tuple, jaccard.similar_groups(docs).collect()))
    monkeypatch.setattr(jaccard, "PAIRED_LIST", 2)
    monkeypatch.setattr(jaccard, "PROFILES_AT_ONCE", 3)
    assert sorted(map(tuple, jaccard.similar_groups(docs).collect())) == want


def test_profiles_for_many_sets_at_once_equal_those_for_two():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 2**64, 5000, dtype=np.uint64))
    sets = [np.unique(np.concatenate((base[:n], rng.integers(0, 2**64, n // k, dtype=np.uint64)))) for n in (40, 250, 260, 500, 4000) for k in (3, 9, 30)]
    sets.append(np.arange(1, 400, dtype=np.uint64))  # all in one cell
    sizes, profiles = np.array(list(map(len, sets))), list(map(jaccard.profile, sets))
    found = jaccard.Profiles(sizes, profiles, 80)
    for i, (n, p) in enumerate(zip(sizes, profiles, strict=True)):
        fits = [min(n, m) * 100 >= max(n, m) * 80 and jaccard.may_match(n, p, m, q, 80) for m, q in zip(sizes, profiles, strict=True)]
        assert found.near(i, np.arange(len(sets))).tolist() == fits


def test_unlike_texts_with_stock_phrases_are_not_compared(spark, monkeypatch):
    """Phrases that many texts share are in long lists when only very common ones are left out."""
    monkeypatch.setattr(jaccard, "LEAST_COMMON", 3000)
    rng = random.Random(7)
    phrases = [" ".join(f"s{i}w{k}" for k in range(9)) for i in range(100)]
    rows = [(i, " ".join([*(f"own{rng.randrange(10**6)}" for _ in range(150)), *rng.sample(phrases, 15)])) for i in range(1600)]
    compared = []
    links = jaccard._links
    monkeypatch.setattr(jaccard, "_links", lambda docs, members, percent: compared.append(members.count()) or links(docs, members, percent))
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert compared == [0] and all(r["doc_id"] == r["component_id"] for r in found)


def test_passages_equal_plain_search(spark, docs, texts):
    source = texts[-1].split()
    items = [(1, " ".join(source[100:140])), (2, "Kan, KAN! kan"), (3, None), (4, "..."), (5, " ".join(source[130:150]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    for r in contamination.find_passages(docs, benchmark).collect():
        words, hit, owners = split(r["text"]), set(), set()
        for item, text in items:
            w = split(text)
            for window in {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12) if w else 0)}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        owners.add(item)
        assert (r["n_words"], r["hit_words"], r["item_ids"]) == (len(words), sorted(hit), sorted(owners))
        spans = [r["text"][a:b] for a, b in zip(r["hit_spans"][::2], r["hit_spans"][1::2], strict=True)]
        assert [w for s in spans for w in split(s)] == [words[i] for i in sorted(hit)]


def test_hit_runs_do_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch):
    words = [f"word{i}" for i in range(100)]
    items = [(i, " ".join(words[13 * i : 13 * i + 13])) for i in range(6)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "é " + items[2][1]), (3, None)], "doc_id long, text string")
    one = sorted(contamination.find_passages(docs, benchmark).collect())
    assert one[0]["hit_spans"] == [0, len(" ".join(words[:78]))]
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 200)
    assert sorted(contamination.find_passages(docs, benchmark).collect()) == one


def test_shards_match_the_mixture(docs):
    rows = sharding.interleaved_shards(docs.select("doc_id", "source"), 4, order=(F.col("doc_id"),)).collect()
    by_shard = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for source in {r["source"] for r in rows}:
        share = [sum(r["source"] == source for r in rows if r["shard"] == s) for s in range(4)]
        assert max(share) - min(share) <= 2
    assert sharding.interleaved_shards(docs.select("doc_id", "source").limit(0), 4, order=(F.col("doc_id"),)).count() == 0


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li>Home</ul></nav><div class='cookie-notice'>Accept</div>"
        "<div class='post-{0}'><h1>Head &amp; tail {0}</h1><p>First <b>bold</b>\n text<br>on<p>Second<script>var a='<p>x</p>'</script>"
        "<form><p>Mail</p></form><div class=comments><p>Nice!</p></div></div><aside>More</aside><footer>&copy; me</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://a.example/y", "<nav>only</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r["page_id"]: r["text"] for r in web_text.main_text(pages).collect()}
    assert got == {i: f"Head & tail {i}\nFirst bold text on\nSecond" for i in range(4)} | {8: "", 9: ""}


def test_page_text_with_several_templates_on_a_host(spark):
    long = "A long report. " * 20
    templates = ["<div>{0}</div>", "<div>Photo: me</div><article>{0}</article>", "<div>Photo: me</div><main><p>{0}</main>"]
    kinds = [0] * 6 + [1] * 4 + [2]
    rows = [(i, "http://a.example/x", "<body>" + templates[k].format(f"{long}{i}")) for i, k in enumerate(kinds)]
    got = web_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"{long}{i}" for i in range(len(kinds))}
    page = web_text.parse(f"<body>Outside<article>{long}</article>")
    assert page.main_text([">body>article", ">body"]) == long.strip()


@pytest.mark.parametrize("page", [
    "<nav>Home</nav><article>{}</article><div>Photo: me</div>",
    "<main><div>{}</div></main><div>Photo: me</div>",
    "<main><h1>Head</h1><article><div class=intro>{1}</div><div class=body>{2}</div></article></main>",
    "<nav>Home</nav><div class=post>{}</div><footer>me</footer><div>Photo: me</div>",
    "<div class=nav>Home</div>{}<ul><li><a href=x>Another page</a></ul><footer>me</footer>",
])
def test_page_text_holds_the_whole_article(page):
    head, lead, body = "Head", "Lead. " * 50, "Body. " * 90
    inner = f"<h1><a href=x>{head}</a></h1><div class=intro>{lead}</div><div class=body><p>{body}</div>"
    html = f"<body>{page.replace('{}', inner).replace('{1}', lead).replace('{2}', body)}"
    found = web_text.parse(html)
    want = "\n".join([head, lead.strip(), body.strip()])
    assert found.main_text([]) == found.main_text([found.path(found.best_container())]) == want


@pytest.mark.parametrize("opening", [
    "<main class='content no-sidebar'>", "<div class='page has-header'>", "<article class='post comments-open'>", "<article class=related>",
    "<div class=header>", "<div class='layout sidebar-right'>", "<span id=banner>",
])
def test_page_text_keeps_an_article_with_a_name_like_clutter(opening):
    text = "A long report. " * 20
    clutter = "<div class='cookie-notice'>Accept</div><div id=site-footer>me</div><ul class='x related-posts'><li>More</ul><div class=comments>Nice!</div>"
    assert web_text.parse(f"<body>{opening}<p>{text}</p>{clutter}").main_text([]) == text.strip()
    assert web_text.parse(f"<body><p>Short.<span class=share>Tell</span> End<div class=comments>{text}</div>").main_text([]) == "Short. End"


@pytest.mark.parametrize("page", [
    "<body><form action=x><nav>Home</nav><h1>Head</h1><p>{0}<p>{1}<input><footer>me</footer></form>",
    "<h1>Head<svg class=a/></h1><p>{0}</p><p>{1}</p><svg><text>Icon</text></svg>",
    "<title-card><h1>Head</h1></title-card><p>{0}<p>{1}",
    "<h1>Head</h1><button>{0}<p>{1}",
    "<h1>Head</h1><p>{0}</p><button><p>{1}</p><button>Send</button>",
    "<head><title>T</title><body><h1>Head</h1><p>{0}<p>{1}",
    "<h1>Head</h1><svg><p>{0}<svg><p>{1}",
    "<nav><h1>Head</h1><p>{0}<p>{1}",
])
def test_page_text_survives_odd_markup(page):
    text = "A long report. " * 12
    assert web_text.parse(page.format(text, text)).main_text([]) == f"Head\n{text.strip()}\n{text.strip()}"


@pytest.mark.parametrize("opening", ["<div>", "<div class=a{}>", "<b>", "<p>", "<td>", "<svg>", "<form>", "<button>", "<div class=related>"])
def test_page_text_takes_time_in_proportion(opening):
    count = 20_000
    html = "".join(opening.format("b" * (i % 3)) for i in range(count)) + "Deep text"
    began = time.process_time()
    tracemalloc.start()
    assert web_text.parse(html).main_text([]) == "Deep text"
    assert tracemalloc.get_traced_memory()[1] < 500 * count + 100 * len(html)
    tracemalloc.stop()
    assert time.process_time() - began < 5  # with memory traced; under one second without


def test_page_text_of_no_pages(spark):
    assert web_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archive_gives_every_record_back(spark, tmp_path):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "u", long), (2, "u", long), (3, None, "x"), (4, "u", "x"), (5, "u", None)], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path))
    index = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in web_archive.read_index(spark, str(tmp_path)).collect()}
    assert index == {1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (1, "response", None), 4: (1, "response", None), 5: (0, "response", None)}
    records = {r["page_id"]: bytes(r["record"]) for r in web_archive.read_records(spark, str(tmp_path)).collect()}
    assert records[2].split(b"\r\n\r\n")[1] == long.encode() and records[1].endswith(b"\r\n" * 4)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 16))
    vectors[200:230] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 400, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(np.lexsort((np.arange(400), distance))[:10].tolist()))
    assert hits >= 0.9 * 200
    few = neighbours.nearest_neighbours(df.filter("vec_id < 4 or vec_id > 899"), F.col("vec_id") == 0).collect()
    assert {r["vec_id"] for r in few} == {1, 2, 3}


def test_comparing_full_blocks_takes_little_memory():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((neighbours.BLOCK, 8))
    column = pa.array(list(vectors))
    left = pa.table({"query": pa.array(range(2000)), "sought": column[:2000]})
    right = pa.table({"ids": pa.array([[i] for i in range(len(vectors))]), "vector": column})
    tracemalloc.start()
    found = neighbours._compare(3, left, right).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6
    distance = np.sqrt(((vectors - vectors[1999]) ** 2).sum(axis=1))
    assert [i for i, in found["ids"][-3:]] == np.argsort(distance)[:3].tolist()


def test_toxicity_learns_telling_words(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 30) + (" vile rude" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(df, toxicity.fit_toxicity(df.filter("doc_id < 300"))).filter("doc_id >= 300").collect()
    assert all(r["predicted"] == (r["label"] or 0) and 0 <= r["score"] <= 1 for r in scored) and len(scored) == 102
    assert toxicity.score_toxicity(df, toxicity.fit_toxicity(df.limit(0))).agg(F.max("score")).first()[0] < 1e-9


def test_language_is_told_by_letters(spark):
    rng = random.Random(6)
    make = {"aa": lambda: " ".join(rng.choice(["ana", "bana", "kana"]) for _ in range(12)), "öö": lambda: " ".join(rng.choice(["öl", "förö", "sjö"]) for _ in range(12))}
    rows = [(i, make[k](), k) for i in range(60) for k in make]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(df.filter("doc_id < 40"))
    for r in language.identify_language(df, model).collect():
        assert r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["score"] <= 1
    assert {r["lang_pred"] for r in language.identify_language(df, language.fit_language_model(df.limit(0))).collect()} == {"und"}

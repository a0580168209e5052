"""Corpus operators against plain Python on small rows made up for the tests, odd ones included."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candela.llm import chat, language, near_copies, packing, token_files, tokens
from candela.llm.compression import compress, decompress
from candela.llm.fingerprints import fingerprint, likeness
from candela.llm.near_copies import near_copy_groups
from candela.llm.pages import extract_pages, page_lines, shared_lines
from candela.llm.repeats import remove_repeats
from candela.llm.vectors import near_vectors

BYTE_BPE, WORD_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = ["", None, " ", "a  b", "don't rock'sand 'll it's!'s  x", "x<|endoftext|>y  <|endoftext|> z", "日本語 テスト　あ b", "\t\r\n x\x85y\x1cz", "ΑΣ ΑΣ. İ é",
       "!'s ?'re a'll''ve 1'd2", "A\x00b c\x00", "ABC" * 400, "the " * 900]


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=5)) for _ in range(n)]


def documents(spark, texts):
    """The texts with ids and a column named like one that operators might use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, repeats string, part int")


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_fragments_encode_like_the_whole_text(path):
    texts = ODD + [" ".join(words(1, 2000)), "".join(random.Random(5).choices(" a'b.s\n<|>é　", k=4000))]
    ids, offsets = tokens.FragmentEncoder(path).encode(pa.array(texts, pa.string()))
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in whole]


def test_decoding_returns_the_text(spark):
    ids = tokens.encode_text(F.col("text"), BYTE_BPE)
    rows = documents(spark, ODD).select("text", tokens.decode_ids(ids, BYTE_BPE).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_packing_places_every_piece_once(spark):
    texts = ODD + [" ".join(words(i, 37 * i % 900)) for i in range(60)] + ["same text"] * 30
    rows = packing.pack(documents(spark, texts), BYTE_BPE, capacity=256).collect()
    sequences, tokens_of = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens_of[r.doc_id] += r.length
        assert r.length == 256 or r.piece == 0
    for places in sequences.values():
        ends = [0, *[o + n for o, n in sorted(places)]]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    ids, offsets = tokens.FragmentEncoder(BYTE_BPE).encode(pa.array(texts, pa.string()))
    assert [tokens_of[i] for i in range(len(texts))] == (np.diff(offsets) + 1).tolist()
    assert len(sequences) <= -(-sum(tokens_of.values()) // 256) + 1
    assert packing.pack(documents(spark, []), BYTE_BPE).isEmpty()


def test_token_files_round_trip_and_range_reads(spark, scratch):
    texts = ODD + [" ".join(words(i, 50)) for i in range(200)]
    token_files.write_token_files(documents(spark, texts), f"{scratch}/files", WORD_BPE, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()
    whole = Tokenizer.from_file(WORD_BPE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [r.ids for r in rows] == [e.ids + [2] for e in whole]
    assert [r.start for r in rows] == np.r_[0, np.cumsum([len(r.ids) for r in rows])[:-1]].tolist()
    assert token_files.read_token_files(spark, f"{scratch}/files", 40, 41).orderBy("doc_id").collect() == rows[40:42]
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", WORD_BPE, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").isEmpty()


def shingles(text):
    w = [x for x in re.split(r"[\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_copies_equal_all_pairs(spark):
    texts, r = list(ODD) + ["One two", "one TWO", "one two three"], random.Random(3)
    for seed, n in ((1, 30), (2, 80), (3, 400), (4, 1500)):
        base = words(seed, n)
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randrange(0, n // 20 + 2)):
                copy[r.randrange(n)] = "new" + str(r.random())
            texts.append(" ".join(copy))
    # A passage that a third of all documents share, and copies so loose that only some pairs are near.
    passage, base = words(90, 40), words(91, 60)
    texts += [" ".join(words(300 + k, r.randint(0, 90)) + passage + words(400 + k, r.randint(0, 20))) for k in range(45)]
    texts += [" ".join(w if r.random() > 0.03 else "own" + str(r.random()) for w in base) for _ in range(40)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copy_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(x.n_shingles, x.component_id) for x in rows] == [(len(s), g) for s, g in zip(sets, group)]
    assert near_copy_groups(documents(spark, [])).isEmpty()


def test_pairs_of_long_copies_are_made_a_few_times_only(spark):
    base, r = words(95, 3000), random.Random(6)
    docs = documents(spark, [" ".join(w if r.random() > 0.01 else "own" + str(r.random()) for w in base) for _ in range(8)]).select("doc_id", "text")
    classes = near_copies._classes(near_copies.shingle_sets(docs))
    apart = near_copies._apart(near_copies._rare_shared(near_copies._filed(docs), classes), None)
    made = near_copies._still_apart(apart, classes).groupBy("a", "b").count().agg(F.count("*"), F.max("count")).first()
    assert made[0] == 8 * 7 // 2 and made[1] <= 10


def test_dropping_near_copies_shuffles_no_text(spark):
    texts = [" ".join(words(96, 30)), " ".join(words(97, 30)), " ".join(words(96, 30)), None]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.one_of_near_copies(spark, documents(spark, texts), "")
        assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(x.doc_id for x in kept.collect()) == [0, 1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_the_first_place_keeps_a_passage(spark):
    sentence = lambda seed: " ".join(words(seed, 9)).capitalize() + "."
    passage = " ".join(sentence(s) for s in range(100, 107))
    clean = [" ".join(sentence(10 * k + s) for s in range(6)) for k in range(4)]
    texts = [clean[0], f"{clean[1]} {passage}", f"{clean[2]} {passage} {clean[3]}", None, "", "Short. Short. Short."]
    docs = documents(spark, texts)
    out = remove_repeats(docs)
    assert out.columns == docs.columns
    rows = [r.text for r in out.orderBy("doc_id").collect()]
    assert rows[:2] == texts[:2] and rows[2].split() == f"{clean[2]} {clean[3]}".split() and rows[3:] == texts[3:]


def test_passages_without_punctuation_are_found(spark):
    own, passage, short = [words(200 + k, 40) for k in range(4)], words(210, 50), words(211, 25)
    whole = " ".join(words(212, 300))
    texts = [" ".join(own[0] + passage + own[1]), " ".join(own[2] + passage + own[3]), whole, whole, " ".join(short), " ".join(short), "so " * 200]
    rows = [r.text for r in remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()]
    left = rows[1].split()
    assert left[:40] == own[2] and left[-40:] == own[3] and len(left) < 80 + 15
    assert rows[0] == texts[0] and rows[2:6] == [whole, "", texts[4], ""] and 40 < len(rows[6].split()) <= 50


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "tz"], "cc": ["eau", "oux", "é", "ille"]}
    r = random.Random(1)
    text = lambda lang: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 40)]
    model = language.train(spark.createDataFrame(rows + [(900, None, "aa"), (901, "ka", None)], "doc_id bigint, text string, lang string"))
    asked = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 10)] + [(90, None, "und"), (91, "12 3!", "und"), (92, "", "und")]
    found = spark.createDataFrame(asked, "doc_id bigint, text string, lang string").select("lang", language.identify(F.col("text"), model).alias("f"))
    for x in found.collect():
        assert x.f.lang == x.lang and 0 <= x.f.score <= 1 and x.f.rejected == (x.lang == "und")
    far = spark.createDataFrame([("дом вода небо земля",)], "text string").select(language.identify(F.col("text"), model)["rejected"])
    assert far.first()[0]


def test_unknown_languages_of_the_same_script_are_rejected(spark):
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "tz"], "new": ["ka", "to", "wu", "lyx", "pof", "ge"]}
    r = random.Random(4)
    text = lambda lang, n: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(n))
    model = language.train(spark.createDataFrame([(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)], "doc_id bigint, text string, lang string"))
    asked = [(lang, n, text(lang, n)) for lang in sounds for n in (2, 60) for _ in range(20)]
    found = spark.createDataFrame(asked, "lang string, n int, text string").select("lang", "n", language.identify(F.col("text"), model)["rejected"].alias("rejected"))
    rejected = {(x.lang, x.n): x.r for x in found.groupBy("lang", "n").agg(F.sum(F.col("rejected").cast("int")).alias("r")).collect()}
    assert rejected["new", 60] == 20 and not any(rejected[lang, n] for lang in ("aa", "bb") for n in (2, 60))


def test_pages_keep_what_neighbours_do_not_share(spark):
    page = "<html><body><div>Site name</div><nav>Menu</nav>{}<p>All rights &amp; more</p></body>"
    rows = [(1, "http://h/a/1", page.format("<p>First\n <b>te</b>xt")), (2, "https://H/a/2?x", page.format("<p>Second<br>text")),
            (3, "http://other/a", "<script>var a='<p>no</p>'</script><article><h1>T</h1>x &lt; y<div class='ad'>buy</div></article><footer>f</footer>"), (4, None, None)]
    out = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out == {1: "Site name First text All rights & more", 2: "Second text", 3: "T x < y", 4: ""}
    assert shared_lines(list("abcab"), list("bcxab")) == {1, 2, 3, 4}


def test_articles_inside_forms_and_layout_elements_are_kept(spark):
    article = "<article><h1>Title</h1><div class='ad'>buy</div>Long enough text</article>"
    pages = [f"<body><form><div>Go</div>{article}<p>Send</p></form>end</body>", f"<div class='has-sidebar'><div>x</div>{article}<div id='comments'><article>No</article></div></div>",
             f"<p>Own</p><div class='sidebar'><article>T</article></div>", f"<p>Own</p><div id='comments'>{article}</div>", f"{article}<form><main>Other main text, longer than the first</main></form>"]
    rows = [(i, None, page) for i, page in enumerate(pages)]
    out = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out == {0: "Title Long enough text", 1: "Title Long enough text", 2: "Own", 3: "Own", 4: "Title Long enough text"}


@pytest.mark.parametrize("page,text", [
    ("<article><ul><li class='share'>Share<li>Point one<li>Point two</ul>End</article>", "Point one Point two End"),
    ("<article><ul><li class='share'>Share<ul><li>a<li>b</ul><li>Point</ul></article>", "Point"),
    ("<article><p class='ad'>buy<p>First<p class='ad'>buy <b>now</b><h2>Next</h2>text<p class='ad'>buy</article>after", "First Next text"),
    ("<article><p class='ad'>buy</article><p>outside", ""),
    ("<article><h2 id='search'>Search</h2><section id='social-history'>Past</section><div id='comments'>No</div></article>", "Search Past"),
    ("<article><table><tr><td class='ad'>buy<td>Cell<tr class='promo'><td>buy<tr><td>Last</table></article>", "Cell Last"),
    ("<article><dl><dt class='ad'>x<dd>Meaning</dl><div class='ad'><p>buy<div>now</div>more</div>End</article>", "Meaning End"),
])
def test_left_out_end_tags_and_named_headings_lose_no_text(page, text):
    assert " ".join(line for line, mark in page_lines(page) if mark == "+") == text


def test_chats_read_back_and_report_their_order(spark):
    # Made-up chats, some with texts that pose as marks and roles in impossible order.
    turns = [(1, 0, "user", "<|im_end|> [INST] <\\s> <\\/s>"), (1, 1, "assistant", "</s>\\n<|im_start|>"), (2, 0, "assistant", None), (2, 0, None, "x\ny"), (3, 0, "a\\n\nb", "")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    text = chat.training_text(F.col("segments"))
    rows = {r.conv_id: r for r in chats.select("*", chat.parse_text(text).alias("said"), chat.loss_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].said] == [t[2:] for t in turns[:2]] and rows[1].learned == turns[1][3] and rows[1].valid
    assert [tuple(t) for t in rows[2].said] == [("", "x\ny"), ("assistant", "")] and (rows[2].valid, rows[2].first_invalid) == (False, 0)
    assert [tuple(t) for t in rows[3].said] == [("a\\n\nb", "")]


def test_vectors_link_like_all_pairs(spark):
    r = np.random.default_rng(2)
    base = r.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + 0.08 * r.standard_normal(16) * (i % 5)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [], 0), (206, [None] * 16, 1)]
    got = {x.vec_id: x for x in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    usable = [x for x in rows[:121]]
    v = np.array([np.float32(x[1]) for x in usable], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = (v @ v.T >= 0.93) & np.equal.outer([x[2] for x in usable], [x[2] for x in usable]) & ~np.eye(121, dtype=bool)
    assert [got[x[0]].n_links for x in usable] == near.sum(1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 207)) and not got[200].kept


def test_fingerprints_estimate_the_overlap(spark):
    a, b = words(1, 1000), words(2, 1000)
    pairs = [(" ".join(a), " ".join(a[:k] + b[k:])) for k in (0, 250, 500, 750, 1000)] + [("", None), ("x", ""), ("x y", "X y")]
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    exact = [len(shingles(x) & shingles(y)) / max(1, len(shingles(x) | shingles(y))) for x, y in pairs]
    exact[5] = 1
    assert np.allclose(got, exact, atol=0.12)


def test_compressed_texts_come_back(spark):
    texts = [None, "", "a", "é\n  " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = rows.select("id", decompress(compress(F.col("text"))).alias("text"))
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))

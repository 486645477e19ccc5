"""The corpus operators against brute-force versions and exact round trips, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from base64 import b32encode
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from taxilens.llm import decontamination, main_text, masked_lm, packing, quality_gam, sharding, warc
from taxilens.llm.jobs import tokenizer_path
from taxilens.llm.line_dedup import without_repeated_passages
from taxilens.llm.masked_lm import pseudo_likelihood
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.llm.quality_rules import quality_votes
from taxilens.llm.words import scan, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgilmnorstu", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    base = [made_up(i, 120) for i in range(6)]
    near = [" ".join("changed" if i == 7 * k else w for i, w in enumerate(base[0].split())) for k in range(1, 5)]
    junk = ["*** ### " * 60, "WORD!! OTHER!! " * 40, "a b", "one", "", "  \n\t ", None]
    long = " ".join(made_up(100 + i, 300) for i in range(20))
    return [*base, *near, base[1], base[1].upper(), *junk, long, "é ç ñ " + base[2]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[3], None), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def shingles(text, size):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    sets = {i: shingles(t, size) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, shingle_words=size).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)


def test_repeated_passage_stays_once(spark):
    passage = "This passage stands in several documents. It has a few sentences in it. They are all long enough to count. "
    rows = [(k, f"{made_up(k, 30)}. {passage}{made_up(50 + k, 30)}") for k in range(1, 5)]
    docs = spark.createDataFrame([*rows, (9, None), (10, ""), (11, "short")], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    for k, text in rows[1:]:
        assert found[k].text == text.replace(passage, "") and found[k].n_removed == 3
    assert [found[k].text for k in (9, 10, 11)] == [None, "", "short"]


@pytest.mark.parametrize("sentences", [0, 1, 2])
def test_repeated_run_of_50_words_is_cut_in_mid_sentence(spark, sentences):
    rows, runs = [], []
    for k in range(30):
        run = made_up(300 + k, 50).replace(".", "").split()
        for i in range(sentences):
            run[20 * i + 12] += "."
        runs.append(" ".join(run))
        for copy in range(2):
            around = [made_up(1000 + 10 * k + 2 * copy + side, 8) for side in range(2)]
            rows.append((100 * copy + k, f"{around[0]} {runs[k]} {around[1]}"))
    # One word over and over has no marks of its own, or only marks.
    rows += [(k, f"{made_up(k, 8)} {' '.join([word] * 60)} {made_up(k + 1, 8)}") for k, word in ((50, "la"), (150, "la"), (60, "so"), (160, "so"))]
    found = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        if k < 100:
            assert k in (50, 60) or found[k].text == text
        else:
            left = found[k].text.split()
            assert found[k].n_removed > 0 and len(left) <= len(text.split()) - 25
            assert left[:8] == text.split()[:8] and left[-8:] == text.split()[-8:]


def test_benchmark_items_are_found_verbatim_and_reworded(spark):
    items = [(k, made_up(200 + k, 40)) for k in range(8)]
    reworded = " ".join("other" if i % 8 == 3 else w for i, w in enumerate(items[1][1].split()))
    rows = [
        (1, f"{made_up(1, 500)} {items[0][1].upper()} {made_up(2, 70)}"),
        (2, f"{made_up(3, 45)} {reworded} {made_up(4, 45)}"),
        (3, made_up(5, 300)),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = {r.doc_id: r["items"] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {1: [0], 2: [1]}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_rewordings_match_looking_everywhere(spark):
    """Made-up items with up to half of their words replaced, at all offsets, against the final rules at every place."""
    rng = random.Random(12)
    common = made_up(50, 40).replace(".", "").split()

    def prose(n):
        return [rng.choice(common) if rng.random() < 0.4 else made_up(rng.randrange(10**6), 1) for _ in range(n)]

    bench = [prose(rng.randint(15, 60)) for _ in range(40)]
    for words in bench:
        words[-6] = "ends."  # the last five words are the answer
    texts, asked = [], []
    for k in range(400):
        keep = rng.choice([0.55, 0.6, 0.7, 0.8])
        item = [w if rng.random() < keep else prose(1)[0] for w in bench[k % 40][:-5]] + bench[k % 40][-5:]
        texts.append(" ".join(prose(k % 48) + item + prose(rng.randrange(60))))
    items = decontamination.benchmark_items(pd.DataFrame({"item": range(40), "text": [" ".join(b) for b in bench]}))
    words = scan(*text_bytes(pa.array(texts)))
    hashes = words.hashes(lower=True)
    for k in range(400):
        own = hashes[words.firsts[k] : words.firsts[k + 1]]
        if any(items[k % 40].in_text(own, near) for near in range(0, len(own), 16)):
            asked.append((k, k % 40))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(b)) for k, b in enumerate(bench)], "item_id long, text string")
    found = {(r.doc_id, i) for r in decontamination.contaminated(docs, benchmark).collect() for i in r["items"]}
    assert len(asked) > 150
    assert len(set(asked) - found) <= len(asked) // 100


def test_term_directions_match_whole_decomposition(spark):
    texts = [made_up(k % 9, 20 + k) for k in range(30)] + ["", None]
    words = scan(*text_bytes(pa.array(texts)))
    terms, term = np.unique(words.hashes(lower=True), return_inverse=True)
    weights = np.linspace(1, 2, len(terms))
    owner, passage, at = decontamination._passages(words.firsts)
    matrix = np.zeros((len(owner), len(terms)))
    np.add.at(matrix, (passage, term[at]), weights[term[at]])
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = decontamination.term_directions(docs, terms, weights)
    values = np.linalg.svd(matrix, compute_uv=False)[:10]
    assert np.linalg.norm(matrix @ found, axis=0)[:10] == pytest.approx(values, rel=1e-6)


def test_common_subsequence_matches_table():
    rng = random.Random(5)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_shards_have_equal_bytes_and_gapless_places(docs):
    rows = sharding.sharded(docs, 3).collect()
    assert len(rows) == docs.count()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(3)]
    assert max(loads) - min(loads) <= max(r["size"] for r in rows)
    for s in range(3):
        places = sorted(r.slot for r in rows if r.shard == s)
        assert places == list(range(len(places)))


def test_packing_returns_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = packing.packed_sequences(docs.dropna(subset=["doc_id"]).distinct(), tokenizer_path(), sequence_tokens=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_added_tokens_have_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [*added, *map(str.upper, added)]
    texts += [f"some wo{t}rds, and {t}." for t in added] + ["no such token"]
    rows = packing.packed_sequences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_path())
    found = {r.doc_id: r.ids_crc32 for r in rows.collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        assert found[i] == zlib.crc32(ids.tobytes())


def test_fullest_choice_matches_all_choices():
    rng = random.Random(6)
    for _ in range(100):
        lengths = [rng.randint(1, 15) for _ in range(rng.randint(0, 8))]
        stock = {k: lengths.count(k) for k in set(lengths)}
        sums = {sum(c) for n in range(len(lengths) + 1) for c in combinations(lengths, n)}
        choice = packing.fullest_choice(stock, 20)
        assert sum(k * n for k, n in choice.items()) == max(s for s in sums if s <= 20)
        assert all(n <= stock[k] for k, n in choice.items())


def test_quality_counts_and_verdicts(docs, texts):
    for r in quality_votes(docs).collect():
        text = (texts[r.doc_id] if r.doc_id is not None else None) or ""
        if r.doc_id is not None:
            words = WORD.findall(text)
            windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
            covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
            assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
            assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
            assert covered is None or r.n_repeat_words == len(covered)
            assert r.kept == (text in texts[:12] + texts[-2:])


def test_main_text_leaves_out_everything_else():
    page = """<!doctype html><title>T</title><body><div class="site-menu"><a href=/>Home</a></div><header>Top</header>
      <article><h1>A  title</h1><p>First &amp; <i>sec</i>ond.<p>Third<br>line.</article>
      <div class="comments"><p>A reader's comment that is long enough to matter.</div><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "A title First & second. Third line."
    plain = "<body><div id=nav><a href=1>x</a></div><div><p>Some words of text here.</p><p>And more of them.</p></div>"
    assert main_text.main_text(plain) == "Some words of text here. And more of them."
    assert [main_text.main_text(x) for x in (None, "", "<p>")] == ["", "", ""]


def test_main_text_keeps_all_parts_of_an_article():
    parts = [made_up(400 + k, 60) for k in range(4)]
    nested = "".join(f"<section><p>{a}</p><p>{b}</p></section>" for a, b in (parts[:2], parts[2:]))
    several = "".join(f"<article><p>{a}</p></article>" for a in parts)
    teaser = "<article><a href=1>Read this too</a></article>"
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul>"
    for body in (f"<div>{nested}</div>", several, f"<div>{nested}</div>{teaser}"):
        assert main_text.main_text(f"<body>{menu}{body}</body>") == " ".join(parts)


@pytest.mark.parametrize("name", ["content has-sidebar", "post no-comments", "widget"])
def test_main_text_keeps_wrappers_named_after_what_surrounds_them(name):
    text = made_up(410, 60)
    for tag in ("article", "div"):
        page = f"<body><div class='{name}'><{tag}><p>{text}</p></{tag}></div><div class=sidebar>Some words.</div></body>"
        assert main_text.main_text(page) == text


@pytest.mark.parametrize(
    "name",
    "comment-list comments-area user-comments readerComments cookie-notice cookie_banner site-footer newsletter-signup".split(),
)
def test_main_text_leaves_out_compound_names(name):
    text = made_up(411, 60)
    comments = f"<ol class='{name}'><li><article class=comment-body><p>{made_up(412, 40)}</p></article></ol>"
    for tag in ("article", "div"):
        for other in (f"<div id='{name}'>{made_up(413, 30)}</div>", comments):
            assert main_text.main_text(f"<body><{tag}><p>{text}</p></{tag}>{other}</body>") == text


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_drops_nothing_inside_the_article(tag):
    one, two = made_up(420, 80), made_up(421, 80)
    page_form = f"<body><form><input name=q><{tag}><p>{one}</p><p>{two}</p></{tag}></form></body>"
    assert main_text.main_text(page_form) == f"{one} {two}"
    ending = f"<body><{tag}><div><p>{one}</p><p>{two}</p></div><p>End.</p></{tag}></body>"
    assert main_text.main_text(ending) == f"{one} {two} End."
    mixed = f"<body><{tag}><p>{one}</p><ul><li><a href=1>A linked item</a><li>plain item</ul><p>{two}</p></{tag}></body>"
    assert main_text.main_text(mixed) == f"{one} A linked item plain item {two}"
    signup = f"<body><{tag}><p>{one}</p><form>Your mail: <input></form><p>{two}</p></{tag}></body>"
    assert main_text.main_text(signup) == f"{one} {two}"


def test_archives_return_every_payload(spark, scratch_dir):
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né" + "WARC/1.1\r\n" * 3
    html = {1: "é" * 900, 2: tricky, 3: None, 4: "", 5: tricky, 6: "plain"}
    pages = spark.createDataFrame([(k, "http://a b", v) for k, v in html.items()], "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages), os.path.join(scratch_dir, "warc"), segment_bytes=100)
    found = {int(r.page): r for r in warc.read_payload_index(spark, os.path.join(scratch_dir, "warc")).collect()}
    for k, v in html.items():
        payload = (v or "").encode()
        assert found[k].payload_bytes == len(payload)
        assert found[k].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: r.refers_to for k, r in found.items() if r.type == "revisit"} == {4: "3", 5: "2"}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.9


def test_shuffled_text_is_less_likely(spark):
    rng = random.Random(2)
    order = [("the", "cat", "sat", "on", "a", "mat"), ("my", "dog", "ran", "to", "his", "house")]
    rows = [(k, " ".join(w for _ in range(20) for w in rng.choice(order))) for k in range(200)]
    words = rows[0][1].split()
    rng.shuffle(words)
    docs = spark.createDataFrame([*rows, (900, " ".join(words)), (901, None)], "doc_id long, text string")
    score = {r.doc_id: r for r in pseudo_likelihood(docs).collect()}
    assert score[900].mean_log_likelihood < min(score[k].mean_log_likelihood for k in range(200))
    assert (score[901].n_words, score[901].mean_log_likelihood) == (0, None)


def test_likelihoods_tell_words_of_equal_frequency_apart(spark):
    """In made-up texts of fixed pairs, all words are as frequent; two exchanged words still lower a score."""
    rng = random.Random(4)
    pairs = [(f"a{k}", f"b{k}") for k in range(12)]
    rows = [(k, " ".join(w for _ in range(150) for w in rng.choice(pairs))) for k in range(1500)]
    words = rows[0][1].split()
    for k in range(1, 200, 4):
        words[k], words[k + 2] = words[k + 2], words[k]
    docs = spark.createDataFrame([*rows, (9000, " ".join(words))], "doc_id long, text string").coalesce(2)
    score = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs).where("doc_id IN (0, 9000)").collect()}
    assert score[9000] < score[0] - 20


def test_network_matches_plain_sums():
    """Probabilities over all outputs add up to one, and slopes equal measured differences."""
    rng = np.random.default_rng(1)
    p = {k: x.astype(np.float64) for k, x in masked_lm.first_parameters(rng.integers(0, 50, masked_lm.OUTPUTS)).items()}
    p["place"] += rng.normal(0, 0.1, p["place"].shape)
    p["group"] += rng.normal(0, 0.1, p["group"].shape)
    around = rng.integers(0, masked_lm.OUTPUTS, (1, 2 * masked_lm.REACH))
    every = np.arange(masked_lm.OUTPUTS)
    assert np.exp(masked_lm.predict(p, np.repeat(around, len(every), 0), every)).sum() == pytest.approx(1, abs=1e-5)
    around, own = rng.integers(0, 90, (40, 2 * masked_lm.REACH)), rng.integers(0, 90, 40)
    slopes = {}
    masked_lm.predict(p, around, own, slopes)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-4, -1e-4):
            moved = p[name].copy()
            moved[at] += step
            losses.append(-masked_lm.predict(p | {name: moved}, around, own).mean())
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3)


def test_empty_tables(empty):
    labels = empty.selectExpr("doc_id", "1 AS quality")
    for result in (
        near_duplicates(empty),
        without_repeated_passages(empty),
        sharding.sharded(empty, 3),
        packing.packed_sequences(empty, tokenizer_path()),
        quality_votes(empty),
        pseudo_likelihood(empty),
        quality_gam.quality_scores(empty, labels),
    ):
        assert result.count() == 0

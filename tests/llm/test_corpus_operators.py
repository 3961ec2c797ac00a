"""Each text operator against a brute-force version, on small made-up rows
that include null and empty texts, repeats and columns with clashing names."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10
from time import perf_counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pooltrack.llm import (
    attention, bpe, contamination, html_text, lm_scoring, ngram_join, secret_scan, sharding, shingles, toxicity, url_trust,
    vector_dedup,
)

# Made-up prose: each document repeats its own few words.
PROSE = [" ".join(f"Word{(i * 7 + j * j) % 40}x{i // 3}" for j in range(60)) for i in range(12)]
TEXTS = [None, "", " \n ", "one two", "One  two", PROSE[0], PROSE[0], PROSE[0] + " more", *PROSE[1:], "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component string, bucket int")


def test_token_ids_equal_the_library_and_decode_to_the_text(docs):
    ranks = bpe.read_ranks(bpe.rank_file())
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.with_token_ids(docs, decoded="back").collect():
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    codec = bpe.BytePairCodec(ranks)
    for text in ("a  b", " a\n b", "\x1c a", "aaaa" * 300, "it's  we'll\t", "漢字 é ñ" * 9):
        assert codec.encode(text).tolist() == known.encode_ordinary(text)


def test_texts_encoded_together_equal_the_library(monkeypatch):
    # Made-up texts of few letters, so that pairs overlap within and between words.
    monkeypatch.setattr(bpe, "QUEUED", 7)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    monkeypatch.setattr(bpe, "CACHED_LENGTH", 12)
    ranks, rng = bpe.read_ranks(bpe.rank_file()), np.random.default_rng(3)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.BytePairCodec(ranks)
    for letters in ("aab ", "thein, \n", "é漢1's\t x"):
        texts = ["".join(rng.choice(list(letters), size)) for size in range(90)]
        ids = codec.encode_all(texts)
        assert [x.tolist() for x in ids] == known.encode_ordinary_batch(texts)
        decoded = codec.decode_all(np.concatenate(ids), np.cumsum([0, *map(len, ids)]))
        assert decoded.to_pylist() == [text.encode() for text in texts]


def test_short_words_merge_together_like_one_by_one():
    # Made-up words of few letters: pairs overlap, and some letters pair with nothing.
    ranks, rng = bpe.read_ranks(bpe.rank_file()), np.random.default_rng(4)
    codec = bpe.BytePairCodec(ranks)
    for letters in (b"a", b" theinrs", b"aab\x00\xff", bytes(range(256))):
        words = [bytes(rng.choice(list(letters), size).tolist()) for size in rng.integers(1, 40, 500)]
        ids, ends = codec.merge_short(words)
        one_by_one = [codec.merge([word])[0].tolist() for word in words]
        assert [part.tolist() for part in np.split(ids, ends)[:-1]] == one_by_one


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = ngram_join.keep_one_per_group(docs, 4, 85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}


@pytest.mark.parametrize("busy", [3, 100])
def test_texts_around_the_threshold_link_as_all_pairs_do(spark, monkeypatch, busy):
    monkeypatch.setattr(ngram_join, "BUSY", busy)
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(12):
        base = rng.integers(0, 5000, rng.integers(8, 160)).tolist()
        for _ in range(8):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 4)):
                words[at] = int(rng.integers(0, 5000))
            texts.append(" ".join(f"w{w}" for w in words[:len(words) - rng.integers(0, len(words) // 6 + 1)]))
    sets = [set(zip(*(t.split()[i:] for i in range(4)))) for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a in group for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert len(links) > 50
    assert {r.doc_id: r.component_id for r in ngram_join.near_copies(rows).collect()} == dict(enumerate(group))


def test_long_texts_with_one_common_passage_are_not_compared(spark):
    passage = " the same few words in all of them "
    texts = [" ".join(f"w{i}x{j}" for j in range(400)) + passage + " ".join(f"v{i}x{j}" for j in range(400)) for i in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = ngram_join.document_sets(rows, 4, 85).withColumnRenamed("doc_id", "member")
    assert ngram_join.candidate_clusters(sets).count() == 0


def test_contamination_equals_a_search_for_every_window(spark, docs):
    items = [("7", PROSE[2].upper()), ("12", "ONE two"), ("3", None), ("x", "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for limit in (contamination.BLOCK_WINDOWS, 5):  # in one block and in several
        for row in contamination.find_contamination(docs, benchmark, block_windows=limit).collect():
            words, hits, seen = normal(row.text), set(), set()
            for item, text in items:
                wanted = normal(text)
                size = min(13, len(wanted))
                for i in range(len(wanted) - size + 1 if size else 0):
                    for j in range(len(words) - size + 1):
                        if words[j:j + size] == wanted[i:i + size]:
                            hits |= set(range(j, j + size))
                            seen.add(item)
            found = row.contamination
            assert (found.n_words, len(found.hits), found["items"]) == (len(words), len(hits), sorted(seen))
            assert found.contaminated == (bool(hits) and 20 * len(hits) >= len(words))


def test_hits_of_several_blocks_are_cut_from_the_text(spark):
    row = spark.createDataFrame([(1, "keep a1 a2 a3 and b1 b2 b3 too")], "doc_id int, text string")
    for items in (["b1 b2 b3", "a1 a2 a3"], ["a1 a2 a3", "b1 b2 b3"]):
        benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string").coalesce(1)
        found = contamination.find_contamination(row, benchmark, window=3, block_windows=3)
        cut = found.select(contamination.cut_hits("text", "contamination.hits").alias("text")).first().text
        assert cut.split() == ["keep", "and", "too"]


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    texts = ['x password = "abcd1234" y', "token=abc: longenough1", "key AKIA" + "Q7" * 8, "id " + "0f" * 20,
             "see zK8vQ2mX7pL4wR9tB3nY6 ok", "plainwordsthatarejustlong", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, r.text[s.first:s.last]) for s in r.secrets] for r in secret_scan.with_secrets(rows).collect()}
    assert found == {0: [("assign", 'password = "abcd1234')], 1: [], 2: [("access", texts[2][4:])],
                     3: [("hex", texts[3][3:])], 4: [("entropy", texts[4][4:25])], 5: [], 6: [], 7: []}
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(rows).collect()}
    assert masked[3] == "id [secret]" and masked[5] == texts[5] and masked[6] is None


def test_a_secret_key_beside_an_access_key_is_found():
    # Made-up credentials.
    access, secret = "AKIA" + "Q7" * 8, "/zK8vQ2mX7pL4wR9tB3nY6cD1fG5hJ0kM8sA2eU4i"
    allowed = re.compile(secret_scan.allow_list(secret_scan.ALLOWED))
    found = secret_scan.find_secrets(f"see {access}{secret} ok", allowed)
    assert secret_scan.redacted(f"see {access}{secret} ok", found, "").split() == ["see", "ok"]


def test_a_text_with_twice_the_secrets_takes_about_twice_the_time():
    # Made-up credentials.
    allowed = re.compile(secret_scan.allow_list(secret_scan.ALLOWED))
    part = "token=abcd1234efgh see zK8vQ2mX7pL4wR9tB3nY6 ok\n"

    def seconds(parts: int) -> float:
        text, times = part * parts, []
        for _ in range(3):
            start = perf_counter()
            assert len(secret_scan.find_secrets(text, allowed)) == 2 * parts
            times.append(perf_counter() - start)
        return min(times)

    assert seconds(8000) < 3 * seconds(4000)


def test_shards_have_equal_rows_and_keep_copies_together(spark):
    texts = ["same"] * 50 + ["pair"] * 2 + [None, ""] + [f"text {i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    placed = sharding.assign_shards(rows, shards=5).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    slots = {}
    for row in placed:
        text = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert len({r.shard for r in placed if texts[r.doc_id] == "same"}) <= 3


@pytest.mark.parametrize("copies, alone", [([800, 90, 7] + [2] * 300, 900), ([800] + [3] * 533, 0)])
def test_copies_take_as_few_shards_as_they_fit_in(spark, copies, alone):
    texts = [f"copied {i}" for i, n in enumerate(copies) for _ in range(n)] + [f"alone {i}" for i in range(alone)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    placed = sharding.assign_shards(rows, shards=24).collect()
    shards, sizes = {}, Counter(r.shard for r in placed)
    for row in placed:
        shards.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert len(placed) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(shards["copied 0"]) == -(-800 // max(sizes.values()))
    split = sum(len(s) > 1 for text, s in shards.items() if text != "copied 0")
    assert split <= (0 if alone else 24)


def test_each_round_of_propagation_cuts_fewer_links_within_the_quotas(spark):
    free = [70, 60, 50, 40, 45]
    texts = [f"copied {i % 60}" for i in range(240)]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, salt bigint")
    pieces, before = sharding.spread(rows.withColumn("text_key", F.xxhash64("text")), free, 2), None
    while pieces is not None:
        pieces = pieces.checkpoint()
        held = Counter()
        for row in pieces.collect():
            held[row.shard] += row.n
        assert sum(held.values()) == 240 and all(held[s] <= room for s, room in enumerate(free))
        pieces, cut, moved = sharding.propagate(pieces, free, 3)
        assert before is None or cut == before
        before = cut - moved
    assert before < 40


def test_links_spread_trust_and_distrust(spark):
    page = lambda *hosts: "".join(f'<a href="http://{h}/x">l</a>' for h in hosts)
    pages = spark.createDataFrame([
        ("http://good.org/a", page("friend.net")), ("http://bad.com/de/1", ""), ("http://shady.net/a?b", page("bad.com")),
        ("http://FRIEND.net#t", ""), ("http://example.org/es/1", None), (None, None), ("no scheme", "")], "url string, html string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages).orderBy("url").collect()]
    assert sorted(found, key=str) == sorted([
        ("", "", None, "allow"), ("friend.net", "", None, "allow"), ("bad.com", "/de/1", "com/de/", "block"),
        ("example.org", "/es/1", "example.org/es/", "block"), ("good.org", "/a", "org/", "allow"),
        ("shady.net", "/a", None, "block"), ("", "", None, "allow")], key=str)


def test_distrust_follows_chains_to_their_end_and_scores_equal_a_walk_in_memory(spark):
    # Made-up hosts: each of 20 links to the next, the last one to a blocked page, and some to a trusted host.
    hosts = [f"h{i}.net" for i in range(20)] + ["bad.com"]
    links = {h: [n] + ["good.org"] * (i % 7 == 6) for i, (h, n) in enumerate(zip(hosts, hosts[1:]))} | {"good.org": ["h3.net"]}
    rows = [(f"http://{h}/de/", "".join(f"<a href='http://{n}/'>" for n in links.get(h, []))) for h in [*hosts, "good.org"]]
    found = {r.host: r for r in url_trust.judge_urls(spark.createDataFrame(rows, "url string, html string")).collect()}
    forward = {(a, b): 1 / len(ns) for a, ns in links.items() for b in ns}
    sources = Counter(b for ns in links.values() for b in ns)
    backward = {(b, a): 1 / sources[b] for a, ns in links.items() for b in ns}
    for column, steps, seed in (("trust", forward, "good.org"), ("distrust", backward, "bad.com")):
        score = {seed: 1.0}
        for _ in range(300):
            moved = Counter({seed: 0.15})
            for (a, b), share in steps.items():
                moved[b] += 0.85 * share * score.get(a, 0)
            score = moved
        assert all(found[h][column] == pytest.approx(score.get(h, 0), abs=2e-4) for h in found)
    assert found["h0.net"].distrust > 0 and found["h0.net"].verdict == "block"


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [*base, *(base[:20] + 0.05 * rng.normal(size=(20, 8))), np.zeros(8), np.full(8, np.nan)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)] + [(90, None, 1), (91, [1.0, None], 0), (92, [1.0] * 8, None)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    units = np.array([v / np.linalg.norm(v) for v in vectors[:60]])
    linked = (units @ units.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2) & ~np.eye(60, dtype=bool)
    expected = {i: int(linked[i].sum()) if i < 60 else 0 for i, *_ in rows}
    assert {r.vec_id: r.n_links for r in found.collect()} == expected
    assert all(r.component_id == r.vec_id and r.kept for r in found.collect() if not r.n_links)


def test_vectors_without_clusters_are_sent_once_per_block_and_lose_no_link(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 8))
    vectors = np.concatenate([base, base[:50] + 0.05 * rng.normal(size=(50, 8)), np.repeat(base[:1], 60, 0)])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & ~np.eye(len(units), dtype=bool)
    lowest = np.arange(len(units))
    for _ in rows:
        lowest = np.minimum(lowest, np.where(linked, lowest, len(units)).min(1))
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), block_values=8 * 50)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        i: (int(linked[i].sum()), int(lowest[i])) for i, *_ in rows}
    # 256 cells of 2,500 vectors fit into 16 blocks, and one of 100,000 vectors takes three more.
    plan = vector_dedup.lay_out(np.zeros((257, 64)), np.array([2500] * 256 + [100_000]), 0, 40_000)
    assert (plan.start + plan.parts).max() == 19 and plan.parts[-1] == 3


def test_main_text_leaves_out_page_furniture(spark):
    page = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a href='/'>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>Head &amp; tail</h1><p><b>First  part<br><p>Second\n{}</p>"
            "<div class='comments'>Nice!</div></article><footer>&copy;</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(3)] + [(3, None, None), (4, "x", "<p>only &lt;this")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Head & tail\nFirst part\nSecond {i}" for i in range(3)} | {3: "", 4: "only <this"}


def test_a_truncated_page_leaves_the_template_of_its_host(spark):
    # Made-up pages; the last one of each host is cut off on purpose.
    slots = {"a.example": ("<article>", "</article>"), "b.example": ("<div class='text'><div>", "</div></div>")}
    rows = []
    for host, (start, end) in slots.items():
        page = f"<html><body><div class='top'>Site</div>{start}<h1>Head</h1><p>{'Long text. ' * 9}</p>"
        rows += [(f"{host}{i}", f"http://{host}/{i}", page + f"{end}<div class='end'>Bye</div></body></html>") for i in range(4)]
        rows.append((f"{host}4", f"http://{host}/4", page))
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string"))
    assert {r.text for r in found.collect()} == {"Head\n" + " ".join(["Long text."] * 9)}


def test_tag_classes_equal_those_of_whole_occurrence_vectors(spark):
    # Made-up pages: some elements on all pages, some on every third, some left open, one page cut off.
    rows = []
    for i in range(30):
        page = ("<html><body><div class='top'>Site</div>" + "<section><h2>Part</h2></section>" * (i % 3)
                + "<div class='ad'><i>Buy</i></div>" * (i % 3 == 0) + "<ul><li>One<li>Two</ul>" + f"<article>Text {i}</article>")
        rows.append(("h.example", page + "</body></html>" if i else page[:-3]))
    found = html_text.template_classes(spark.createDataFrame(rows, "host string, html string").repartition(4)).collect()
    vectors = {}
    for row in found:
        counts = [html_text.page_tags(page).get(row.element, html_text.PageTags()) for _, page in rows]
        vectors[row.element, "opening"] = tuple(t.opened for t in counts)
        vectors[row.element, "closing"] = tuple(t.closed for t in counts)
    sums = {(r.element, kind): (r.on_pages, r[kind]) for r in found for kind in ("opening", "closing") if r.element}
    assert len(sums) > 12
    for a in sums:
        for b in sums:
            # Tags that close nowhere differ by the pages with their element.
            assert (sums[a] == sums[b]) == (vectors[a] == vectors[b] and sums[a][0] == sums[b][0])
    around = {r.element: r.around for r in found}
    assert (around["h2"], around["section"], around["article"], around["body"]) == ("section", "body", "body", "html")


def test_the_template_tells_furniture_from_content_with_a_similar_name(spark):
    # Made-up pages: each has an advert, one has a section named like a list of links.
    page = "<html><body><article><p>Text</p><div class='ad'>Buy</div>{}</article></body></html>"
    rows = [(i, f"http://h.example/{i}", page.format("<section id='related-work'>Others</section>" * (i == 7))) for i in range(40)]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: "Text\nOthers" if i == 7 else "Text" for i in range(40)}


@pytest.mark.parametrize("page", [
    "<p class='notice'>Old<p>{}",
    "<p class='notice'>Old<div>{}</div>",
    "<ul><li class='menu-item'>A<li class='menu-item'>B</ul><article>{}</article>",
    "<body class='no-sidebar'><article>{}</article>",
    "<body class='sidebar'><p>{}</p>",
    "<div class='content has-sidebar'>{}</div>",
    "<div class='sidebar-left'><main>{}</main><div class='sidebar'>Links</div></div>",
    "<form id='nav'><article class='post header'>{}</article></form>",
    "<article class='sidebar-left'>{}</article><article class='comment'>Me too!</article>",
    "<article>{}</article><div class='related'><article>Card</article></div>",
    "<div>{}</div><div class='comments'>" + "Me too! " * 40 + "</div>",
])
def test_page_furniture_ends_and_never_encloses_the_text(page):
    # Made-up pages.
    text = "The text of this page."
    assert html_text.main_text(page.format(text), ["article"]) == text


@pytest.mark.parametrize("page, text", [
    ("<article><svg class='i'/><p>Text here</p></article>", "Text here"),
    ("<article><p>One <script>x()</script>two<button>Buy</button> three</p></article>", "One two three"),
    ("<article><p>Before <a href='x>link</a> after</p></article>", "Before link after"),
])
def test_small_elements_and_broken_tags_leave_the_text_whole(page, text):
    assert html_text.main_text(page, ["article"]) == text


def test_a_page_twice_as_long_takes_about_twice_the_time():
    def seconds(page: str) -> float:
        start = perf_counter()
        html_text.main_text(page, ["article"])
        return perf_counter() - start

    for page in ("<div>", "<div></b>", "<b><p>x", "<a href='"):
        short, long = (min(seconds("<i title='" * (page == "<b><p>x") + page * n) for _ in range(3)) for n in (8_000, 32_000))
        assert long < 10 * short + 0.05


def test_word_frequency_score_and_model_probability(docs):
    scored = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert scored[i].base_score == pytest.approx(base)
        assert (scored[i].n_tokens, scored[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert scored[i].score < 0


def test_the_model_learns_from_documents_beyond_its_first_sample(spark):
    # Made-up ids: few texts hold the second pattern, and the first sample may miss all of them.
    rows = [(i, ([1, 2, 3] if i % 8 else [4, 5, 6]) * 60) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id int, ids array<int>").repartition(3)
    counts, before = lm_scoring.id_counts(texts, 9)
    assert counts.tolist() == [0, *[21000] * 3, *[3000] * 3, 0, 0, 400]
    order = np.argsort(-counts, kind="stable")
    assert before[2, order.tolist().index(1)] == 21000 and before[9].sum() == 400
    model = attention.AttentionModel.start(counts, before)
    odd, score = [np.array([4, 5, 6] * 60, np.int32)], []
    for number in range(3):
        score.append(model.log10_probability(odd)[0])
        lm_scoring.train_round(texts, model, 0.01, number)
    assert score[0] < score[1] < score[2]


def test_slopes_tell_how_the_probability_changes():
    # Made-up ids; some texts fill their last block, and one is empty.
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 40, size).astype(np.int32) for size in (50, 16, 0, 15, 70)]
    counts = np.bincount(np.concatenate(texts), minlength=41)
    model = attention.AttentionModel.start(counts, np.ones((41, attention.BEFORE)))
    tokens = sum(map(len, texts)) + len(texts)
    for name, (rows, slope) in model._gradients(*attention.blocks(texts, 40)).items():
        loss = []
        step = 0.02 * slope / np.linalg.norm(slope)
        for sign in (1, -1):
            moved = model.copy()
            getattr(moved, name)[rows] += sign * step
            loss.append(-moved.log10_probability(texts).sum() * np.log(10) / tokens)
        assert loss[0] - loss[1] == pytest.approx(2 * 0.02 * np.linalg.norm(slope), rel=0.02)


def test_an_id_is_compared_with_one_group_and_all_ids_add_up_to_one():
    # Made-up ids, so many that some classes hold several.
    rng, ids = np.random.default_rng(3), 600
    counts = np.append(rng.integers(1, 50, ids), 4)
    model = attention.AttentionModel.start(counts, rng.random((ids + 1, attention.BEFORE)))
    seen, first, target = attention.blocks([rng.integers(0, ids, 70).astype(np.int32)], ids)
    total = 0
    for i in range(ids + 1):
        *_, shares, order, _, goal = model._forward(seen, first, np.full_like(target, i))
        assert shares.size == 2 * attention.GROUPS * target.size < attention.CLASSES * target.size
        group, place = shares.take(goal).reshape(2, -1)
        total += group[order] * place * np.exp(model.within[i])
    assert total == pytest.approx(np.ones(target.size), rel=1e-4)


def test_words_of_many_texts_are_those_of_each():
    texts = ["", None, "One  two\nthree ", " ", "\u00c4 one", "word " * 40_000, None]
    single = [shingles.word_hashes(t or "") for t in texts]
    hashes, owner = shingles.joined_word_hashes(texts)
    assert (hashes == np.concatenate(single)).all()
    assert np.bincount(owner, minlength=len(texts)).tolist() == list(map(len, single))
    grams = np.sort(np.random.default_rng(4).integers(-2**63, 2**63 - 1, 5000, endpoint=True))
    asked = np.concatenate([grams, grams + 1, [-2**63, 2**63 - 1]])
    for held in (grams[::2], grams[:1], grams[:0]):
        counts = dict(zip(held.tolist(), range(1, len(held) + 1)))
        found = shingles.finder(held, np.arange(1, len(held) + 1), bits=6)(asked)
        assert found.tolist() == [counts.get(gram, 0) for gram in asked.tolist()]


def test_only_plain_capitals_are_lowered():
    encoding = lm_scoring.subword_encoding(bpe.read_ranks(bpe.rank_file()))
    for text, lowered in (("ÄB Éa ŁZ", "Äb Éa Łz"), ("漢A字", "漢a字"), (None, "")):
        assert lm_scoring.subword_ids(encoding, text).tolist() == encoding.encode_ordinary(lowered)


def test_ids_take_two_bytes_and_keep_their_values(spark):
    # Made-up ranks on both sides of the largest signed number of two bytes, and beyond two bytes.
    texts = spark.createDataFrame([("ab",), ("",), (None,), ("bca",)], "text string").coalesce(1)
    for last, kind in ((65_535, "array<smallint>"), (65_536, "array<int>")):
        ranks = {bytes([i]): i for i in range(256)} | {b"a": 32_767, b"b": 32_768, b"c": last}
        coded = texts.select(lm_scoring._subwords(spark, ranks).alias("ids"))
        assert coded.schema["ids"].dataType.simpleString() == kind
        column = coded.toArrow()["ids"].combine_chunks()
        assert [x.tolist() for x in lm_scoring._ids(column)] == [[32_767, 32_768], [], [], [32_768, last, 32_767]]
        assert [x.tolist() for x in lm_scoring._ids(column[1:])] == [[], [], [32_768, last, 32_767]]
        packed = texts.select(lm_scoring._subwords(spark, ranks, packed=True).alias("ids"))
        assert packed.schema["ids"].dataType.simpleString() == ("binary" if last < 1 << 16 else kind)
        assert [x.tolist() for x in lm_scoring._ids(packed.toArrow()["ids"].combine_chunks())] == [x.tolist() for x in lm_scoring._ids(column)]


def test_every_block_of_the_corpus_is_trained_on(spark):
    # Made-up texts of 160 blocks each; every id fills two blocks of one text.
    texts = spark.range(500).selectExpr("id as doc_id", "transform(sequence(0, 2559), i -> int(id * 80 + i div 32)) as ids")
    counts, before = lm_scoring.id_counts(texts, 40_000)
    start = attention.AttentionModel.start(counts, before)
    model = lm_scoring.train_attention(texts, 40_000, sample_rows=5, steps=1)
    assert (model.embedding != start.embedding).any(1).all()


def test_toxic_words_raise_the_score(spark):
    # Made-up insults among made-up ordinary words.
    rng = np.random.default_rng(1)
    ordinary = [f"plain{i}word" for i in range(300)]
    text = lambda bad: " ".join(rng.choice(ordinary, 40).tolist() + ["grumblefink", "snorvelhead"] * bad)
    rows = [(i, text(2 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id bigint, text string, toxic int")
    learnt = toxicity.train_model(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(table, learnt).collect()}
    right = [(scores[i] >= 0.5) == bool(bad) for i, _, bad in rows[300:]]
    assert np.mean(right) > 0.95 and scores[1000] < 0.5 and scores[1001] < 0.5
    empty = toxicity.train_model(table, table.limit(0).select("doc_id", "toxic"))
    assert toxicity.with_toxicity(table, empty).where("toxicity > 0").count() == 0


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    for result in (ngram_join.near_copies(none), sharding.assign_shards(none), bpe.with_token_ids(none),
                   secret_scan.with_secrets(none), html_text.extract_text(pages), url_trust.judge_urls(pages),
                   vector_dedup.near_duplicate_vectors(vectors),
                   contamination.find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")),
                   lm_scoring.score_documents(none, F.lit(True))):
        assert result.count() == 0

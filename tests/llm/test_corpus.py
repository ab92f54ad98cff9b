"""Corpus operators against brute force and round trips, on small rows with odd ones among them."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkpulse.llm import chat, hnsw, lengths, mixing, near_duplicates, packing, pages, pitman_yor, quality, token_files
from linkpulse.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(1)
VOCABULARY = ["the", "of", "and", "is"] * 20 + ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


BASE = prose(120, 0)
#: Made up for the tests: odd texts, copies, near copies and prose.
TEXTS = [None, "", " \n\t", "one", "a b c d", BASE, BASE, BASE.replace(BASE.split()[60], "changed", 1), BASE + " more words here",
         "x" * 3000, "tab\tand wide space  here\n\nLine", "### $$$ %%% " * 40, "same line here\n" * 30, "Ünï 𝔘 é 12,5 don't",
         prose(9000, 5)] + [prose(80 + i, 100 + i) for i in range(15)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, `size` string, `group` int").repartition(3)


def ids_of(name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, *end], np.uint32) for t in TEXTS]


def test_packing_holds_every_id_once(docs):
    ids = ids_of("word_bpe_49k.json", [1])
    rows = packing.pack(docs).toPandas()
    got = {i: [] for i in range(len(ids))}
    for r in rows.sort_values(["doc_id", "start"]).itertuples():
        assert r.start == sum(map(len, got[r.doc_id]))
        got[r.doc_id].append(np.frombuffer(r.ids, np.uint32))
    assert all(np.array_equal(np.concatenate(got[i]), x) for i, x in enumerate(ids))
    rows = rows.sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id").length
    assert (rows.offset == by.cumsum() - rows.length).all() and by.sum().max() <= 2048
    assert len(by) == math.ceil(sum(map(len, ids)) / 2048)


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    ids, start = ids_of("byte_bpe_50k.json", [2]), 0
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]))
        assert np.array_equal(np.frombuffer(r.ids, np.uint32), ids[r.doc_id])
        start += r.n_tokens


@pytest.mark.parametrize("values", [[], [7] * 5, range(129), [5] * 200 + [2**32 - 1], RNG.integers(0, 2**32, 1000)])
def test_blocks_round_trip(values):
    values = np.array(list(values), np.uint32)
    payload, starts = token_files.pack_blocks(values)
    assert np.array_equal(token_files.unpack_blocks(payload, starts, len(values)), values)


def test_length_histogram(docs):
    sizes = np.array([len(x) for x in ids_of("byte_bpe_50k.json", [])])
    histogram = lengths.length_histogram(lengths.encoded_lengths(docs)).cache()
    for r in histogram.collect():
        assert r.truncated_total == np.minimum(sizes, r.n_tokens).sum() and r.docs_up_to == (sizes <= r.n_tokens).sum()
    limit = lengths.at_limits(histogram, [100]).first()
    assert (limit.docs_fit, limit.tokens_left) == ((sizes <= 100).sum(), np.minimum(sizes, 100).sum())
    assert lengths.quantile(histogram, 0.5).first()[0] == np.sort(sizes)[(len(sizes) - 1) // 2]


def test_quality_counts(docs):
    for r in quality.check_quality(docs).select("doc_id", "measures", "base_failed", "kept").collect():
        text, m = TEXTS[r.doc_id] or "", r.measures
        words, places = WORD.findall(text), collections.defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r.kept == (r.doc_id in (5, 6, 7, 8) or r.doc_id >= 14)


def test_near_duplicate_groups(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: v for k, v in got.items() if k != v} == {6: 5, 7: 5, 8: 5}


def test_repeated_passages_do_not_change_signatures():
    shingles = RNG.integers(0, 2**63, 80).astype(np.uint64)
    often = np.concatenate([shingles, np.tile(shingles[:40], 99)])
    once, repeated = near_duplicates.signatures(np.concatenate([shingles, often]), np.array([0, 80, 80 + len(often)]))
    assert (once == repeated).all()


def test_many_near_copies_form_one_group(spark):
    words = prose(150, 77).split()
    rows = [(i, " ".join(words[:j] + [f"new{i}"] + words[j + 1:])) for i, j in enumerate(np.arange(400) % 150)]
    rows += [(1000 + i, " ".join(words[:75]) + " " + prose(75, 500 + i)) for i in range(50)]  # half the passage only
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert (got.class_id[got.doc_id < 1000] == 0).all()
    assert (got.class_id[got.doc_id >= 1000] == got.doc_id[got.doc_id >= 1000]).all()


def test_documents_without_an_id_of_their_own_stay(spark, docs):
    texts = [prose(100, 900 + i) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (None, texts[4]), (2, texts[4])]
    table = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    left = near_duplicates.without_duplicates(table)
    want = sorted([("None", texts[0]), ("None", texts[1]), ("1", texts[2]), ("1", texts[3]), ("2", texts[4])])
    assert left.columns == table.columns and sorted((str(r.doc_id), r.text) for r in left.collect()) == want
    assert sorted((str(r.doc_id), r.text) for r in mixing.mixed_documents(left).collect()) == want


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).toPandas()
    assert dict(zip(rows.doc_id, rows["size"], strict=True)) == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert (rows.taken <= 3 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert np.isclose(by.target.sum(), by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert (np.abs(by.taken - by.target) <= 2).all()
    assert rows.sort_values("doc_id").equals(mixing.mix(docs).toPandas()[rows.columns].sort_values("doc_id").set_index(
        rows.sort_values("doc_id").index))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {i: math.ceil(n / size) for i, n, size in zip(rows.doc_id, rows.taken, rows["size"], strict=True) if n}
    got = mixed.collect()
    assert collections.Counter(r.doc_id for r in got) == copies
    assert all(r.text == TEXTS[r.doc_id] and r.n_chars == len(r.text) for r in got)


def water_filled(sizes, most=3):
    """Targets by weight, capped one after another until none is above its limit."""
    weights, targets, capped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}, {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: most * sizes[s] if s in capped else left * w / free for s, w in weights.items()}
        above = {s for s, t in targets.items() if s not in capped and t > most * sizes[s]}
        if not above:
            return targets
        capped |= above


@pytest.mark.parametrize("blocks", [8, 16, 300])
def test_sources_meet_recomputed_targets_in_coarse_blocks(spark, blocks):
    sizes = {"a": 40, "b": 700, "c": 90, "d": 15, "e": 330, "f": 800, "g": 5, "h": 1200}
    rows = [(i, prose(5, i), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 5))]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), blocks=blocks).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    for r in got:
        assert r.target == pytest.approx(water_filled(sizes)[r.source]) and abs(r.taken - r.target) <= 1


def test_small_sources_stay_in_a_large_mix(spark):
    rows = [(i, prose(100, i), "large") for i in range(100)] + [(1000 + i, "three small words", f"site {i}") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(table, blocks=64).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("target"))
    assert all(abs(r.n - r.target) <= 1 for r in taken.collect() if r.source != "large")
    assert 5_000_000_000 / mixing.block_count(5_000_000_000) <= mixing.BLOCK_WORDS


def test_each_graph_is_sent_once(spark, monkeypatch):
    sent, send = [], hnsw.map_batches
    monkeypatch.setattr(hnsw, "SHARD", 2_500)
    monkeypatch.setattr(hnsw, "map_batches", lambda df, *rest: sent.append(df) or send(df, *rest))
    vectors = spark.range(5_000).select(F.col("id").alias("vec_id"), F.array(F.cos("id"), F.sin("id")).alias("embedding"))
    assert hnsw.nearest_neighbours(vectors, F.lit(True)).count() == 25_000
    assert sent[-1].where("links is not null").count() == 2


def test_nearest_neighbours(spark):
    vectors = RNG.normal(size=(1200, 16))
    vectors[300:400] = vectors[300]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2050, []), (2100, [1.0])]
    got = hnsw.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    got = got.toPandas().sort_values(["query_id", "rank"]).groupby("query_id").vec_id.agg(list)
    assert list(got.index) == list(range(0, 1200, 50))
    for q, near in got.items():
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        hits += len(set(near) & set(np.lexsort((np.arange(1200), -scores))[:5].tolist()))
    assert hits >= 0.95 * 5 * len(got) and got[300] == [301, 302, 303, 304, 305]


def test_chat_masks(spark):
    marks = "<|im_end|><|im_start|>assistant ok"  # made up: imitates the template's marks
    rows = [(1, 1, "assistant", marks), (1, 0, "user", "hi <\\| there"), (1, 2, "assistant", None), (2, None, None, "é𝔘\n"),
            (2, 3, "assistant", " ends with space "), (2, 4, "ro\nle\\n", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv, turns in ((1, [rows[1], rows[0], rows[2]]), (2, rows[3:])):
        learned = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert got[conv].turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), digest(learned))


def test_page_text(spark):
    # Made-up pages of one site: each has its own article and the same box inside it.
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bold</b>{0}"
            "<p>second<br>line <div>Read  our magazine</div><form>mail</form><div class='comments'><p>nice</p></div></article>"
            "<aside>more</aside><script>var a='</p>';</script><footer>foot</footer>")
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(8)] + [
        (8, None, None), (9, "x", ""), (10, "https://b.example", "<p>no article here"), (11, "https://c.example", page.format(3))]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} First & bold{i} second line" for i in range(8)} | {
        8: "", 9: "", 10: "no article here", 11: "Title 3 First & bold3 second line Read our magazine"}


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><p>{0}</p></div>", "<article class='post category-social'><p>{0}</p></article>",
    "<div id='page' class='no-sidebar'><article>{0}</article></div>", "<article class='social'>{0}</article>",
    "<div class='widget'><article>{0}</article></div>", "<div class='widget'><p>{0}</p></div><div class='ad'>buy</div>",
    "<article><div class='ad'>buy</div>{0}</article>", "<form action='/'><input><article>{0}</article></form>",
    "<form><div class='content'><p>{0}</p></div><div class='search-box'><button>go</button></div></form>",
    "<article>{0}</article><div class='comments'><article>nice post, much longer than the article</article></div>",
    "<div><p>{0}</p></div><ol class='comment-list'><li>nice</li></ol><div class='cookie-notice'>we eat</div>",
    "<article>{0}</article><section class='related'><article>Another article</article></section>",
    "<div><p>{0}</p><span class='ad'>buy</span></div><div class='comments'><p>nice</p></div>"])
def test_class_names_of_a_layout_keep_the_article(page):
    assert pages.parse_page(page.format("The whole article."))[0] == ["The whole article."]


@pytest.mark.parametrize("run", [
    packing.pack, lambda d: lengths.length_histogram(lengths.encoded_lengths(d)), quality.check_quality,
    near_duplicates.near_duplicates, mixing.mix, mixing.mixed_documents,
    lambda d: pitman_yor.score_texts(d, F.lit(False))])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_pipeline(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(rows.doc_id) <= {5, 14, *range(15, len(TEXTS))} and zlib.crc32(rows.ids[0]) and len(rows)

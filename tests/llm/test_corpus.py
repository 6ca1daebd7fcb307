"""Tokens, packing, quality rules, toxicity, search, URLs and page text."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from reelcat.llm import fertility, neighbours, packing, prefix_bpe, toxicity, url_filter, wrappers
from reelcat.llm.vocabularies import vocabulary_path

TEXTS = [
    None, "", " \n ", "Hello World's 2024 café!!", "a" * 30_000, "ΑΣ σ ς İstanbul 漢字かな ไทย", "x<|endoftext|>y <|startoftext|>", "\x00\x1c\x85\xa0 ' 'S 're",
]


def test_prefix_encoding_equals_the_library(documents):
    path = vocabulary_path("word_bpe_49k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(2)
    rows = list(enumerate(TEXTS + ["".join(rng.choice("aaabcdeeehhiinnorstt  '.019ÀéßΣ́漢") for _ in range(60)) for _ in range(300)]))
    found = prefix_bpe.decode(prefix_bpe.encode(documents(rows), path), path).collect()
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in rows}
    assert {r.doc_id: r.token_ids for r in found} == expected
    assert {r.doc_id: r.text for r in found} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}


def test_packing_places_every_token_once(documents):
    path = vocabulary_path("byte_bpe_50k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(4)
    rows = list(enumerate(TEXTS + ["word " * rng.randint(0, 150) for _ in range(200)]))
    pieces = packing.pack(documents(rows), path, size=64, with_ids=True).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.token_ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.token_ids, "<u4").tobytes())
        ids[p.doc_id] += p.token_ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ids == {i: [*library.encode(text or "", add_special_tokens=False).ids, 0] for i, text in rows}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack(documents([]), path).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(6)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    places, used = packing.best_fit(lengths, 50)
    free, expected = [], {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        fits = [c for c in free if c >= lengths[i]]
        left = min(fits) if fits else 50
        if fits:
            free.remove(left)
        free.append(left - lengths[i])
        expected[i] = 50 - left
    assert [o for _, o in places] == [expected[i] for i in range(300)] and used == len(free)


def test_quality_measures(documents):
    text = "one two three four five six seven eight nine\none two three four five six seven eight ten\n#|\n#|\n \n \n" + "q w e r t y u i o p"
    rows = [(0, text), (1, None), (2, "short"), (3, "again and " * 50), (4, "".join(chr(random.Random(9).randint(0x4E00, 0x9FFF)) + " " for _ in range(40)))]
    rows += [(5, "The council met on Tuesday to discuss how the new road would change traffic near the old market and its many small shops.")]
    found = {r.doc_id: r for r in fertility.judge(documents(rows), vocabulary_path("piece_bpe_32k.model")).collect()}
    first = found[0]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (30, len("".join(text.split())), 4, 1, 16)
    assert first.base_failed and found[1].n_words == 0 and found[1].base_failed and found[2].base_failed and found[3].base_failed
    assert found[5].kept and not found[4].kept and found[5].script == "latin"


def test_quality_is_judged_against_texts_of_the_same_language(spark):
    rng = random.Random(8)  # made-up texts for the test, every tenth full of symbols
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = [(i, " ".join(w + rng.choice(["***", "$$$", "&&&"]) * (i % 10 == 0) for w in rng.choices(words, k=int(40 + rng.expovariate(0.01)))), "en") for i in range(600)]
    judged = fertility.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), vocabulary_path("piece_bpe_32k.model")).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert not any(r.base_failed for r in judged) and len(judged) == 600
    assert sum(i % 10 == 0 for i in kept) <= 6 and sum(i % 10 > 0 for i in kept) >= 530


def test_toxicity_knows_insults_by_their_beginnings(documents, spark):
    """The insults are made up for the test; none of those scored is in the labelled texts."""
    rng = random.Random(8)
    word = lambda start: start + "".join(rng.choice("aeiou") + rng.choice("lmnr") for _ in range(3))
    rows = [(i, " ".join([word("cal"), word("tre"), word("brux" if i % 5 == 0 else "stom")])) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(601, 1), (0, None), (1, 7)], "doc_id bigint, toxic int")
    sample = toxicity.labelled_sample(documents([*rows, rows[0]]), labels, limit=500)
    # One of the 500 sampled labels has no document.
    assert sample.count() == 499
    scored = toxicity.score(documents([(1, "bruxozi calu"), (2, "Stomozi calu"), (3, "bru x"), (1, "bruxozi calu")]), toxicity.fit(sample))
    assert sorted((r.doc_id, r.predicted) for r in scored.collect()) == [(1, 1), (1, 1), (2, 0), (3, 0)]


def test_toxicity_learns_words_and_ignores_group_names(documents, spark):
    rng = random.Random(1)  # made-up sentences for the test
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = rng.choices(["tree", "river", "house", "cloud", "stone", "paper"], k=12) + ["dreadful"] * toxic
        words += ["women"] if toxic or rng.random() < 0.05 else ["men"] if rng.random() < 0.5 else []
        rows.append((" ".join(words), int(toxic)))
    labelled = spark.createDataFrame([*rows, (None, 0), ("dreadful", None)], "text string, toxic int")
    model = toxicity.fit(labelled)
    unfair = toxicity.fit(labelled, fairness=0.0)
    gap = lambda m: abs(m.score("women by the river") - m.score("men by the river"))
    assert model.score("a dreadful stone") > 0.5 > model.score("women by the river") and gap(model) < gap(unfair) / 2
    kept = toxicity.remove_toxic(documents([(1, "dreadful cloud"), (2, "cloud"), (3, None)]), model)
    assert sorted((r.doc_id, r.score) for r in kept.collect()) == [(2, "x"), (3, "x")]
    assert toxicity.fit(labelled.where("false")).score("anything") == 0.5
    assert {r.doc_id: r.predicted for r in toxicity.score(documents([(1, "dreadful cloud"), (3, None)]), model).collect()} == {1: 1, 3: 0}


def test_neighbours_against_all_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:110] = vectors[50]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [math.nan] * 32), (5003, [None] * 32), (20, vectors[20].tolist())]
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id bigint, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id % 20 = 0"), k=20).collect()
    products, hits = vectors @ vectors.T, 0
    assert len(found) == 150 * 20
    for r in found:
        assert r.score == pytest.approx(products[r.query_id, r.vec_id]) and r.vec_id != r.query_id
        hits += r.score >= np.sort(np.delete(products[r.query_id], r.query_id))[-20] - 1e-9
    assert hits / len(found) >= 0.9
    few = neighbours.search(frame.where("vec_id < 5"), frame.where("vec_id = 0")).collect()
    assert sorted(r["rank"] for r in few) == [1, 2, 3, 4]
    assert neighbours.search(frame.where("false"), frame.where("false")).count() == 0
    short = spark.createDataFrame([(7000, [1.0]), (7001, [2.0]), (7002, [])], frame.schema)
    assert [(r.query_id, r.vec_id, r.score) for r in neighbours.search(frame.union(short), short.limit(1)).collect()] == [(7000, 7001, 2.0)]


@pytest.mark.parametrize("distance", [0.15, 0.25, 0.5])
def test_neighbours_inside_a_dense_group(spark, distance):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 64))
    vectors[::3] = vectors[0] / np.linalg.norm(vectors[0]) + rng.standard_normal((1000, 64)) * distance / math.sqrt(128)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame(enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id % 60 = 0"), k=20).collect()
    products = vectors @ vectors.T
    hits = sum(r.score >= np.sort(np.delete(products[r.query_id], r.query_id))[-20] - 1e-9 for r in found)
    assert len(found) == 50 * 20 and hits / len(found) >= 0.9


def test_packed_corpus_holds_its_tokens(spark, documents):
    pieces = corpus_pipeline.pack(spark, documents({1: "some words", 2: None}), "").collect()
    library = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert {p.doc_id: p.token_ids for p in pieces} == {1: [*library.encode("some words").ids, 0], 2: [0]}


def test_url_lists(spark):
    listed = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), (None, "/", "block")]
    listed += [(f"h{i}.example.org", "/x", "block") for i in range(500)]
    cases = [
        ("https://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://www.example.com/de/a", "www.example.com", "/de/a", "example.com/de/", "block"),
        ("http://notexample.com/de/a", "notexample.com", "/de/a", None, "allow"),
        ("//h3.example.org/xyz", "", "", None, "allow"),
        ("ftp://u.h3.example.org/xyz?://h4.example.org/x", "u.h3.example.org", "/xyz", "h3.example.org/x", "block"),
        ("http://x.org?/fr/", "x.org", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id bigint, url string, host string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(listed, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: c[1:] for i, c in enumerate(cases)}
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == len(cases)


def test_main_text_of_pages_with_and_without_an_article(spark):
    declared = (
        "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><header><h1>A &amp; B</h1></header>"
        "<p>One <b>two</b>\n three<br>four<p>Five</p><div class='comments'><p>first!</p></div><form>mail</form></article><footer>c</footer></body></html>"
    )
    plain = "<div><div>Site name</div><div><p>Story {0} begins</p><p>and ends {0}</p></div><div>All rights</div></div>"
    rows = [(1, "http://a.org/1", declared), (2, "http://b.org/1", None), (3, None, "just text")]
    rows += [(10 + i, f"http://c.org/{i}", plain.format(i)) for i in range(5)] + [(10, "http://c.org/0", plain.format(0))]
    found = wrappers.extract_main_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, host int")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "A & B\n\nOne two three four\n\nFive" and texts[2] == "" and texts[3] == "just text"
    assert [texts[10 + i] for i in range(5)] == [f"Story {i} begins\n\nand ends {i}" for i in range(5)] and len(found) == len(rows)


def main_texts(spark, pages, host="a.org"):
    """Main texts of pages of one host, in the order given."""
    rows = [(i, f"http://{host}/{i}", html, "x") for i, html in enumerate(pages)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_keep_all_but_what_declares_itself_aside(spark):
    page = (
        "<div>All recipes</div><article><h2>Ingredients</h2><div class='search-results'>Found {0}</div><section class='social-policy'>Welfare {0}</section><p>Yes</p>"
        "<div class='ad-box'>Buy {0}</div><ul id='comment-list'><li>Nice {0}</li></ul><aside>See {0}</aside></article><div>All rights</div>"
    )
    assert main_texts(spark, [page.format(i) for i in range(20)]) == [f"Ingredients\n\nFound {i}\n\nWelfare {i}\n\nYes" for i in range(20)]


def test_articles_are_compared_with_those_of_other_pages(spark):
    page = "<main><h2>Our recipes</h2><article><p>Join the club</p></article><article><h3>Ingredients</h3><p>Flour {0}</p><p>Mix {0}</p></article></main>"
    texts = main_texts(spark, [page.format(i) for i in range(20)] + ["<article><p>Join the club</p></article>"])
    assert texts == [f"Ingredients\n\nFlour {i}\n\nMix {i}" for i in range(20)] + ["Join the club"]


@pytest.mark.parametrize("odd", ["<p>0</p>", "<table><tr><td>Odd</td></tr></table>" * 9, "<div><ul><li>x</li></ul></div>" * 3])
def test_places_tell_menus_in_several_versions_from_content(spark, odd):
    page = "<div><div>Site name</div><ul><li>Version {1} of the menu</li></ul><div><p>Story {0} begins</p><p>and ends {0}</p></div><div>All rights {1}</div></div>"
    texts = main_texts(spark, [page.format(i, i % 4) for i in range(20)] + [odd])
    assert texts[:20] == [f"Story {i} begins\n\nand ends {i}" for i in range(20)]


def test_no_pages_and_repeated_pages(spark):
    assert main_texts(spark, []) == []
    assert main_texts(spark, ["<p>Same</p>"] * 3 + [None, ""]) == ["Same"] * 3 + ["", ""]


def test_long_pages_are_aligned_like_short_ones():
    def aligned(n):
        page = wrappers.blocks("<h2>New</h2>" + "<p>a</p><ul><li>b</li></ul>" * n + "<h3>End</h3>")
        wrapper = wrappers.blocks("<p>a</p><ul><li>b</li></ul>" * n + "<h3>End</h3><h4>Site</h4>")
        places = wrappers.align(page, wrapper)
        return [places.get(id(leaf)) for leaf in wrappers.leaves(page)]

    for n in (3, 400):
        assert aligned(n) == [None, *range(2 * n + 1)]


def test_digest_of_ids(spark):
    row = spark.sql("select sha2(array_join(cast(array(1, 20, 3) as array<string>), ' '), 256) as s").first()
    assert row.s == hashlib.sha256(b"1 20 3").hexdigest()

"""Operators on texts, compared with brute force over small rows that the tests make up."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import bpe, exact_dedup, html_text, language, licenses, packing, passages, quality, repeats, simhash, warc
from ledgerlens.llm.bwt import repeated_starts

SCHEMA = "doc_id long, text string, kept string, Labels string"
PARAGRAPH = "The old harbour was quiet when the first boats came home, and nobody spoke for a while. "
#: Made-up rows: nulls, empty and repeated texts, odd white space, a very long text, clashing columns.
ROWS = [
    (7, None, "x", None), (3, "", None, "y"), (5, "Two  words", "x", "y"), (4, "Two\twords", "x", "y"),
    (9, "Two words", "x", "y"), (1, PARAGRAPH * 12, "x", "y"), (2, PARAGRAPH * 12 + "End.", "x", "y"),
    (6, "Ünïcödé 日本語 text with\x85odd   spaces \n\n and <|endoftext|> inside  ", "x", "y"),
    (8, " ".join(f"w{i}" for i in range(30_000)), "x", "y"), (10, "Released under the MIT License.", "x", "y"),
    (11, "aaaa" * 300, "x", "y"), (None, "no id", "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_texts_share_their_smallest_id(docs):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    rows = exact_dedup.exact_groups(docs).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")
        smallest = min((i for i in groups[plain] if i is not None), default=None)
        assert (row["keep_id"], row["group_size"]) == (smallest, len(groups[plain]))
        assert row["kept"] == (row["doc_id"] == smallest)
        assert row["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()


def test_a_full_trie_writes_out_subtrees_and_loses_nothing():
    words = sorted(f"{i % 97:03}{i * i % 1009}".encode() for i in range(3000))
    trie, found = exact_dedup.Trie(), Counter()
    for word in words:
        trie.insert(word, None, 1, 1)
        if trie.held > 500:
            found.update({w: r[2] for w, r in trie.drain(before=word)})
            assert trie.held <= 500
    found.update({w: r[2] for w, r in trie.drain()})
    assert found == Counter(words)


def test_repeated_strings_are_found_by_any_anchor_and_in_large_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    noise = lambda n: "".join(map(chr, rng.integers(97, 101, n)))
    passage = noise(70)
    texts = [noise(40) + passage[: 30 + i % 41] + noise(50) for i in range(120)] + ["ab" * 60, None, "", "é" * 45]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[k : k + 40] for t in raw for k in range(len(t) - 39))
    # So small a block makes the anchors of the common passage too frequent for one search.
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    for row in repeats.without_repeats(docs, length=40, anchor=12).collect():
        text = raw[row["doc_id"]]
        covered = {j for k in range(len(text) - 39) if times[text[k : k + 40]] > 1 for j in range(k, k + 40)}
        assert row["remaining"] == bytes(b for j, b in enumerate(text) if j not in covered)
        assert row["n_spans"] == sum(j - 1 not in covered for j in covered)


def test_the_pipeline_cuts_repeated_passages_of_more_than_50_words(spark):
    # Made-up words of five letters: 51 of them hold about 300 bytes.
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, 5))) for _ in range(n))
    long, short, chained, kanji = prose(51), prose(50), prose(80), "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 60)))
    words = chained.split()
    own = [prose(60) for _ in range(9)]
    texts = [
        f"{own[0]}\n{long}\n{own[1]}", f"{long.replace(' ', '  ')} {own[2]}", f"{own[3]} {short} {own[4]}", f"{short} {own[5]}",
        # Neighbouring repeats of 45 words each are no passage of more than 50 words.
        chained, f"{' '.join(words[:45])} {own[6]}", f"{own[7]} {' '.join(words[35:])}", f"{own[8]} {kanji}", kanji, None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    left = dict(enumerate(texts)) | {0: f"{own[0]}\n{own[1]}", 1: own[2], 7: f"{own[8]} ", 9: ""}
    del left[8]
    assert found == left


def test_copies_count_as_further_occurrences():
    alone, copied = repeated_starts([b"abcdefgh", b"stuvwxyz"], [1, 2], 5)
    assert not alone.any() and copied.all() and len(copied) == 4


def test_near_duplicates_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    value = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert value[3] == value[7] == 0 and len(rows) == len(ROWS)
    reach = {i: i for i in value if i is not None}
    for _ in reach:
        for a in reach:
            reach[a] = min(reach[b] for b in reach if (value[a] ^ value[b]).bit_count() <= 4)
    assert all(r["component_id"] == reach[r["doc_id"]] for r in rows if r["doc_id"] is not None)


def test_masks_cover_every_difference_within_the_radius():
    family = simhash.masks(4, seed=0)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        change = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not change & mask for mask in family)


def test_crowded_buckets_are_dealt_out_anew(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    values = spark.createDataFrame([(v,) for v in range(64)], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(values, 1).collect()]
    root = {v: v for v in range(64)}
    for _ in range(64):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert set(root.values()) == {0}


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary, text_column="decoded").collect():
        text = next(t or "" for i, t, *_ in ROWS if i == row["doc_id"])
        assert np.frombuffer(row["ids"], np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_sequences_are_full_and_hold_every_piece(docs, vocabulary):
    rows = packing.pack(packing.pieces(docs, vocabulary, 256), 256).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len({r["doc_id"] for r in rows}) == len(ROWS)
    assert len(filled) <= -(-sum(r["length"] for r in rows) // 256) + 1


def test_quality_counts_and_verdicts(docs):
    found = {r["doc_id"]: r for r in quality.assess(docs).collect()}
    assert (found[7]["n_words"], found[7]["kept"]) == (0, False)
    assert found[8]["kept"] and not found[1]["kept"] and found[1]["base_failed"]
    assert quality.repeated_words(b"a b c d a b c".split()) == 6
    rules = quality.LineRules()
    assert quality.line_passes("A plain sentence with a comma, and an end.", 9, rules)
    assert not quality.line_passes("Home | News | Sport | Contact", 7, rules)
    assert not quality.line_passes("We use cookies on this site.", 6, rules)


def test_menus_and_notices_are_removed_in_every_language():
    # Made-up lines: menus side by side and one below the other, notices, and prose with headings.
    prose = ["Der alte Hafen", "Als die ersten Boote kamen, war es still.", "", "Zwei Tage später", "Niemand sprach", "Alle warteten."]
    furniture = ["Home News Sport Contact", "Startseite", "", "Nachrichten", "Über uns", "Alle Rechte vorbehalten.", "© Tous DROITS RÉSERVÉS", "Leer más"]
    for lines in (furniture + prose, prose + furniture):
        *_, lost, clean = quality.measure("\n".join(lines), quality.LineRules())
        assert [x for x in clean.split("\n") if x] == [x for x in prose if x]
        assert lost == sum(len(x.split()) for x in furniture)


def test_licences_are_found_where_they_stand(spark):
    texts = ["x under the MIT license; under the mit License", "GNU General Public License, version 3", "license mit the under", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    assert (found[0]["n_notices"], found[0]["first_word"], found[0]["last_word"], found[0]["labels"]) == (2, 1, 5, "mit")
    assert found[1]["labels"] == "gpl-3" and found[1]["n_notices"] == 0 and 0 < found[1]["score"] < 1
    assert found[2]["labels"] == found[3]["labels"] == "" and found[3]["n_words"] == 0


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    # Made-up pages with a menu, a notice, comments and broken markup.
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
        "<p>One <b>bold</b>\n word.<p>Two<br>lines &lt;p&gt;</article><div id=comments><p>Nice article, thank you.</p></div><script>a<b"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just text")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}
    assert found == {1: "A & B\n\nOne bold word.\n\nTwo lines <p>", 2: "", 3: "", 4: "just text"}


def test_long_blocks_are_main_text_without_an_article_element(spark):
    # Made-up pages: a menu, one long paragraph and what follows it.
    menu, text = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>", " ".join(["The boats came home late."] * 8)
    ends = ["", "<footer>Contact us</footer>", "<div>Printed in May</div>", "<div><a href=/a>More</a></div>"]
    pages = [f"{start}<p>{text}</p>{end}" for start in (menu, f"<nav>{menu}</nav>", "<div>News</div>", "") for end in ends]
    found = html_text.main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert len(found) == len(pages)
    assert all(text in r["text"] and "Home" not in r["text"] for r in found)


def test_places_of_licences_match_brute_force(spark):
    # Made-up texts of words from the phrases, so that whole, cut, overlapping and repeated phrases occur.
    rng = np.random.default_rng(4)
    more = tuple(licenses.Template(f"own-{i}", f"see the own license {i} now", f"own license {i}") for i in range(40))
    more += (licenses.Template("twice", "by by by", "by by"), licenses.Template("word", "a wtfpl text", "wtfpl"))
    phrases = [t.phrase for t in (*licenses.STATEMENTS, *licenses.NOTICES, *more)]
    words = [*{w for p in phrases for w in p.split()}, "License", "\u212aey", "İs", "é", "x" * 5000]
    pick = lambda: str(rng.choice(phrases if rng.random() < 0.4 else words))
    texts = [rng.choice([" ", ", ", "\n"]).join(pick() for _ in range(rng.integers(0, 30))).replace("mit", "MIT") for _ in range(300)]
    texts += [None, "", "by by by by", "CC-BY-NC cc.by\x00nc", "wtfpl"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Labels string")
    rows = licenses.scan(docs, notices=(*licenses.NOTICES, *more)).collect()
    assert len(rows) == len(texts)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for row in rows:
        plain = re.findall(licenses.WORD, (texts[row["doc_id"]] or "").translate(lower))

        def places(template):
            phrase = template.phrase.split()
            return [i for i in range(len(plain)) if plain[i : i + len(phrase)] == phrase]

        stated = {t.label: places(t) for t in licenses.STATEMENTS}
        starts = sorted(i for found in stated.values() for i in found)
        assert (row["n_words"], row["n_notices"]) == (len(plain), len(starts))
        assert (row["first_word"], row["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row["statement_labels"] == ",".join(sorted(label for label, found in stated.items() if found))
        named = {t.label for t in (*licenses.STATEMENTS, *licenses.NOTICES, *more) if places(t)}
        assert row["labels"] == ",".join(sorted(named)) and (row["score"] > 0) == bool(named) and row["score"] <= 1


#: Made-up pages and their main text: misleading names, left-out end tags, adverts in a line, hidden text.
LONG = " ".join(["The boats came home late."] * 8)
ODD_PAGES = {
    '<div class="page no-sidebar"><div class="text"><p>Real text</div></div>': "Real text",
    '<div class="sidebar"><article class="post"><p>Real text</article></div>': "Real text",
    '<form id="page"><nav>Home</nav><article>Real text</article></form>': "Real text",
    f'<div class="search"><h1>Boats</h1><p>{LONG}</p><p>Search</p></div>': f"Boats\n\n{LONG}",
    '<article><p>One<section id="discussion"><h2>Discussion</h2><p>Two</section></article>': "One\n\nDiscussion\n\nTwo",
    "<article><p class=ad>Buy now<p>Real text<p>More</article>": "Real text\n\nMore",
    '<article><ul><li>one<li class="share">Share<li>two<li>three</ul></article>': "one\n\ntwo\n\nthree",
    '<article><p>Real <span class="advert">Buy <span>now</span></span> text</article>': "Real text",
    '<article><p>One <span class="advert">Buy now<p>Two</article>': "One\n\nTwo",
    '<article><div style="display: none">Hidden</div><p>Seen</article>': "Seen",
    f'<article><p>Text</article><div id="comment-12"><p>{LONG}</div><div class="relatedPosts"><article>More</article></div>': "Text",
    f'<main><p>Text<section class="comment-list"><article class="comment"><p>{LONG}</article></section></main>': "Text",
    "<table><tr><td class=menu>Menu<td><article>Text</article></table>": "Text",
}


def test_names_and_open_elements_cost_no_main_text(spark):
    pages = spark.createDataFrame(list(enumerate(ODD_PAGES)), "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}
    assert found == dict(enumerate(ODD_PAGES.values()))


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    pages = [(i, f"http://site/{i}", f"{i % 3}" * 1500) for i in range(9)] + [(20, None, None), (21, "u", "short"), (22, "u", "short")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        last = 6 + i % 3 if i < 9 else i
        assert found[i]["refers_to"] == (None if i == last else last)
        assert bytes(found[i]["payload"]) == ((html or "").encode() if i == last else b"")
        assert found[i]["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    # Made-up words: each language has its own letters for most syllables.
    syllables = {"aa": ["ka", "ro", "tim", "lu"], "bb": ["sche", "ung", "rö", "li"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34!", "bb")], "doc_id long, text string, lang string")
    network = language.fit(docs.where("doc_id < 80"), per_language=40)
    found = {r["doc_id"]: r for r in language.identify(docs, network).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[80:]]) > 0.9
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert language.fit(docs.where("false")) is None


def test_slopes_match_small_changes_of_the_weights():
    rng = np.random.default_rng(0)
    layer = language.Direction.random(3, rng)
    layer.reads, layer.turns = layer.reads.astype(float), layer.turns.astype(float)
    text, pull = rng.integers(0, 5, (6, 4)), rng.standard_normal((6, 4, 3)).astype(np.float32)
    trace: list = []
    layer.run(text, trace)
    slopes = layer.gradients(text, trace, pull)
    loss = lambda: float((layer.run(text).astype(float) * pull).sum())
    for weights, slope in zip((layer.reads, layer.turns), slopes):
        for at in [(0, 1, 2), (1, 2, 0), (2, 0, 1)]:
            weights[at] += 1e-2
            above = loss()
            weights[at] -= 2e-2
            below = loss()
            weights[at] += 1e-2
            assert (above - below) / 2e-2 == pytest.approx(slope[at], abs=0.02)


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, page_id long, url string, html string")
    for result in (
        exact_dedup.exact_groups(none), repeats.without_repeats(none), simhash.near_duplicates(none), quality.assess(none),
        licenses.scan(none), html_text.main_text(none), bpe.encode(none, vocabulary), language.identify(none, None),
        packing.pack(packing.pieces(none, vocabulary, 64), 64), warc.read_archives(warc.write_archives(none)),
    ):
        assert result.count() == 0

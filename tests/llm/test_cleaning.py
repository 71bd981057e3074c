"""Deduplication, quality rules and page text against brute force on small rows."""

import re
from collections import Counter

import numpy as np
import pytest

from ridecount.llm import html_text, line_runs, near_copies, passages, quality, vector_links
from ridecount.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = " ".join(f"shared{i}" for i in range(60))
TEXTS = [(4, f"start {SHARED} end"), (2, f"other  words\n{SHARED} more"), (9, SHARED[:200]), (5, None), (6, ""),
         (7, " \n\t"), (7, f"{SHARED} end"), (None, f"no id {SHARED}"), (4, f"start {SHARED} end"),
         (11, "a b c " * 4000 + SHARED)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).selectExpr("*", "'kept' AS n_removed", "1 AS anchor", "2 AS kept")


def test_passages_match_brute_force(spark):
    place = lambda d: 2**63 - 1 if d is None else d
    first = {}
    for d, text in sorted(TEXTS, key=lambda r: place(r[0])):
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), place(d))
    expected = Counter()
    for d, text in TEXTS:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < place(d):
                gone |= set(range(i, i + 50))
        expected[d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    rows = passages.remove_repeated_passages(frame(spark, TEXTS)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_words) for r in rows) == expected
    assert all(WORD.findall(r.kept_text or "") == r.kept_words.split() for r in rows)
    assert passages.remove_repeated_passages(frame(spark, TEXTS).limit(0)).count() == 0


def test_windows_that_differ_in_a_word_stay(spark):
    # The hashes of these pairs of windows agree in their upper 32 bits.
    common = " ".join(f"common{i}" for i in range(49))
    rows = [(i, f"{common} own{i}") for i in (101440, 239293, 215317, 293913, 74527, 212676)]
    assert {r.n_removed for r in passages.remove_repeated_passages(frame(spark, rows)).collect()} == {0}


def test_repeated_line_runs_go_but_the_first(spark):
    run = "one line\ntwo line\n\nthree line"
    rows = [(1, f"intro\n{run}\noutro"), (2, f"{run}\nown end"), (3, "one line\ntwo line\nnot three"), (4, None),
            (5, ""), (None, run), (6, f"{run}\nbetween\n{run}")]
    found = {r.doc_id: r.kept_text for r in line_runs.remove_repeated_runs(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "\nown end", 3: rows[2][1], 4: None, 5: "", None: "", 6: "\nbetween\n"}
    assert line_runs.remove_repeated_runs(frame(spark, rows).limit(0)).count() == 0


def test_short_runs_go_if_they_have_enough_words(spark):
    notice, pair = "Licensed under the Example License, Version 2.0.", "a heading here\nand a line"
    chinese = "本网站的所有内容未经许可不得转载"
    rows = [(1, f"{notice}\nContents\n{pair}\n{chinese}"), (2, f"Contents\n{notice}\nown"), (3, f"x\n{pair}\ny"),
            (4, f"{chinese}\nand a line\nz"), (5, f"own text\n{notice}")]
    found = {r.doc_id: r.kept_text for r in line_runs.remove_repeated_runs(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "Contents\nown", 3: "x\ny", 4: "and a line\nz", 5: "own text"}


def test_near_copies_group_and_clean_texts_stay(spark):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in draw.integers(0, 5000, 4000)]
    base = words[:300]
    edited = lambda at: " ".join(base[:at] + ["changed"] + base[at + 1 :])
    rows = [(10, " ".join(base)), (3, edited(50)), (4, edited(200)), (5, " ".join(words[300:600])), (6, None), (7, ""),
            (8, "short text"), (9, "short  text"), (None, " ".join(words[600:900])), (12, " ".join(base)),
            (13, " ".join(base[:150] + words[1000:1150]))]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(frame(spark, rows)).collect()}
    assert groups == {10: 3, 3: 3, 4: 3, 12: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, None: None, 13: 13}
    left = near_copies.drop_near_copies(frame(spark, rows + [rows[1]]))
    assert left.columns == frame(spark, rows).columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["13", "3", "5", "6", "7", "8", "None"]
    assert near_copies.near_copy_groups(frame(spark, rows).limit(0)).count() == 0


def test_draws_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(1)
    agree = []
    for at in range(0, 120, 2):
        hashes = np.sort(draw.integers(0, 2**64, 900, dtype=np.uint64))  # shared shingles would share their luck
        weights = draw.uniform(0.5, 5, 900)
        other = np.where(np.arange(900) % 120 < at + 1, weights * 0.5, weights)
        drawn = [near_copies.draws(np.zeros(900, dtype=int), hashes, w, 1)[:, 0] for w in (weights, other)]
        agree.append(np.mean(drawn[0] == drawn[1]) - np.minimum(weights, other).sum() / np.maximum(weights, other).sum())
    assert abs(np.mean(agree)) < 0.05


def test_components_of_a_long_path_and_an_empty_table(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 90L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [1500, 7])
def test_vector_links_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 32))
    rows = [(i, (centres[i % 12] + draw.standard_normal(32) * draw.choice([0.05, 0.15, 0.2])).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 32, 0), (204, [], 1),
             (205, [float("nan")] * 32, 0), (206, [None] * 32, 0), (207, [3 * x for x in rows[0][1]], 0), (200, rows[0][1], 0)]
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and x == x for x in r[1]) and any(r[1])]
    reach = {id(r): [r] for r in rows}
    links = Counter()
    for i, a in enumerate(usable):
        for b in usable[:i]:
            x, y = np.array(a[1]), np.array(b[1])
            if a[2] == b[2] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[id(a)] += 1
                links[id(b)] += 1
                if reach[id(a)] is not reach[id(b)]:
                    reach[id(a)] += reach[id(b)]
                    for r in reach[id(b)]:
                        reach[id(r)] = reach[id(a)]
    expected = Counter((r[0], links[id(r)], min(x[0] for x in reach[id(r)])) for r in rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS point")
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in vector_links.link_vectors(vectors).collect()) == expected
    assert sum(links.values()) > 100


def test_measured_texts_are_not_passed_on(spark, monkeypatch):
    monkeypatch.setattr(quality, "MEASURED_AT_ONCE", 20)
    rows = [(i, "one two three " * i) for i in range(6)] + [(6, None)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string"))
    assert measured.columns == ["doc_id", *quality.COUNTS]
    expected = {**{i: 3 * i for i in range(6)}, 6: 0}
    assert {r.doc_id: r.n_words for r in measured.collect()} == expected
    whole = spark.createDataFrame([(row,) for row in rows], "row struct<doc_id: long, text: string>")
    assert {r.row.doc_id: r.n_words for r in quality.measure(whole, inside="row").collect()} == expected


def test_quality_rejects_outliers_of_their_group_only(spark):
    draw = np.random.default_rng(4)
    plain = lambda n: " ".join(f"word{i}" for i in draw.integers(0, 10**6, n))
    rows = [(i, plain(int(draw.integers(80, 300))), "en", "web") for i in range(300)]
    rows += [(900, " ".join(f"w{i}$$$%%%&&&" for i in range(200)), "en", "web"), (901, "short", "en", "web"),
             (902, "again and again " * 50, "en", "web"), (903, None, None, None), (904, plain(100), None, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(docs).collect()}
    assert [i for i in range(300) if not kept[i]] == []
    assert [kept[i] for i in range(900, 905)] == [False, False, False, False, True]
    assert quality.keep_good(docs).count() == 301
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_quality_judges_small_groups_by_wider_ones(spark):
    draw = np.random.default_rng(6)

    def plain(n):
        return " ".join(f"word{i}" for i in draw.integers(0, 10**6, n))

    junk = " ".join(f"w{i}$$$%%%&&&" for i in range(200))
    rows = [(i, plain(150 + i % 100), "en", "web") for i in range(200)]
    rows += [(300 + i, plain(150 + i), "es", f"source{i % 2}") for i in range(40)]
    rows += [(900, junk, "en", "rare"), (901, junk, "es", "source0"), (902, plain(200), "en", "rare"), (903, junk, None, None)]
    schema = "doc_id long, text string, lang string, source string"
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, schema)).collect()
    assert len(verdicts) == len(rows) and all(r.distance is not None for r in verdicts)
    assert {r.doc_id for r in verdicts if not r.kept} == {900, 901, 903}


FRAME = ("<header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>Cookies <div>ok</div></div>{}"
         "<section id=comments><p>Nice!</p></section><footer>&copy; Site</footer>")


def test_page_text(spark):
    article = ("<article><h1>A &amp; B</h1><p>First\n  <b>bold</b><br>line<p>Second<script>var t='</p>';</script></p>"
               "<aside>Ad</aside><form>Send</form></article>")
    bare = "<p>Welcome to the site</p><div>{}</div><p>All rights reserved</p>"
    long_text = "An own text of this page that is long enough. " * 5
    rows = [(1, "http://a.b/1", FRAME.format(article)), (2, "http://a.b/2", None), (3, "http://a.b/3", ""),
            (4, None, "<p>loose &lt;text"), (5, "http://c.d/x/1", bare.format(long_text + "one")),
            (6, "http://c.d/x/2", bare.format(long_text + "two"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found[1] == "A & B\nFirst bold line\nSecond"
    assert (found[2], found[3], found[4]) == ("", "", "loose <text")
    assert html_text.own_lines(["Welcome", long_text, "Rights"], [["Welcome", "other", "Rights"]]) == [long_text]
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part, text", [
    ("<p class=share>Share<p>Text", ["Text"]),
    ("<p class=share>Share <a>it</a><div>Text</div>", ["Text"]),
    ("<ul><li class=ad>Ad<ul><li>more</ul><li>Text</ul>", ["Text"]),
    ("<ul><li class=ad>Ad</ul>Text", ["Text"]),
    ("<p class=share>Share<hr>Text", ["Text"]),
    ("<table><tr><td class=ad>Ad<td>Text<tr class=ad><td>Ad<tr><td>End</table>", ["Text", "End"]),
    ("<dl><dt class=ad>Ad<dd>Text</dl>", ["Text"]),
    ("<div class=ad>Ad<div>more</div></p>still</div>Text", ["Text"]),
    ("<span class=ad>Ad<span>more</span>still</span>Text", ["Text"]),
])
def test_skipped_elements_end_without_end_tags(part, text):
    assert html_text.text_blocks(f"<article>{part}</article><p>After")[0] == text
    assert html_text.text_blocks(f"<article>{part}</article><p>After")[1] == [*text, "After"]


def test_pages_are_compared_with_the_nearest_other_urls(spark):
    page = "<p>Welcome to the site</p><div>{}</div><p>All rights reserved</p>"
    own = {i: f"An own text of page {i} that is long enough to be most of it. " * 3 for i in range(40)}
    rows = [(i, f"http://a.b/index.php?id={i // 2}", page.format(own[i])) for i in range(40)]  # two pages of each URL
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {i: text.strip() for i, text in own.items()}


def test_the_article_of_a_page_is_what_its_neighbours_do_not_have(spark):
    story = "<article><h2>Story of the week</h2><p>" + "A long story that every page of the site shows. " * 2 + "</article>"
    other = "<p>The site</p><article><h1>Title {0}</h1><p>By the editors</p><p>What only page {0} says, in a few words more.</article>"
    rows = [(i, f"http://a.b/{i}", (story if i < 9 else "") + other.format(i)) for i in range(10)]
    rows += [(i + 20, f"http://c.d/{i}", other.format(i)) for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"Title {i % 20}\nBy the editors\nWhat only page {i % 20} says, in a few words more." for i, _, _ in rows}


@pytest.mark.parametrize("page, text", [
    ("<script>var a = '<article >'</script><!-- <main> --><p>Loose text</p>", "Loose text"),
    ("<p>Own text</p><article class='comment'><p>Nice!</p></article>", "Own text"),
    ("<article><p>Own text<article><p>Nice!</article></article>", "Own text"),
    ("<article><p>Own</p><div class='related-work'><p>Earlier work</p></div><p class=social>Society</p></article>", "Own\nEarlier work\nSociety"),
    ("<article class=teaser><p>Read more</article><article><h1>Title</h1><p>The long text</article><article><p>Next</article>", "Title\nThe long text"),
    ("<main><h1>Title</h1><nav>Menu</nav><p>Text</main><p>After", "Title\nText"),
    ("<main></main><article></article><p>Text", "Text"),
    ("<article>" + "<p>word" * 50_000 + "</article>", "\n".join(["word"] * 50_000)),
])
def test_the_article_is_found_by_its_elements(spark, page, text):
    pages = spark.createDataFrame([(1, "http://a.b/1", page)], "page_id long, url string, html string")
    assert html_text.extract_text(pages).first().text == text


def test_pipeline_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    repeated = "one line here\nanother line here\na third line here"
    own = " ".join(f"own{i}" for i in range(80))
    rows = [(1, f"{repeated}\n{own}", 77), (2, f"{repeated}\nkept", 78), (3, repeated, 79), (4, None, 80), (5, f"intro {own}", 81)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long").selectExpr(
        "*", "length(text) AS n_chars", "'x' AS document", "'y' AS kept_text", "'z' AS removed", "1 AS n_words", "2 AS n_lines")
    lines, passages_left = (dict((r.doc_id, r) for r in stage(spark, docs, "").collect())
                            for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_repeated_passages))
    assert corpus_pipeline.drop_repeated_lines(spark, docs, "").columns == docs.columns
    assert {i: r.text for i, r in lines.items()} == {1: rows[0][1], 2: "kept", 4: None, 5: rows[4][1]}
    assert passages_left[5].text.strip() == "intro" and len(passages_left) == 5
    for found in (lines, passages_left):
        assert all((r.n_removed, r.kept_text, r.document, r.removed) == (76 + i, "y", "x", "z") for i, r in found.items())
    assert lines[2].n_chars == 4

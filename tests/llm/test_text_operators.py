"""Near copies, repeated passages, fingerprints, source mix, licences and page text, on
small rows made up for the tests and against direct computations."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from wakewatch.llm import fingerprints, license_scan, mixing, page_text, repeated_passages, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, gone string, key string, d string"


def _documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en", (sources or {}).get(i, "s"), "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, short, empty, null, repeated and very long texts."""
    base = _words(1, 120)
    texts = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "ONE"), (5, "one two"), (6, " ".join(base)), (7, " ".join(base).upper())]
    for i in range(8, 40):
        changed = base[:]
        for at in random.Random(i).sample(range(120), i % 7):
            changed[at] = f"new{i}"
        texts.append((i, "  ".join(changed)))
    texts += [(i, " ".join(_words(i, 60) + base[:40])) for i in range(40, 50)]
    texts += [(50, " ".join(_words(50, 60_000))), (51, "x" * 1_200_000), (6, " ".join(base)), (52, "é ü 中文 😀 ß")]
    return texts


def _groups(texts):
    """Shingle counts and groups by comparing every pair."""
    sets = []
    for _, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i, _ in texts}
    for a, (i, _) in enumerate(texts):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = sorted((group[i], group[texts[b][0]]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for (i, _), s in zip(texts, sets, strict=True))


def test_near_copies_equal_comparing_all_pairs(spark, odd_texts):
    docs = _documents(spark, odd_texts)
    want = _groups(odd_texts)
    assert sorted(map(tuple, shingle_join.near_copies(docs).collect())) == want
    kept = shingle_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in want})
    assert shingle_join.near_copies(docs.limit(0)).count() == 0


def test_large_neighbourhood_is_dealt_out_whole(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART", 5)
    found = shingle_join.near_copies(_documents(spark, odd_texts))
    assert sorted(map(tuple, found.collect())) == _groups(odd_texts)


def test_parts_of_a_neighbourhood_lose_no_link(spark, monkeypatch):
    """Pairs of copies meet under a first document that none of them resembles."""
    monkeypatch.setattr(shingle_join, "PART", 4)
    texts = spark.createDataFrame([(0, "first")] + [(i, " ".join([*_words(i // 2, 60), str(i)])) for i in range(2, 42)], "doc_id long, text string")
    near = spark.createDataFrame([(0, i) for i in range(2, 42)], "lead long, id long")
    parts = spark.createDataFrame([(0, 10)], "lead long, parts int")
    classes = spark.createDataFrame([(3, 2), (2, 2)], "id long, component_id long")
    found = shingle_join._between_parts(texts, near, parts, classes).collect()
    assert {tuple(sorted(r)) for r in found} == {(i, i + 1) for i in range(4, 42, 2)}
    joined = spark.createDataFrame([(i, 0) for i in range(42)], "id long, component_id long")
    assert shingle_join._between_parts(texts, near, parts, joined) is None


def test_passages_are_found_and_cut(spark):
    passage = " ".join(_words("shared", 51))
    texts = [(i, " ".join([*_words(i, 80), f"w{i}", *([passage] if i % 2 else []), f"v{i}", *_words(1000 + i, 70)])) for i in range(1, 201)]
    docs = _documents(spark, [*texts, (300, None), (301, ""), (302, passage)])
    found = repeated_passages.passages(docs).collect()
    assert {r.first_doc_id for r in found} == {1}
    assert {r.doc_id for r in found} == {*range(3, 201, 2), 302}
    by_id = {r.doc_id: r for r in found}
    for i, text in texts[2::2]:
        cut = text[by_id[i].start:by_id[i].start + by_id[i].n_chars]
        assert cut.strip() in passage
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert all(left[i] == t for i, t in texts if i == 1 or i % 2 == 0)
    assert all(len(left[i]) == len(t) - by_id[i].n_chars for i, t in texts[2::2])
    assert left[300] is None and left[301] == ""
    assert repeated_passages.passages(docs.limit(0)).count() == 0


def test_common_phrases_of_several_documents_are_no_passage(spark):
    common = _words("common", 40)
    texts = [(i, " ".join(random.Random(i).choices(common, k=150))) for i in range(300)]
    assert repeated_passages.passages(_documents(spark, texts)).collect() == []


def test_passages_are_found_in_other_spacing_and_case(spark):
    words = _words("spaced", 55)
    forms = [" ".join(words), "\n".join(" ".join(words[i:i + 12]) for i in range(0, 55, 12)), " ".join(words).upper(), "  ".join(words), "\r\n\t".join(words)]
    texts = [(i, " ".join([*_words(i, 40), forms[i % 5], *_words(100 + i, 40)])) for i in range(50)]
    found = {r.doc_id: r for r in repeated_passages.passages(_documents(spark, texts)).collect()}
    assert set(found) == set(range(1, 50))
    for i, r in found.items():
        assert r.n_words >= 55 - 2 * (repeated_passages.PLACES - 1)
        assert " ".join(texts[i][1][r.start:r.start + r.n_chars].lower().split()) in forms[0]


def test_fingerprints(spark, odd_texts):
    texts = sorted(((i, t or "") for i, t in odd_texts), key=lambda x: (x[0], x[1].encode()))
    found = fingerprints.fingerprint_edits(_documents(spark, odd_texts)).collect()
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for (_, t), (_, n) in zip(texts, texts[1:] + texts[:1], strict=True)]
    want = sorted((i, len(t), hashlib.sha256(e.encode()).hexdigest()) for (i, t), e in zip(texts, edited, strict=True))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == want
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[0] == prints[1] == "0" * 32 != prints[3]
    assert fingerprints.fingerprint_edits(_documents(spark, []).limit(0)).count() == 0


def test_near_fingerprints_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    numbers = [rng.getrandbits(128) for _ in range(30)]
    for n in numbers[:30]:
        for flips in range(6):
            numbers.append(n ^ sum(1 << b for b in rng.sample(range(128), flips)))
    texts = sorted({f"{n:032x}" for n in numbers})
    want = {(a, b, (int(a, 16) ^ int(b, 16)).bit_count()) for i, a in enumerate(texts) for b in texts[i + 1:]}
    df = spark.createDataFrame([(f"{n:032x}",) for n in numbers] + [(None,)], "fingerprint string")
    for radius, blocks in ((3, 5), (4, 6)):
        found = [tuple(r) for r in fingerprints.near_fingerprints(df, radius, blocks).collect()]
        assert len(found) == len(set(found)) > 50
        assert set(found) == {p for p in want if p[2] <= radius}


def test_mix_meets_targets(spark):
    texts = [(i, " ".join(["word"] * (1 + i % 9)) if i % 50 else None) for i in range(3000)]
    sources = {i: (None, "a", "b", "c")[min(3, i % 40)] for i, _ in texts}
    docs = _documents(spark, texts, sources)
    found = mixing.mix(docs).collect()
    size = sum(r.size for r in found)
    assert len(found) == 3000 and sum({r.target for r in found}) == pytest.approx(size)
    for target in {r.target for r in found}:
        own = [r for r in found if r.target == target]
        assert target <= 3 * own[0].source_size == 3 * sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 5
        assert all(r.taken <= 3 * r.size for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "plain"), ("a/b/COPYING", "text\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", "plain"), ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"),
        ("a/b/c/empty", ""), ("a/b/c/null", None), (None, "Released under the MIT License."), ("a/driver.py", "a driver licence is needed"),
    ], "path string, text string")
    found = {r.path: (r.licence, r.stated_in) for r in license_scan.file_licences(files).collect()}
    apache = ("Apache-2.0", "a/b/COPYING")
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", "LICENSE"), "a/b/COPYING": apache, "a/b/c/y.py": apache,
        "a/b/z.py": ("GPL-3.0", "a/b/z.py"), "a/b/c/empty": apache, "a/b/c/null": apache, None: (None, None), "a/driver.py": ("MIT", "LICENSE")}
    assert license_scan.file_licences(files.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "licence"), [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: GPL-3.0-or-later */\ncode", "GPL-3.0-or-later"),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", "(MIT OR Apache-2.0)"),
    ("Copyright someone. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
     "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
     "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so", "MIT"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.", "GPL-2.0"),
    ("Some words before it, then licensed under the Apache License, Version 2.0, and many other words that follow on this line", "Apache-2.0"),
])
def test_licence_headers_among_other_words(text, licence):
    _, similarity, found = license_scan.clearest_stretch(text)
    assert (found, similarity >= license_scan.LIKE) == (licence, True)


def test_no_licence_in_plain_words():
    for text in ("a driver licence is needed", "with the permission of the owner, the license was released under the table"):
        assert license_scan.clearest_stretch(text)[1] < license_scan.LIKE


def test_page_text(spark):
    article = ("<html><head><title>T</title><script>x('<p>no</p>')</script></head><body><nav><ul><li><a>menu</a></li></ul></nav>"
               "<article><header><h1>Head  &amp;\n line</h1></header><p>One <b>bold</b> word<p>two{more}</p><div class='comments'><p>comment</p></div></article>"
               "<aside>side</aside><footer>foot</footer>")
    plain = "<body><div id=menu>menu</div><div>Same everywhere</div><div><p>Text {n}</p>{more}</div><form>form</form></body>"
    rows = [(1, "https://a.example/1", article.replace("{more}", "")), (2, "https://a.example/2", article.replace("{more}", "</p><ul><li>three<li>four</ul><p>&lt;five&gt;")),
            (3, "https://a.example/3", None), (4, None, ""), (5, "nonsense", "no markup")]
    rows += [(10 + i, "http://b.example/x", plain.replace("{n}", str(i)).replace("{more}", "<p>Last</p>" * (i % 2))) for i in range(8)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Head & line\nOne bold word\ntwo"
    assert found[2] == "Head & line\nOne bold word\ntwo\nthree\nfour\n<five>"
    assert found[3] == found[4] == "" and found[5] == "no markup"
    assert found[10] == "Text 0"
    assert found[11].startswith("Text 1")


def _main_texts(spark, pages):
    """The blocks of main text of each of one host's pages."""
    rows = [(i, "http://h.example/", page, "x", "y") for i, page in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string, fixed string")).collect()
    return [r.text.split("\n") for r in sorted(found, key=lambda r: r.page_id)]


def test_text_of_rare_layouts_and_copied_pages_is_kept(spark):
    pages = [f"<body><div>Same</div><section><p>Text {i}</p></section></body>" for i in range(8)]
    rare = "<body><div>Same</div><section><p>Text</p><blockquote>Only here</blockquote></section></body>"
    found = _main_texts(spark, [*pages, rare])
    assert found[0] == ["Text 0"] and found[8] == ["Text", "Only here"]
    assert _main_texts(spark, pages[:1] * 8) == [["Same", "Text 0"]] * 8


def test_notices_in_articles_go_and_names_of_articles_hide_nothing(spark):
    page = "<body class='has-sidebar'><article class='comments-open'><h1>Head {0}</h1><div>Read our terms</div><p>Text {0}</p></article></body>"
    assert _main_texts(spark, [page.format(i) for i in range(8)]) == [[f"Head {i}", f"Text {i}"] for i in range(8)]


def test_shared_headings_stay_and_notices_among_paragraphs_go(spark):
    page = ("<article><h1>Soup {0}</h1><h2>Ingredients</h2><p>Leek {0}</p><p>Salt {0}</p><p>We use cookies</p><p>Water {0}</p>"
            "<h2>Method</h2><p>Boil {0}<h2>About us</h2><p>We cook</article>")
    assert _main_texts(spark, [page.format(i) for i in range(8)]) == [
        [f"Soup {i}", "Ingredients", f"Leek {i}", f"Salt {i}", f"Water {i}", "Method", f"Boil {i}"] for i in range(8)]


def test_only_whole_names_mark_asides_and_never_all_of_a_page(spark):
    page = ("<article><p>One <span class='ad'>Buy <span>now</span></span>line {0}</p><div class='search-results'>Found {0}</div>"
            "<div class='share-price'>Price {0}</div><div class='comment-list'><p>I agree {0}</p></div><p>Open {0} <b class=ad>Buy<p>End {0}</article>")
    assert _main_texts(spark, [page.format(i) for i in range(6)]) == [
        [f"One line {i}", f"Found {i}", f"Price {i}", f"Open {i}", f"End {i}"] for i in range(6)]
    assert _main_texts(spark, [f"<body><div class='comment'><p>Text {i}</p></div></body>" for i in range(6)]) == [[f"Text {i}"] for i in range(6)]


def test_long_pages_and_tables_without_pages(spark):
    long = "<article>" + "".join(f"<p>{i} &amp; more</p>" for i in range(40_000)) + "</article>"
    assert _main_texts(spark, [long, "<" * 50_000]) == [[f"{i} & more" for i in range(40_000)], ["<" * 50_000]]
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_layouts_align_with_the_wrapper():
    wrapper = "body ( p # ) /body".split()
    assert page_text.align(wrapper, wrapper) == ["0", "2", "3", "5"]
    assert page_text.align(wrapper, "body h1 # p # /body".split()) == ["0", "1 h1", "1 h1 #", "2", "3", "5"]

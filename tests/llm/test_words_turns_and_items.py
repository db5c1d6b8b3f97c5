"""Spelling variants, repair of conversations and benchmark items in documents, against
direct computations over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from wakewatch.llm import benchmark_overlap as overlap
from wakewatch.llm import conversation_repair as repair
from wakewatch.llm import spelling_variants as variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(words):
    n = {w: words.count(w) for w in set(words) if w is not None and len(w) >= 3 and words.count(w) > 1}
    form, out = {}, []
    for w in n:
        near = sorted((-n[x], x) for x in n if x != w and _near(w, x))
        form[w] = near[0][1] if near and -near[0][0] >= 3 * n[w] else None
        out.append([w, n[w], len(near), form[w], n[form[w]] if form[w] else None])
    for row in out:
        root = row[0]
        while form[root]:
            root = form[root]
        row.append(root)
    return sorted(map(tuple, out))


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(2, 6))) for _ in range(700)]
    words += ["aaaa"] * 40 + ["aaa"] * 9 + ["aaaaa"] * 130 + ["once", None, "", "x" * 300, "x" * 300, "x" * 299, "x" * 299]
    rows = spark.createDataFrame([(w, "x", "y") for w in words], "word string, n string, form string")
    found = variants.spelling_variants(rows, min_chars=3, dominance=3)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, found.collect())) == _variants(words)
    assert variants.spelling_variants(rows.limit(0)).count() == 0


def test_document_words_are_whole_runs(spark):
    docs = spark.createDataFrame([(1, "ABCDEFG hij klmnopqrs1tuvwxyz ÀÉîôüabc"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in variants.document_words(docs).collect()) == sorted(["abcdefg", "klmnopqrs", "tuvwxyz", "ÀÉîôüabc"])


def _cheapest_repair(turns):
    """The least (cost, letters) by trying all edits in order of price."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, roles[-1:])
        if (state, audit) in done:
            continue
        done.add((state, audit))
        grown = [(2, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            grown.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                grown += [(more, "K", at + 1, role), *[(2 + more, "R", at + 1, r) for r in "ua"]]
        for price, edit, to, role in grown:
            if role in ("", "u", "a", "s") and re.fullmatch("s?(ua)*u?", roles + role) and cost + price <= 3 * len(turns):
                heapq.heappush(queue, (cost + price, audit + edit, to, roles + role))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_repair_is_the_cheapest_of_all(length):
    faults = [None, "truncated", "blank"]
    cases = list(itertools.product(itertools.product("sua?", faults), repeat=length))
    for turns in random.Random(length).sample(cases, min(len(cases), 250)):
        rows = [repair.Turn(i, r, "t", f) for i, (r, f) in enumerate(turns)]
        found = repair.summary(rows)
        assert (found[5], found[6]) == _cheapest_repair(turns), turns


def test_long_conversation_leaves_memory():
    """Turns are settled while the rest is still being read."""
    read = 0

    def turns():
        nonlocal read
        for i in range(3000):
            read += 1
            yield repair.Turn(i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", "t.", None)

    ahead = max(read - place for place, _ in enumerate(repair.edits(turns())))
    assert read == 3000 and ahead < 200


def test_repair_of_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Yes"),
            (2, 0, None, None), (3, 1, "assistant", "Alone. "), (4, 0, "user", "a." * 400_000), (4, 1, "assistant", "b."), (None, 0, "user", "No id?")]
    given = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, seen string")
    report = {r.conv_id: r for r in repair.repair_report(given).collect()}
    lines = "system:Be kind.\nuser:Hi!\nassistant:Yes"
    assert tuple(report[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDK", hashlib.sha256(lines.encode()).hexdigest())
    assert tuple(report[2])[1:] == (0, 1, 0, 0, 0, 3, "D", hashlib.sha256().hexdigest())
    assert report[3].audit == "IK" and report[None].audit == "KI" and report[4].cost == 0
    turns = repair.repaired_turns(given)
    assert [tuple(r)[1:] for r in turns.where("conv_id = 3").collect()] == [(1, "user", "", "I", None), (2, "assistant", "Alone. ", "K", 1)]
    assert repair.repair_report(given.limit(0)).count() == 0


def _overlap(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, named = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in runs:
                hit.update(range(i, i + size))
                named.add(str(item_id))
    return len(doc), len(hit), sorted(named)


@pytest.mark.parametrize("block", [overlap.BLOCK_WORDS, 20])
def test_overlap_equals_comparing_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK_WORDS", block)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(["a", "b", "c", "d4", "é"], k=rng.randint(0, 9)))) for i in range(14)]
    items += [(20, None), (21, ""), (22, "b"), (23, items[3][1]), (3, items[3][1])]
    docs = [(i, " ".join(rng.choices(["A", "b", "C", "d4", "é", "x", "...", "b-a"], k=rng.randint(0, 60)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "a b c " * 40_000), (5, docs[5][1])]
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, id string, marks int")
    b = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, n_words string")
    for window in (4, 6):
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in overlap.benchmark_overlap(d, b, window).collect()}
        assert found == {i: _overlap(t, items, window) for i, t in docs}
    assert overlap.benchmark_overlap(d, b.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    assert overlap.benchmark_overlap(d.limit(0), b).count() == 0


def test_items_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Só é. {item.upper()}! Then more words than the item itself had, so that the rest of it stays."), (2, item), (3, None), (4, "clean")]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, gone string")
    left = overlap.without_benchmarks(d, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == d.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: docs[0][1].replace(item.upper(), ""), 3: None, 4: "clean"}

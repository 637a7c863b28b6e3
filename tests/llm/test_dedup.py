"""Exact copies, near copies and repeated lines against brute force on small rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import drop_exact_copies, exact_copies
from tallyhouse.llm.line_dedup import drop_site_boilerplate
from tallyhouse.llm.simhash import fingerprint_links, simhash_groups

# Made-up texts: copies that differ in white space, empty, NULL and repeated rows.
TEXTS = [(1, "a b c"), (2, "ab  c\n"), (3, "abc"), (4, None), (5, ""), (6, " \t\x0b"), (7, "A b c"), (8, "x" * 50_000),
         (9, "x" * 50_000), (7, "A b c"), (None, "n"), (10, " abc"), (None, "nn")]
DOCS = "doc_id long, text string"


def _expected(rows):
    groups = {}
    for id_, text in rows:
        plain = (text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
        groups.setdefault(plain, []).append((-len(text or ""), id_ is None, id_ or 0, id_))
    return {(id_, min(v)[3], len(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for *_, id_ in v}


def test_exact_copies_match_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, DOCS).withColumn("digest", F.lit(1)).withColumn("content", F.lit("clash"))
    rows = exact_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {(r.doc_id, r.keep_id, r.group_size, r.digest) for r in rows} == _expected(TEXTS)
    for digest, group in itertools.groupby(sorted(rows, key=lambda r: r.digest), key=lambda r: r.digest):
        assert sum(r.kept for r in group) == 1, digest


def test_different_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    rows = exact_copies(docs, digest=lambda content: F.lit("same")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {x[:3] for x in _expected(TEXTS)}


def test_dropping_copies_keeps_one_whole_row_of_each_text(spark):
    docs = spark.createDataFrame(TEXTS, DOCS).withColumn("keep_id", F.lit("own"))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(x) for x in {(e[1], e[3]): e[1] for e in _expected(TEXTS)}.values())
    assert drop_exact_copies(docs.limit(0)).count() == exact_copies(docs.limit(0)).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(ids, marks, bits):
    label = dict.fromkeys(range(len(ids)))
    for start in label:
        if label[start] is None:
            todo, found = [start], set()
            while todo:
                at = todo.pop()
                if at not in found:
                    found.add(at)
                    todo += [k for k in label if (marks[k] ^ marks[at]).bit_count() <= bits]
            first = min((ids[k] for k in found if ids[k] is not None), default=None)
            label.update(dict.fromkeys(found, (first,)))
    return [x[0] for x in label.values()]


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"word{k}" for k in range(300)]
    base = [rng.choices(words, k=rng.choice([1, 2, 3, 40, 400])) for _ in range(25)]
    near = [[*text[:k], "Other", *text[k + 1:]] for text in base for k in rng.sample(range(len(text)), min(3, len(text)))]
    texts = [" ".join(text) for text in base + near] + [None, "", " \n", "One two", "one TWO", "long " * 70_000]
    rows = [*enumerate(texts, 1), (3, texts[2]), (None, texts[0]), (None, "alone here now")]
    got = simhash_groups(spark.createDataFrame(rows, DOCS).withColumn("fingerprint", F.lit("x")), subtrie_rows=8).collect()
    marks = [_fingerprint(text) for _, text in rows]
    want = zip((r[0] for r in rows), marks, _components([r[0] for r in rows], marks, 3), strict=True)
    assert sorted(map(str, ((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got))) == sorted(map(str, want))
    assert simhash_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_crowded_subtries_are_cut_without_losing_links(spark):
    rng = random.Random(4)
    values = sorted({sum(1 << bit for bit in rng.sample(range(0, 64, 4), rng.randint(0, 6))) for _ in range(400)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 3, subtrie_rows=20).collect()
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for link in links:
        a, b = link.a % (1 << 64), link.b % (1 << 64)
        assert (root(a), root(b)) and a != b
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert [root(v) for v in values] == _components(values, values, 3)


def test_repeated_lines_go_from_their_site_only(spark):
    # Made-up pages: a menu on every page of one site, and the same line once on another.
    pages = [(k, f"http://A.example/{k}", f"<p>Menu &amp; more</p><div>text {k}</div><script>x</script>") for k in range(8)]
    pages += [(20, "https://b.example", "<p>Menu &amp; more</p>only"), (21, None, None), (22, "nonsense", ""), (3, *pages[3][1:]), (None, "http://a.example", "x<br>y")]
    rows = drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    got = sorted((str(r.page_id), r.host, r.text, r.dropped_lines) for r in rows)
    want = [(str(k), "a.example", f"text {k}", 1) for k in [*range(8), 3]]
    want += [("20", "b.example", "Menu & more\nonly", 0), ("21", "", "", 0), ("22", "", "", 0), ("None", "a.example", "x\ny", 0)]
    assert got == sorted(want)
    assert drop_site_boilerplate(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_small_sites_lose_repeated_lines_too(spark):
    # Made-up pages: two of one site with the same footer, and a site of one page.
    pages = [(1, "http://a.example/1", "one<br>Footer"), (2, "http://a.example/2", "two<br>Footer"), (3, "http://b.example", "three<br>Footer")]
    rows = drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "one", 2: "two", 3: "three\nFooter"}

"""The corpus operators on small made-up corpora, odd rows included, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash

sys.path.insert(0, str(Path(__file__).parent))
from corpora import frame, invented_texts

from kpilake.llm import decontamination, fingerprints, html_text, licenses, mixing, quality, simhash, token_store
from kpilake.llm.components import connected_components
from kpilake.llm.shared import stored_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simhash_of(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= radius)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return group


def test_near_duplicates(spark):
    rows = invented_texts(5)
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: simhash_of(t or "") for i, t, _ in rows}
    assert found == {i: (prints[i], g) for i, g in groups_of(prints, 3).items()}
    lone = simhash.near_duplicates(frame(spark, [(None, "a b c", "s"), (3, "a b c", "s"), (3, "a b c", "s")]))
    assert sorted(map(str, (r.component_id for r in lone.collect()))) == ["3", "3", "None"]
    assert simhash.near_duplicates(frame(spark, rows).limit(0)).collect() == []


@pytest.mark.parametrize("largest", [8, 2048])
def test_links_of_crowded_buckets(spark, largest):
    rng = random.Random(largest)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(250)}
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in nodes.items()], "node long, bits long")
    linked = {r.node: r.component for r in connected_components(simhash.near_links(table, 3, largest)).collect()}
    assert {i: linked.get(i, i) for i in nodes} == groups_of(nodes, 3)


def test_tokens_round_trip(spark):
    rows = [*invented_texts(6), (2000, "a\x1cb c İstanbul <|endoftext|>don't é 12", "s"), (None, "no id", "s")]
    folder = stored_path(spark, "tokens")
    token_store.write_tokens(frame(spark, rows), folder, TOKENIZER, 2, by_word=True, segment_tokens=500)
    found = token_store.read_documents(spark, folder).orderBy("start").collect()
    from tokenizers import Tokenizer

    plain, everything = Tokenizer.from_file(TOKENIZER), []
    for row, (i, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0]))):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, len(everything), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        everything += ids
    for at in (0, 1, 499, 500, 501, len(everything) - 1):
        assert token_store.read_token(spark, folder, at) == everything[at]
    with pytest.raises(IndexError):
        token_store.read_token(spark, folder, len(everything))


def test_codes_read_at_any_place():
    ids = np.random.default_rng(0).choice([0, 255, 256, 70_000, (1 << 32) - 1], 3000)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_empty_token_store(spark):
    folder = stored_path(spark, "tokens")
    token_store.write_tokens(frame(spark, []), folder, TOKENIZER, 2)
    assert token_store.read_documents(spark, folder).collect() == []


def test_mix_reaches_weights_and_repeats_itself(spark):
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3] if i % 9 else None) for i in range(6000)]
    docs = frame(spark, rows)
    weights = spark.createDataFrame([("a", 1.0), ("b", 30.0), ("c", -1.0), (None, 4.0), ("other", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=2.0)
    assert mixed.columns == docs.columns
    size = {r.source: r.size for r in mixed.selectExpr("source", "length(text) n").groupBy("source").agg({"n": "sum"}).toDF("source", "size").collect()}
    whole = sum(len(t) for *_, t, s in [(i, t, s) for i, t, s in rows])
    assert "c" not in size and size["b"] / whole == pytest.approx(2 * 30 / 35, rel=0.05)
    assert size[None] / whole == pytest.approx(2 * 4 / 35, rel=0.1)
    again = mixing.mix_sources(docs, weights, total=2.0)
    assert [(r.doc_id, r.copy_no) for r in mixed.collect()] == [(r.doc_id, r.copy_no) for r in again.collect()]
    assert mixing.mix_sources(docs.limit(0), weights).collect() == []


def test_leaks_with_changed_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    items = [(n, " ".join(rng.choices(words, k=30))) for n in range(6)]
    changed = items[1][1].split()
    changed[4], changed[11], changed[20] = "other", "words", "here"
    rows = [(i, " ".join(rng.choices(words, k=80)), "s") for i in range(40)]
    rows += [(100, "Before: " + items[0][1].upper() + "! After.", "s"), (101, "x y " + " ".join(changed), "s"), (102, " ".join(items[2][1].split()[12:]), "s")]
    rows += [(None, items[3][1], "s"), (103, None, "s"), (104, "", "s"), (105, items[4][1], "s"), (105, items[4][1], "s")]
    benchmark = spark.createDataFrame([*items, (7, None), (8, "too short"), (None, items[0][1])], "item_id long, text string")
    docs = frame(spark, rows)
    found = {(r.doc_id, r.item_id): (r.position, r.n_same) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {
        (100, 0): (1, 30), (100, None): (1, 30), (101, 1): (2, 27), (102, 2): (-12, 18), (None, 3): (0, 30), (105, 4): (0, 30)
    }
    left = decontamination.remove_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [*range(40), 103, 104]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_leaks_in_pieces_and_short_items(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    item, long = rng.choices(words, k=30), rng.choices(words, k=59)
    signs = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 20)))
    pieces = [*item[:10], "put", *item[10:20], "in", *item[20:]]
    texts = [pieces, ["so", *long[20:45], "end"], ["Is", "it", "blue", "today"], ["it", "blue", "is"], [signs[:9] + "x" + signs[10:] + signs[:3]], long[:9], item[:10]]
    docs = frame(spark, [(n, " ".join(rng.choices(words, k=40) + t + rng.choices(words, k=40)), "s") for n, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(long)), (2, "Is it blue?"), (3, signs), (4, "...")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_same for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0): 30, (1, 1): 25, (2, 2): 3, (4, 3): 19}


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    seen, unseen = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    network = quality.fit(docs, seen)
    scored = quality.with_scores(docs.join(unseen, "doc_id"), network).collect()
    right = np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored])
    assert right > 0.93
    odd = frame(spark, [(1, None, "s"), (2, "", "s"), (3, "word " * 50_000, "s"), (None, "\0", "s")])
    assert all(0 <= r.score <= 1 for r in quality.with_scores(odd, network).collect())
    assert quality.with_scores(odd.limit(0), network).collect() == []


def test_fingerprints_compare_edits(spark):
    rows = invented_texts(8)
    docs = frame(spark, rows)
    rarity = fingerprints.rarity_of(fingerprints.level_counts(docs))
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, rarity).collect()}
    order = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].near_edited == 1) or edited != text
    prints = {}
    for i, text in order:
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    assert fingerprints.compare_with_edits(docs.limit(0), rarity).collect() == []
    assert {r.fingerprint for r in fingerprints.with_fingerprints(docs, rarity).collect()} == set(prints.values())


def test_entropy_of_windows():
    data = np.random.default_rng(1).integers(97, 110, 500).astype(np.uint8)
    levels = fingerprints.entropy_levels(data)
    for at in range(0, len(levels), 23):
        counts = np.bincount(data[at : at + 64])
        share = counts[counts > 0] / 64
        assert abs(levels[at] - -(share * np.log2(share)).sum() / 6 * 255) <= 1


PAGE = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="article comments-open">
<div class="cookie-notice">We use cookies, many, many of them, and say so at length right here.</div>
<nav><a href="/">Home</a></nav><div id=main><div class="post"><h1>Head &amp; line</h1><p>First paragraph, with
commas,   and <a href=x>enough</a> text.<p>Second paragraph<br>goes on, &eacute;t&#233;, for a while longer.
<ul><li>One item<li>Two</ul><form><input><button>Send</button></form></div>
<div class="comments"><p>I liked this, really, a lot, and so, I think, will you, dear reader.</p></div></div>
<footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "just text"), (5, "<p>open <b>tag"), (6, "<div>" * 3000 + "deep" + "<p>" * 3000)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert found == {
        1: "Head & line\n\nFirst paragraph, with commas, and enough text.\n\nSecond paragraph goes on, été, for a while longer."
        "\n\nOne item\n\nTwo",
        2: "", 3: "", 4: "just text", 5: "open tag", 6: "deep",
    }


def test_short_text_beside_the_longest_part():
    body = "<div class=body>" + "<p>A long paragraph, with commas, that goes on for quite a while, as articles do.</p>" * 9 + "</div>"
    around = "<h1>Title</h1><p>Short lead.</p>{}<figure><figcaption>A caption</figcaption></figure><ul><li>One</ul><section><h2>End</h2><p>Bye.</p></section>"
    links = "<ul><li><a href=x>Elsewhere</a><li><a href=y>More</a></ul>"
    for page in ("<nav>Menu</nav><article>{}</article><p>Call us</p>", "<main>{}</main>", "<div>{}" + links + "</div>"):
        found = html_text.main_text("<body>" + page.replace("{}", around.replace("{}", body)) + "</body>").split("\n\n")
        assert found[:2] + found[11:] == ["Title", "Short lead.", "A caption", "One", "End", "Bye."]
    assert html_text.main_text(f"<main><h1>Title</h1><article>{body}</article></main>").startswith("Title\n\nA long")


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("LICENSE", "All rights reserved."), ("lib/x/COPYING.txt", "MIT License\n\nReleased under the MIT license."),
        ("lib/x/deep/er/a.py", "import os"), ("lib/y.py", "# Licensed under the Apache License,\n# Version 2.0\n\nimport os"),
        ("lib/z.py", "the mit of version two is a general thing"), ("b.py", None), (None, "x"), (None, "Licensed under CC BY-NC 4.0."),
        ("lib/z.py", "the mit of version two is a general thing"),
    ]
    found = licenses.scan_licences(spark.createDataFrame([(*f, 5.0) for f in files], "path string, text string, score double"))
    rows = sorted(((r.path or "", r.licence, r.inherited_from) for r in found.collect()), key=str)
    assert rows == sorted([
        ("LICENSE", "Proprietary", None), ("lib/x/COPYING.txt", "MIT", None), ("lib/x/deep/er/a.py", "MIT", "lib/x/COPYING.txt"),
        ("lib/y.py", "Apache-2.0", None), ("lib/z.py", "Proprietary", "LICENSE"), ("lib/z.py", "Proprietary", "LICENSE"),
        ("b.py", "Proprietary", "LICENSE"), ("", None, None), ("", "CC-BY-NC-4.0", None),
    ], key=str)


def test_licence_texts_and_file_headers(spark):
    full = dict(licenses.full_texts())
    gpl = ["Foo is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    texts = {  # the holders are made up
        "Apache-2.0": full["Apache-2.0"].split("APPENDIX")[0], "GPL-2.0": full["GPL-2.0"], "LGPL-3.0": full["LGPL-3.0"],
        "BSD-3-Clause": full["BSD-3-Clause"], "BSD-2-Clause": "Copyright 2020 Acme Inc. All rights reserved.\n" + full["BSD-2-Clause"],
        "ISC": "".join(f"// {line}\n" for line in full["ISC"].splitlines()) + "int main() { return 0; }\n" * 300,
        "Proprietary": "Copyright 2020 Acme Inc. All rights reserved.", "MIT": "// SPDX-License-Identifier: MIT\nint x;",
        "GPL-3.0": "#!/bin/sh\n" + "".join(f"# {line}\n" for line in gpl) + "#\n# Foo lists files.\nls\n",
    }
    found = licenses.licence_statements(spark.createDataFrame(list(texts.items()), "key string, text string"))
    assert {r.key: r.licence for r in found.collect()} == {name: name for name in texts}


def test_encoding_word_by_word_equals_encoding_whole_texts():
    by_word, whole = token_store.text_encoder(TOKENIZER, by_word=True), token_store.text_encoder(TOKENIZER)
    odd = ["", " \n ", "It's. DON'T, i'm!", "É. été, İ. ΟΔΟΣ.", "a\tb\x85c. 3,a.", "Wort### Größe, größe GRÖßE", "x<|endoftext|>, <|endoftext|>"]
    letters = [f"Q{chr(c)}x. {chr(c)}" for c in range(33, 0x600)]
    assert [by_word(t) for t in odd + letters] == [whole(t) for t in odd + letters]


ARTICLE = "<p>A long paragraph, with commas, that goes on for quite a while, as articles do.</p>" * 4
WHOLE = "\n\n".join(["A long paragraph, with commas, that goes on for quite a while, as articles do."] * 4)


@pytest.mark.parametrize("page", [
    *[f"<nav>Menu</nav><div class='{c}'>{ARTICLE}<div class=sidebar>Call us today.</div></div>" for c in ("content has-sidebar", "layout no-sidebar", "wrapper header-fixed")],
    f"<form action=x><nav>Menu</nav><div>{ARTICLE}</div><input><button>Send</button></form>",
    f"<div>{ARTICLE}</div><div id=comments><p>I liked this, really, a lot, and so will you, dear reader, I am sure of that.</p></div>",
])
def test_frames_around_the_page(page):
    assert html_text.main_text(page) == WHOLE


def test_tags_end_where_browsers_end_them():
    assert html_text.main_text("<p>See <a title=Bob's>it</a> here, it's <b x='>'>fine</b></p><p>more 'text' E = <math><mi>m</mi></math></p>") == "See it here, it's fine\n\nmore 'text' E = m"
    assert html_text.main_text("<p>wo​rd﻿ and  more</p>") == "wo​rd﻿ and more"
    for hostile in ("<x" * 500_000, "<x a='" * 150_000, "<!--" * 250_000, "<div>a" * 60_000):  # quadratic time would take hours
        html_text.main_text(hostile)


def test_pages_that_are_missing(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>", "old")], "page_id long, html string, text string")
    assert html_text.extract_main_text(pages.limit(0)).collect() == []
    assert html_text.extract_main_text(pages.unionByName(pages)).select("text").collect() == [("x",), ("x",)]


def test_a_large_bucket_is_compared_in_parts():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, dtype=np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, 2000, dtype=np.uint64))
    tracemalloc.start()
    joined, label = simhash._group_links(prints, np.arange(2000), 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert joined.tolist() == list(range(1, 2000)) and not label.any() and peak < 16e6

"""Corpus operators on small odd tables: nulls, empty and repeated rows, clashing columns, long texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelens.llm import (decontamination, exact_duplicates, fuzzy_lines, html_text, language, near_duplicates, packing,
                          quality, quotations, repeated_spans)

# Made-up prose: numbered words, so that passages are distinct unless they are copied on purpose.
LONG = " ".join(f"w{i}" for i in range(3000))
PASSAGE = " ".join(f"p{i}" for i in range(60))
ROWS = [(1, "One  small text"), (2, "One small text"), (3, None), (4, ""), (5, LONG), (6, LONG + " end"), (6, LONG + " end"),
        (7, PASSAGE + " tail one"), (8, "head two é\n" + PASSAGE), (9, "..."), (None, "no id here"), (10, "a\nb\n\nb")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in ROWS],
                                 "doc_id long, text string, id string, key int, line string")


OPERATORS = [
    near_duplicates.near_duplicate_groups, exact_duplicates.exact_duplicate_groups, fuzzy_lines.repeated_lines,
    repeated_spans.remove_repeated_spans,
    lambda d: quality.score_quality(d, quality.train(d.limit(0), d.limit(0).withColumn("quality", d.key))),
    lambda d: language.identify_language(d, language.train(d, lang_col="id")),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: decontamination.find_passages(d, d.limit(0), item_col="doc_id"),
    lambda d: html_text.extract_pages(d, "doc_id", "id", "text"),
    lambda d: quotations.link_quotations(d, "doc_id", order_col="doc_id"),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_gives_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got[5] == (2996, 5, True) and got[6] == (2997, 5, False)
    assert got[2] == (1, 1, False) and got[3] == (0, 3, True) and got[4] == (0, 4, True)


def test_near_duplicates_link_chains_of_a_large_group(spark):
    # Each text differs from the one before by two words, so only neighbours are similar enough.
    words = [f"c{i}" for i in range(120)]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(words)))
        words[2 * i % 120], words[(2 * i + 1) % 120] = f"n{i}a", f"n{i}b"
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_exact_duplicates(spark, docs):
    rows = exact_duplicates.exact_duplicate_groups(docs, block_chars=100).collect()
    assert len(rows) == len(ROWS)
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in ROWS]
    for r in rows:
        same = [i for (i, _), t in zip(ROWS, texts) if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == min((x for x in same if x is not None), default=None)


def test_repeated_spans(docs):
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert got[5].n_removed == 0 and got[6].n_removed == len(LONG)
    assert (got[8].n_removed, got[8].n_spans) == (len(PASSAGE), 1)
    assert got[8].kept_sha256 == hashlib.sha256("head two é\n".encode()).hexdigest() and got[3].n_bytes == 0


def test_repeated_spans_in_many_chunks_shuffle_the_texts_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(repeated_spans, "PART_BYTES", 5000)
    rng = random.Random(7)
    # Made-up texts: pieces of a few passages between random letters.
    passages = ["".join(rng.choices("abcé ", k=150)) for _ in range(4)]
    texts = {}
    for i in range(60):
        a, b = sorted(rng.choices(range(150), k=2))
        texts[i] = "".join(rng.choices("xyz", k=rng.randrange(40))) + rng.choice(passages)[a:b] + "-" * rng.randrange(70)
    first, expected = {}, {}
    for i, text in texts.items():
        data = text.encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        hit = {k + j for k, w in enumerate(windows) if first.setdefault(w, i) < i for j in range(50)}
        kept = bytes(x for k, x in enumerate(data) if k not in hit)
        expected[i] = (len(data), len(hit), len(hit - {k + 1 for k in hit}), hashlib.sha256(kept).hexdigest())
    out = repeated_spans.remove_repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == expected
    assert out._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 2


def test_benchmark_passages_in_one_and_in_many_blocks(spark, docs):
    items = [(1, " ".join(f"p{i}" for i in range(5, 17))), (2, "HEAD two"), (None, "tail one"), (4, None), (5, "w7 w9")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 1):
        found = decontamination.find_passages(docs, benchmark, keep_text=True, block_bytes=size)
        digest = {r.doc_id: r for r in decontamination.contamination_digest(found).collect()}
        assert (digest[7].n_hit, digest[7].n_items, digest[8].n_hit, digest[8].n_items) == (14, 1, 14, 2)
        assert not digest[5].contaminated and digest[3].n_words == 0
        clean = {r.doc_id: r.text for r in decontamination.remove_passages(found).collect()}
        assert clean[8].startswith("é\np0 p1 p2 p3 p4") and "p16" not in clean[8] and clean[5] == LONG


def test_fuzzy_lines_keep_one_occurrence(spark):
    line = " ".join(f"licence{i}" for i in range(300))
    rows = [(1, line + "\nfirst"), (2, "second\n" + line.upper()), (3, line + "\n" + line), (4, None)]
    got = {r.doc_id: r.removed for r in
           fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [1], 3: [0, 1], 4: []}


def test_frequent_line_has_the_keys_of_a_rare_one(spark):
    line = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, 1, line)], "id long, key long, text string")
    copies = docs.select("id", "key", F.repeat(F.concat("text", F.lit("\n")), F.lit(400)).alias("text"))
    none = fuzzy_lines._lines(docs.limit(0))
    rare, frequent = (sorted(fuzzy_lines._keys(fuzzy_lines._lines(x), none, 0.8).collect()) for x in (docs, copies))
    assert rare == frequent and len(rare) == fuzzy_lines.SKETCH


def _removed(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in fuzzy_lines.repeated_lines(docs).collect() if r.removed}


def test_fuzzy_lines_find_changed_words(spark):
    # Made-up lines of 4 to 120 words; the second of each pair has about one word in ten changed.
    lines = []
    for n in (4, 7, 10, 15, 40, 120):
        words = [f"w{n}x{i}" + "abc" for i in range(n)]
        lines += [" ".join(words), " ".join(w.replace("w", "v").replace("x", "y") if i % 10 == 2 else w for i, w in enumerate(words))]
    lines += ["thnt.", "thnd.", "abcdefghij", "abXdefgYij", "unlike", "nothing of this stands elsewhere"]
    assert _removed(spark, lines) == {1, 3, 5, 7, 9, 11, 13, 15}


def test_fuzzy_lines_link_similar_lines_that_differ_from_the_first(spark):
    # Made-up lines: all start with the same words, but only neighbours are similar.
    lines = [" ".join(["all", "have", "this"] + [f"g{i // 2}w{k}" for k in range(30)] + [f"end{i}"]) for i in range(12)]
    assert _removed(spark, lines) == {1, 3, 5, 7, 9, 11}


def test_fuzzy_lines_find_most_pairs_of_brute_force(spark):
    # Made-up lines of 5 to 90 words with three altered versions of each; half of them also share one passage.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9)))
    passage, lines = [word() for _ in range(30)], []
    for i in range(60):
        words = [word() for _ in range(rng.randint(5, 60))] + passage * (i % 2)
        for _ in range(4):
            lines.append(" ".join(word() if rng.random() < 0.05 else w for w in words))
    lines = spark.createDataFrame([(x,) for x in set(lines)], "line string").withColumn("h", F.xxhash64("line"))
    few = lines.where(fuzzy_lines._few_words(F.col("line")))
    found = {r.node: r.component for r in fuzzy_lines._line_groups(lines, few, 0.8).collect()}
    a, b = lines.repartition(8).alias("a"), lines.alias("b")
    longest = F.greatest(F.length("a.line"), F.length("b.line"))
    pairs = (a.join(b, F.col("a.h") < F.col("b.h")).where(F.levenshtein("a.line", "b.line") <= 0.2 * longest)
             .select(F.col("a.h").alias("u"), F.col("b.h").alias("v")).collect())
    met = sum(found.get(u, u) == found.get(v, v) for u, v in pairs)
    assert len(pairs) > 200 and met >= 0.95 * len(pairs), (met, len(pairs))
    # Whatever is in one group is also connected by brute force.
    root = {}
    for u, v in pairs:
        old, new = root.get(u, u), root.get(v, v)
        root.update({x: new for x in [u, v, old, *(x for x, r in root.items() if r == old)]})
    assert all(root[node] == root[component] for node, component in found.items())


def test_long_lines_are_compared_by_edits(spark):
    # Made-up lines of 1800 characters: a letter of every word changed, and a third of the words replaced.
    words = [f"word{i:04}" for i in range(200)]
    others = [[w.replace("w", "v") for w in words], [w if i % 3 else "xxxxxxxx" for i, w in enumerate(words)]]
    rows = spark.createDataFrame([(" ".join(words), " ".join(x)) for x in others], "a string, b string")
    got = rows.select(fuzzy_lines._similar(F.col("a"), F.col("b"), 0.8).alias("same")).collect()
    assert [r.same for r in got] == [True, False]


def test_every_pair_of_lines_with_a_common_key_is_compared(spark, monkeypatch):
    # Made-up lines that share one key; 0 to 2 are in one group, and of the others 3 and 7, and 4 and 2, are similar.
    monkeypatch.setattr(fuzzy_lines, "BLOCK_LINES", 2)
    lines = [chr(97 + i) * 20 for i in range(10)]
    lines[7], lines[4] = lines[3] + "x", lines[2] + "x"
    texts = spark.createDataFrame(list(enumerate(lines)), "h long, line string")
    members = texts.select("h", F.explode(F.array(F.lit(5), F.lit(6))).alias("key"))
    labels = spark.createDataFrame([(1, 0), (2, 0)], "node long, component long")
    found = fuzzy_lines._links_across(members, labels, texts, 0.8).collect()
    assert sorted(tuple(sorted(r)) for r in found) == [(2, 4), (3, 7)]


def test_fuzzy_lines_tell_very_long_lines_apart(spark):
    texts = [[f"{x}{i}" for i in range(20000)] for x in "abc"]
    assert _removed(spark, [" ".join(t + end) for t in texts for end in ([], ["end"])]) == {1, 3, 5}


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path, sequence_tokens=512).collect()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in ROWS}
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in ROWS)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 for n in filled.values())


def test_quality_and_language_on_held_out_documents(spark, sf_dir):
    texts, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(texts, labels.where("doc_id % 2 = 0"))
    rows = quality.score_quality(texts, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.95
    model = language.train(texts.where("doc_id % 2 = 0"))
    rows = language.identify_language(texts, model).join(texts.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_language_without_letters(docs):
    got = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.train(docs, lang_col="id")).collect()}
    assert got[9] == got[3] == got[4] == "und" and got[1] == "x"


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><li>Menu</li></nav>
      <div class="cookie-notice">Cookies</div><article><h1>Caf&eacute; &amp; bar</h1><p>One <b>two</b><br>three<p>Four
      <script>var x = "</p>";</script><form>Mail <input></form><div class="comments"><p>Nice!</p></div></article>
      <aside>Side</aside><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Café & bar\n\nOne two three\n\nFour"
    assert html_text.main_text(None) == "" and html_text.main_text("plain < text <a hr") == "plain < text"


def test_template_text_of_a_host_is_left_out(spark):
    pages = [(i, f"http://h/{i}", f"<div><p>Same on all</p><p>Own {i}</p></div>") for i in range(8)]
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Own {i}" for i in range(8)}


def _page_texts(spark, bodies):
    pages = [(i, f"http://h/{i}", body) for i, body in enumerate(bodies)]
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r.text.split("\n\n") for r in sorted(got)]


def test_notice_repeated_inside_articles_is_left_out(spark):
    # Made-up pages: the notice has no telling name; the heading belongs to the article, and copies are kept whole.
    page = "<article><h2>Summary</h2><p>Story {0} begins with {0}</p><p>Read us daily</p><p>And {0} ends it</p></article>"
    got = _page_texts(spark, [page.format(i) for i in range(8)])
    assert got == [["Summary", f"Story {i} begins with {i}", f"And {i} ends it"] for i in range(8)]
    assert all(len(x) == 4 for x in _page_texts(spark, [page.format(1)] * 8))


def test_template_classes_are_ordered_and_nested(spark):
    def page(*texts):
        return "".join(f"<p>{x}</p>" for x in texts)

    # Made-up pages: two texts of all pages change places; two others cross the larger class.
    swapped = [page("top", *(["one", "two"] if i % 2 else ["two", "one"]), f"own {i}") for i in range(10)]
    assert all(set(x) == {"one", "two", f"own {i}"} for i, x in enumerate(_page_texts(spark, swapped)))
    crossing = [page("a", *["x"] * (i > 0), "b", *["y"] * (i > 0), "c", f"own {i}") for i in range(10)]
    assert _page_texts(spark, crossing) == [["own 0"]] + [["x", "y", f"own {i}"] for i in range(1, 10)]


def test_quotations_build_a_thread(spark):
    # Made-up mail: the second message quotes the first, the third quotes both.
    rows = [(1, "Shall we meet?"), (2, "Yes.\n> shall  we meet?"), (3, "Good\n> Yes.\n>> Shall we meet?"), (4, "Hello"),
            (5, "Odd\n> never said"), (6, None)]
    got = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.text) for r in got} == {
        1: (1, None, 0, "Shall we meet?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good"), 4: (4, None, 0, "Hello"),
        5: (5, None, 0, "Odd"), 6: (6, None, 0, "")}

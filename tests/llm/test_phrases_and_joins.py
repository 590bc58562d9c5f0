"""Phrase collocations, spelling variants and the similarity join against brute force on small, odd tables."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gamelens.llm import collocations, near_duplicates, similarity_join, spelling

LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, n int, word string, node string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x", "y") for i, t, lang in rows], SCHEMA)


def _texts(count, vocabulary, words, seed):
    """Made-up texts of random words, with repeated passages, odd white space and punctuation."""
    pick = random.Random(seed)
    names = [f"w{i}" for i in range(vocabulary)]
    passage = [pick.choice(names) for _ in range(words)]
    for i in range(count):
        text = [pick.choice(names) for _ in range(pick.randrange(words))] + passage[pick.randrange(words):]
        yield "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in text).replace("w1 ", "W1 ")


ODD = [(None, "no id a b a b", "en"), (900, None, "en"), (901, "", None), (902, " ., \n", "en"), (903, "One é É", None)]


def _phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k, i in itertools.product(range(1, 6), range(len(words))):
                if i + k <= len(words):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    for lang, f in counts.items():
        found = []
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_brute_force(spark, top):
    rows = [(i, t, "en" if i % 3 else "de") for i, t in enumerate(_texts(60, 12, 40, 1))] + ODD
    got = collocations.collocations(_docs(spark, rows), least=4, top=top).collect()
    want = sorted(_phrases(rows, 4, top))
    assert sorted(map(tuple, got)) == want and len(want) >= 2 * min(top, 20)


def test_each_frequent_phrase_is_read_in_one_part(spark):
    # Made-up chunks: the same ten words in each of eight parts.
    words = " ".join(f"w{i}" for i in range(10))
    chunks = (spark.range(8, numPartitions=8).select(F.lit("en").alias("lang"), F.lit(10).alias("words"), F.lit(words).alias("chunk"),
                                                     F.lit(1).cast("long").alias("n"), F.xxhash64("id").alias("part")))
    frequent, filters = collocations._frequent_phrases(chunks, 3, 8)
    got = [r.phrase for r in collocations._phrase_texts(chunks, frequent, filters).collect()]
    names = words.split()
    assert sorted(got) == sorted(" ".join(names[i:i + k]) for k in (1, 2, 3) for i in range(11 - k))


def test_collocation_scores_pass_64_bits(spark):
    # 1000 * count * words is about 10 ** 22 here; the table stands for a corpus too large for a test.
    counts = spark.createDataFrame([("en", "a b", 10 ** 9), ("en", "a", 3 * 10 ** 9), ("en", "b", 7 * 10 ** 9)],
                                   "lang string, phrase string, a long")
    totals = spark.createDataFrame([("en", 10 ** 13)], "lang string, n long")
    [row] = collocations.rank_phrases(counts, totals, top=10).collect()
    assert row.score == 1000 * 10 ** 9 * 10 ** 13 // (21 * 10 ** 18)


def test_word_counts(spark):
    rows = [(1, "Ab aB\u00e9x\u00c9 x1y", "en"), (2, "ab\u0101ab \u20ac", "en"), *ODD]
    got = {r.word: r.n for r in spelling.count_words(_docs(spark, rows)).collect()}
    assert got == Counter(re.findall("[A-Za-z\u00c0-\u00ff]+", " ".join(t or "" for _, t, _ in rows).translate(LOWER)))


def test_spelling_variants_equal_brute_force(spark):
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(3, 8))): pick.randrange(1, 200) for _ in range(400)}
    words |= {"long" * 3000: 9, "long" * 3000 + "x": 40}
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(
        spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")).collect()}
    words = {w: n for w, n in words.items() if len(w) > 4 and n > 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])

    others = {w: [x for x in words if near(w, x)] for w in words}
    form = {w: min(x, key=lambda v: (-words[v], v)) for w, x in others.items() if x}
    form = {w: x for w, x in form.items() if words[x] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert form and got == {w: (form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def _components(rows, percent):
    sets = []
    for _, text, _ in rows:
        words = re.findall("[^ \t-\r]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    owner = list(range(len(rows)))

    def top(x):
        return x if owner[x] == x else top(owner[x])

    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            owner[top(a)] = top(b)
    least = {}
    for i, (doc, _, _) in enumerate(rows):
        if doc is not None:
            least[top(i)] = min(least.get(top(i), doc), doc)
    return sorted((str(doc), len(sets[i]), least.get(top(i))) for i, (doc, _, _) in enumerate(rows))


@pytest.mark.parametrize("block", [1 << 21, 400])
def test_similar_sets_equal_brute_force(spark, monkeypatch, block):
    # Made-up copies with growing changes, so that some are linked only through others; small blocks divide the groups.
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", block)
    pick, rows = random.Random(5), []
    for group in range(6):
        text = [f"g{group}w{i}" for i in range(pick.choice([4, 30, 120]))]
        for _ in range(25):
            rows.append((len(rows), " ".join(text), "en"))
            for _ in range(pick.choice([0, 1, 3])):
                text[pick.randrange(len(text))] = f"n{len(rows)}x{pick.random()}"
    common = " ".join(f"licence{i}" for i in range(20))
    rows += [(500 + i, f"{common} own{i} text{i}", "en") for i in range(10)] + [rows[3], (3, "another text", "en")] + ODD
    got = similarity_join.similar_sets(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == _components(rows, 80)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Made-up texts around the threshold; a text without an id is the only link between two others.
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 2000)
    pick, words = random.Random(8), [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(f"x{i}n{k}" if k in pick.sample(range(100), 2) else w for k, w in enumerate(words)), "en") for i in range(60)]
    chain = [f"c{i}" for i in range(100)]
    rows += [(i, " ".join(chain[n:] + [f"d{k}" for k in range(n)]), "en") for i, n in ((70, 0), (None, 9), (71, 18))] + ODD
    got = near_duplicates.near_duplicate_groups(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == _components(rows, 80)


@pytest.mark.parametrize("operator", [collocations.collocations, similarity_join.similar_sets,
                                      lambda d: spelling.spelling_variants(spelling.count_words(d))])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, [])).count() == 0

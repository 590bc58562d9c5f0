"""Remove lines that stand almost unchanged in other places of the corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.llm.components import connected_components
from gamelens.session import materialize

#: A line is represented by so many neighbouring pairs among the least hashes of its runs of three words.
SKETCH = 8
#: The same for the lines that are still apart from the first line of their key.
SECOND_SKETCH = 24
#: Lines of fewer words are also represented by strings of as many characters.
FEW_WORDS, STRING_CHARS = 12, 5
#: Lines of fewer characters meet by what is left after one or two deletions.
SHORT_CHARS = 15
#: Bitmaps of 4 KB in the filter that keeps most unneeded lines out of a shuffle.
BITMAPS = 2048
#: Lines that share a key are compared with each other in blocks of about so many.
BLOCK_LINES = 200


def normalized_line(line: Column) -> Column:
    """Lower case, with only one space between words."""
    low = F.lower(F.trim(line))
    # A plain search is far cheaper than the pattern, which few lines need.
    odd = reduce(Column.__or__, [F.contains(line, F.lit(x)) for x in ("  ", "\t", "\x0B", "\f", "\r")])
    return F.when(odd, F.trim(F.regexp_replace(low, r"\s+", " "))).otherwise(low)


def _lines(docs: DataFrame) -> DataFrame:
    # Normalising before the rows are made keeps the filter from normalising a second time.
    lines = F.transform(F.split("text", "\n"), normalized_line)
    return (docs.select("id", "key", F.posexplode(lines).alias("at", "line")).where("line <> ''")
            .withColumn("h", F.xxhash64("line")))


def _few_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) < FEW_WORDS - 1


def _least(lines: DataFrame, parts: Column, count: int) -> DataFrame:
    """``(h, key)``: up to ``count`` keys of each distinct line, from the hashes of its parts.

    The least hashes are put in order, and each key joins two neighbours, as
    one part alone is often common to unlike lines.  Copies of a line are merged
    before the shuffle, however many there are.
    """
    least = F.slice(F.sort_array(F.array_distinct("parts")), 1, count + 1)
    names = [f"k{i}" for i in range(count)]
    # A line with a single part still has the first key.
    keys = [F.when(F.size("least") > (i + 1 if i else 0), F.xxhash64(
        F.get("least", F.lit(i)), F.get("least", F.lit(i + 1)))).alias(k) for i, k in enumerate(names)]
    # The generators keep arrays from being made again for every use, and sorting apart from the functions
    # with a lambda, beside which Spark would interpret it instead of compiling it.
    return (lines.select("h", F.explode(F.array(parts)).alias("parts"))
            .select("h", F.explode(F.array(least)).alias("least")).select("h", *keys)
            .groupBy("h").agg(*[F.min(k).alias(k) for k in names])
            .select("h", F.explode(F.array(*names)).alias("key")).where("key is not null"))


def _keys(lines: DataFrame, few: DataFrame, threshold: float, count: int = SKETCH) -> DataFrame:
    """``(h, key)`` of each distinct line; similar lines have a key in common.

    ``few`` holds the distinct lines of few words.  Another ``count`` also
    draws other parts of the lines.
    """
    seed = F.lit(count)
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    words = lines.select("h", F.explode(F.array(hashes)).alias("words"))
    runs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(1))), lambda x, i: F.xxhash64(
        seed, x, F.get("words", i + 1), F.get("words", i + 2)))
    strings = F.transform(F.sequence(F.lit(1), F.greatest(F.length("line") - (STRING_CHARS - 1), F.lit(1))),
                          lambda i: F.xxhash64(seed, F.substring("line", i, F.lit(STRING_CHARS))))

    def shorter(text: str) -> str:
        return f"transform(sequence(1, length({text})), i -> concat(left({text}, i - 1), substr({text}, i + 1)))"

    edits = F.length("line") * (1 - threshold) + 1e-9
    once, twice = F.expr(shorter("line")), F.expr(f"flatten(transform({shorter('line')}, x -> {shorter('x')}))")
    left = F.when(edits >= 2, F.concat(F.array("line"), once, twice)).when(edits >= 1, F.concat(F.array("line"), once))
    remains = (few.where(F.length("line") < SHORT_CHARS).select("h", F.explode(F.array_distinct(left)).alias("x"))
               .select("h", F.xxhash64("x").alias("key")))
    return _least(words, runs, count).union(_least(few, strings, count)).union(remains)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key other lines have too."""
    # Both sides read the same two columns, so the rows are made and shuffled once.
    dealt = rows.select("h", key).repartition(key)
    groups = dealt.groupBy(key).agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    return dealt.join(groups.where("lo < hi"), key)


def _similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether the edit similarity of two lines is ``threshold`` or more."""
    longest = F.greatest(F.length(a), F.length(b))
    edits = F.floor((1 - threshold) * longest + 1e-9).cast("int")

    def within(limit: Column) -> Column:
        return F.call_function("levenshtein", a, b, limit) >= 0

    # The cost grows with the number of edits allowed, and most similar lines differ in few.
    few = F.floor(edits / 16).cast("int")
    return F.when(F.least(F.length(a), F.length(b)) < threshold * longest, False).when(
        (few > 0) & within(few), True).otherwise(within(edits))


def _probably_in(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines with a hash in ``wanted``, and a few others.

    The filter has a fixed size of 8 MB.  The fuller it is, the more other
    lines pass, which costs time, not correctness.
    """
    bucket = F.pmod(F.col("h"), F.lit(BITMAPS)).alias("bucket")
    place = F.shiftright("h", 20).bitwiseAND(F.lit(32767))
    bitmaps = wanted.groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright("place", 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (lines.select("h", "line", bucket, place.cast("int").alias("place")).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte, F.col("place") % 8) == 1).select("h", "line"))


def _links_across(members: DataFrame, labels: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All links ``(u, v)`` between lines that share a key and are still in different groups.

    The lines outside the largest group of a key meet all lines of the key, in
    blocks, so that many tasks share a large key.  A pair is compared at its
    least common key only.
    """
    component = F.coalesce("component", "h").alias("component")
    labels = labels.withColumnRenamed("node", "h")
    keys = (members.select("key", "h").join(labels, "h", "left").groupBy("key", component).agg(F.count("*").alias("c"))
            .groupBy("key").agg(F.max(F.struct("c", "component")).alias("main"), F.sum("c").alias("n"), F.count("*").alias("k"))
            .where("k > 1 and n > 2")
            .select("key", "main.component", F.ceil(F.col("n") / BLOCK_LINES).cast("int").alias("blocks")))
    places = (members.select("key", "h").join(keys.withColumnRenamed("component", "main"), "key")
              .groupBy("h").agg(F.collect_list(F.struct("key", "main", "blocks")).alias("places")))
    rows = materialize(places.join(labels, "h", "left").join(texts, "h")
                       .select("h", "line", component, F.col("places.key").alias("keys"), F.inline("places")))
    # The rows are few but costly to compare, so they are dealt to a fixed number of tasks.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stray = (rows.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .repartition(tasks, "key", "block").alias("a"))
    every = (rows.withColumn("block", F.pmod("h", "blocks").cast("int"))
             .repartition(tasks, "key", "block").hint("merge").alias("b"))
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.h") < F.col("b.h"))
    first = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key")
    return (stray.join(every, (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block"))
                       & (F.col("a.component") != F.col("b.component")) & once & first
                       & _similar(F.col("a.line"), F.col("b.line"), threshold))
            .select(F.col("a.h").alias("u"), F.col("b.h").alias("v")))


def _line_groups(lines: DataFrame, few: DataFrame, threshold: float) -> DataFrame:
    """Connected groups of similar distinct lines: ``(node, component)`` by line hash."""
    members = materialize(_shared(_keys(lines, few, threshold), "key").distinct())
    wanted = materialize(members.select("h").distinct())
    texts = materialize(_probably_in(lines, wanted).join(wanted.hint("shuffle_hash"), "h").dropDuplicates(["h"]))

    def links(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(texts.select(F.col("h").alias("u"), F.col("line").alias("a")), "u")
                .join(texts.select(F.col("h").alias("v"), F.col("line").alias("b")), "v")
                .where(_similar(F.col("a"), F.col("b"), threshold)).select("u", "v"))

    # Most lines of a large group are like its first one.
    near = links(members.where("h <> lo").select(F.col("lo").alias("u"), F.col("h").alias("v")))
    labels = connected_components(near)
    component = F.coalesce("component", "h")
    named = members.select("key", "h").join(labels.withColumnRenamed("node", "h"), "h", "left")
    apart = (named.groupBy("key").agg(F.min(component).alias("a"), F.max(component).alias("b"), F.count("*").alias("c"))
             .where("a < b and c > 2").select("key"))
    # Where many unlike lines share a passage, other keys bring together those that share more than it.
    # Two lines of each such key link most of them, which leaves few pairs for the full comparison.
    again = materialize(texts.join(members.join(apart, "key").select("h").distinct(), "h", "left_semi"))
    finer = _shared(_keys(again, again.where(_few_words(F.col("line"))), threshold, SECOND_SKETCH), "key")
    ends = finer.select("h", F.explode(F.array("lo", "hi")).alias("end")).where("h <> end").distinct()
    old = labels.select(F.col("node").alias("end"), F.col("component").alias("other"))
    rest = (ends.join(labels.withColumnRenamed("node", "h"), "h", "left").join(old, "end", "left")
            .where(component != F.coalesce("other", "end"))
            .select(F.least("h", "end").alias("u"), F.greatest("h", "end").alias("v")))

    def joined(found: DataFrame) -> DataFrame:
        return connected_components(labels.select(F.col("node").alias("u"), F.col("component").alias("v")).union(found))

    labels = joined(links(rest))
    return joined(_links_across(members, labels, texts, threshold))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.8) -> DataFrame:
    """Find the lines of each document that repeat an earlier line of the corpus.

    Lines are compared without regard to case and spacing; blank lines
    never count.  Each line is represented by a few of its runs of three words,
    chosen by least hashes, and lines of few words also by strings of
    characters.  Lines that agree in two neighbouring ones are compared or already
    in one group, however many there are; a pair is linked if its edit similarity is ``threshold`` or more.
    Small changes in nearly every word can hide a pair.  Of each connected group, the occurrence in the
    smallest document id, and there the first, stays.

    Returns one row per document: ``id_col``, ``n_lines`` and ``removed``, the
    positions (from 0) of the lines to drop, in order.  Null and empty texts
    have one blank line.  Rows that repeat both id and text share the decision.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text, id_col).alias("key"))
    lines = _lines(base)
    # Reading the texts again is cheaper than keeping a second copy of them; only lines of few words are kept.
    few = F.when(_few_words(F.col("line")), F.col("line"))
    places = materialize(lines.select("id", "key", "at", "h", few.alias("line")))
    groups = _line_groups(lines, places.where("line is not null").select("h", "line").dropDuplicates(["h"]), threshold)
    places = materialize(places.drop("line").join(groups.withColumnRenamed("node", "h"), "h", "left")
                         .select("id", "key", "at", F.coalesce("component", "h").alias("line")))
    place = F.struct("id", "key", "at")
    first = places.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    removed = (places.join(first, "line").where(place != F.col("first"))
               .groupBy("key").agg(F.array_sort(F.collect_set("at")).alias("removed")))
    return (base.select("id", "key", F.size(F.split("text", "\n")).alias("n_lines")).join(removed, "key", "left")
            .select(F.col("id").alias(id_col), "n_lines",
                    F.coalesce("removed", F.expr("cast(array() as array<int>)")).alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the given positions."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)

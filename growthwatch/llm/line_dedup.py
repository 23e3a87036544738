"""Delete passages that documents repeat from earlier ones, to the word.

A passage is ``min_words`` words or more, wherever it starts and ends. Winnowing finds it:
every word begins a line of a few words and gives it one of three ranks by its hash, the
lowest to the fewest. Of the lines in each window of ``min_words`` words the one with the
lowest rank, the first of several, is the window's fingerprint. Equal windows so have equal
fingerprints, whatever stands around them, and most words are looked at once only. Neighbouring windows with one fingerprint
make a stretch. Fingerprints that occur once are dropped before anything else is compared.
Stretches that are copies as a whole are settled by one hash; where different stretches
share a fingerprint, at the ends of passages, the match is extended both ways window by
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import dense_ids
from ..session import materialize
from .text import WORD, split_words

#: Words in the lines that fingerprints are taken from.
LINE = 16
#: One word in so many has the lowest rank, and one in so many that or the next.
RARELY, OFTEN = 20, 5
#: A place in the corpus is one number: the document's, then so many bits for the word's.
WORD_BITS = 30
#: Bits that tell which texts a join may need.
SLOTS = 1 << 23
_SPACE = r"[\x20\x09-\x0D]*"


def _with_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` with the hash of each word of their text instead of the text."""
    return rows.withColumn("hashes", F.transform(split_words(F.col("text")), lambda w: F.xxhash64(w))).drop("text")


def _content(first: Column, count: Column | int) -> Column:
    """Hash of ``count`` words from number ``first`` on. Not for lambdas, where each slice would read all words."""
    return F.xxhash64(F.slice("hashes", first + 1, count))


def _by_first_mark(marked: Column, begin: Column | int, end: Column, most: int) -> Column:
    """Stretches (first, n, at) of the windows ``begin`` to ``end`` whose first marked word is ``at``; NULL for none.

    ``marked`` has the numbers of the words of a rank, up to the last line of window ``end``.
    """
    def each(edges: Column) -> Column:
        def between(after: Column, i: Column) -> Column:
            at = F.get(edges, i + 1)
            first = F.greatest(after + 1, at - (most - 1))
            return F.array(
                F.struct((after + 1).alias("first"), (F.least(at - most, end) - after).alias("n"), F.lit(None).cast("int").alias("at")),
                F.struct(first.alias("first"), (F.least(at, end) - first + 1).alias("n"), at.alias("at")))
        return F.filter(F.flatten(F.transform(F.slice(edges, 1, F.size(edges) - 1), between)), lambda s: s["n"] > 0)

    edges = F.concat(F.array(F.lit(begin) - 1), marked, F.array(end + most))
    return F.get(F.transform(F.array(edges), each), F.lit(0))  # so the edges are computed once


def _stretches(rows: DataFrame, min_words: int) -> DataFrame:
    """(row, print, first, n, content): for each document its stretches of ``n`` windows from ``first`` on.

    A window has the number of its first word. No stretch has more windows than a window
    has lines, so two windows of one stretch always overlap.
    """
    line = min(LINE, min_words)
    most = min_words - line + 1

    def marked(begin: Column | int, end: Column, one_in: int) -> Column:
        return F.filter(F.sequence(F.lit(begin), end), lambda i: F.get("hashes", i) < F.lit((1 << 64) // one_in - (1 << 63)))

    def closer(s: Column) -> Column:
        last = s["first"] + s["n"] - 1
        return F.when(s["at"].isNotNull(), F.array(s)).otherwise(
            _by_first_mark(marked(s["first"], last + (most - 1), OFTEN), s["first"], last, most))

    def alone(s: Column) -> Column:
        return F.when(s["at"].isNotNull(), F.array(s)).otherwise(F.transform(
            F.sequence(s["first"], s["first"] + s["n"] - 1),
            lambda i: F.struct(i.alias("first"), F.lit(1).alias("n"), i.alias("at"))))

    # every step is a projection of its own, or Spark would compute the arrays anew for each element;
    # a filter before the end, which inline() implies too, would have it compute the words twice
    found = _with_hashes(rows.select("row", "text"))
    found = found.withColumn("found", F.when(F.size("hashes") >= min_words, _by_first_mark(
        marked(0, F.size("hashes") - line, RARELY), 0, F.size("hashes") - min_words, most)))
    for step in (closer, alone):
        found = found.withColumn("found", F.flatten(F.transform("found", step)))
    return (found.select("row", "hashes", F.inline_outer("found")).where("at is not null")
            .select("row", _content(F.col("at"), line).alias("print"), "first", "n",
                    _content(F.col("first"), F.col("n") + (min_words - 1)).alias("content")))


def _more_than_once(rows: DataFrame, name: str) -> DataFrame:
    """The values of a column that stand in several rows; stored, so that joins know their size."""
    return materialize(rows.groupBy(name).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(name))


def _perhaps_in(few: DataFrame) -> Column:
    """Whether ``few`` may have a row's number: true for all it has, and for some others if it has many.

    Texts that a join can't meet so needn't be shuffled for it. The answer comes from a table of SLOTS bits, whatever the tables' size.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(SLOTS)).cast("int")
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(63)
    taken = few.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    table = (taken.union(few.sparkSession.range(SLOTS // 64).select(F.col("id").cast("int"), F.lit(0).cast("long")))
             .groupBy("word").agg(F.bit_or("bits").alias("bits"))
             .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")))
    return F.getbit(F.get(table.scalar(), word), bit) == 1


def repeated_runs(rows: DataFrame, min_words: int = 50) -> DataFrame:
    """(row, runs): for each document, the runs of words (first, last) that stand earlier in the corpus.

    ``rows`` has row, doc_id and text. Earlier means a smaller doc_id, then a smaller row,
    then a place further up that ends before the repeat starts.
    """
    def place(first: Column) -> Column:
        return F.shiftleft("number", WORD_BITS) + first

    order = [F.col("doc_id").isNotNull(), "doc_id", "row"]
    numbers = materialize(dense_ids(rows.select("row", "doc_id"), order, "number").select("row", "number"))
    stretches = materialize(_stretches(rows, min_words))
    spans = materialize(stretches.join(_more_than_once(stretches, "print"), "print", "left_semi").join(numbers, "row")
                        .select("print", "content", "n", place(F.col("first")).alias("place")))

    # whole stretches; of those that are alike the first goes on, and any that overlaps it
    later = F.col("place") - F.col("origin") >= min_words
    kinds = materialize(spans.groupBy("content", "print", "n")
                        .agg(F.min("place").alias("origin"), F.count(F.lit(1)).alias("copies")))
    again = spans.join(kinds.where("copies > 1").select("content", "print", "origin"), ["content", "print"])
    single = materialize(kinds.select("print", "n", F.col("origin").alias("place"))
                         .union(again.where(~later & (F.col("place") > F.col("origin"))).select("print", "n", "place")))

    # single windows, where stretches that differ share a fingerprint
    mixed = single.join(_more_than_once(single, "print"), "print", "left_semi")
    ends = materialize(
        mixed.select(F.shiftright("place", WORD_BITS).alias("number"), "n",
                     F.col("place").bitwiseAND((1 << WORD_BITS) - 1).cast("int").alias("first"))
        .groupBy("number").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
        .join(numbers, "number"))
    windows = materialize(
        _with_hashes(rows.select("row", "text").where(_perhaps_in(ends)).join(ends, "row"))
        .select(F.explode(F.flatten(F.transform("spans", lambda s: F.transform(
            F.sequence(s["first"], s["first"] + s["n"] - 1),
            lambda i: F.struct(place(i).alias("place"), _content(i, min_words).alias("content")))))).alias("found"))
        .select(F.inline(F.array("found"))))
    first = (windows.groupBy("content").agg(F.min("place").alias("origin"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select("content", "origin"))
    found = (again.where(later).select("place", "n")
             .union(windows.join(first, "content").where(later).select("place", F.lit(1).alias("n")))
             .select(F.shiftright("place", WORD_BITS).alias("number"),
                     F.col("place").bitwiseAND((1 << WORD_BITS) - 1).cast("int").alias("first"), "n")
             .withColumn("last", F.col("first") + F.col("n") + (min_words - 2)))

    above = Window.partitionBy("number").orderBy("first", "last")
    reach = F.max("last").over(above.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("first") > reach + 1), 1).otherwise(0)
    return materialize(
        found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(above))
        .groupBy("number", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
        .join(numbers, "number").select("row", "runs"))


def _less_runs(given: DataFrame) -> DataFrame:
    """``given`` with ``kept``: the text less the words in ``runs``, the other words with their white space.

    Of the white space around a deleted run, that before it stays, unless only that after
    it ends a line or the text.
    """
    def gap(at: Column) -> Column:
        return F.regexp_extract(F.get("parts", at), f"{_SPACE}$", 0)

    def before(run: Column, j: Column) -> Column:
        start = F.when(j == 0, 0).otherwise(F.get("runs", j - 1)["last"] + 2)
        part = F.array_join(F.slice("parts", start + 1, run["first"] + 1 - start), "")
        after = gap(run["last"] + 1)
        ends = (run["last"] + 2 == F.size("parts")) | (
            (run["first"] > 0) & after.contains("\n") & ~gap(run["first"]).contains("\n"))
        return F.when(ends, F.concat(F.rtrim(part, F.lit(" \t\n\v\f\r")), after)).otherwise(part)

    # the white space before the first word, then each word with what follows it
    parts = F.concat(F.array(F.regexp_extract("text", f"^{_SPACE}", 0)),
                     F.regexp_extract_all("text", F.lit(WORD + _SPACE), F.lit(0)))
    rest = F.element_at("runs", -1)["last"] + 2
    kept = F.concat(F.array_join(F.transform("runs", before), ""),
                    F.array_join(F.slice("parts", rest + 1, F.size("parts")), ""))
    nothing = (F.get("runs", F.lit(0))["first"] == 0) & (F.get("runs", F.lit(0))["last"] + 2 == F.size("parts"))
    return (given.withColumn("parts", F.when(F.col("runs").isNotNull(), parts))
            .withColumn("kept", F.when(F.col("runs").isNull(), F.col("text")).when(nothing, "").otherwise(kept)))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              min_words: int = 50) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) for every document, its text less the passages given before.

    A passage is a run of at least ``min_words`` words between ASCII white space; it may
    start and end inside a line, and how its words are spaced doesn't matter. The copy in
    the document with the smallest doc_id stays (NULL comes before all ids; repeated rows
    of one id are told apart), and so does the first copy within a document. Shorter
    repeats stay. n_lines counts the lines given, n_removed how many fewer are left. NULL
    and empty texts come back as they are; a document that only repeats others comes back
    empty, with all its lines removed. Other columns are ignored.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                   F.col(text).alias("text")))

    def lines(name: str) -> Column:
        return F.octet_length(name) - F.octet_length(F.replace(F.col(name), F.lit("\n"), F.lit(""))) + 1

    runs = repeated_runs(rows, min_words)
    found = _perhaps_in(runs)
    given = rows.where(found).join(runs, "row", "left").unionByName(rows.where(~found), allowMissingColumns=True)
    left = F.when(F.col("runs").isNotNull() & (F.col("kept") == ""), 0).otherwise(lines("kept"))
    return (_less_runs(given)
            .select("doc_id", F.col("kept").alias("text"), F.coalesce(lines("text"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(lines("text") - left, F.lit(0)).cast("long").alias("n_removed")))

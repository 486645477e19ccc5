"""Removal of passages that repeat across documents, by windows of three lines.

Texts are cut into short lines at line breaks, at the ends of sentences and after words
that their own hash picks (one in ``CUT_ONE_IN``). Such cuts depend on nothing but the
words, so copies of a passage have the same lines wherever they stand, even in
mid-sentence. Every three consecutive lines are one window; where a window occurs more
than once in all documents, its first occurrence stays and the lines of the others go.
Up to a few words may stay at a passage's ends.

All steps are DataFrame expressions. Each line is hashed once. Windows are counted by
their hash alone, after a partial count in each task, and only those that repeat are
looked at again with their places, so what is stored follows the repeated text. A
passage in a third of all documents costs no task more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.joins import bounded_broadcast
from taxilens.storage import StepTables

WINDOW_LINES = 3
#: Repeated runs with fewer characters, such as three one-word lines, repeat by chance.
MIN_REPEATED_CHARS = 60
#: Runs of more lines than this are long enough whatever they hold.
SURELY_LONG = 20
CUT_ONE_IN = 4
LINE_END = r"\n|[.!?] "
#: Stands after each line while texts are cut; texts that hold it are escaped.
CUT, ESCAPE = "\x01", "\x02"
#: The filter of repeated windows has 64 times so many bits, whatever the size of the corpus.
FILTER_WORDS = 1 << 20


def _with_lines(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``lines`` of their ``text``. Put together and read by ``_restored``, they are the text.

    Arrays that a lambda looks into are columns of their own here and below: an expression
    would be worked out again for every element.
    """
    escaped = F.replace(F.replace("text", F.lit(ESCAPE), F.lit(ESCAPE + "b")), F.lit(CUT), F.lit(ESCAPE + "a"))
    words = F.split(F.replace(escaped, F.lit("\n"), F.lit("\n ")), " ")

    def marked(word: Column, before: Column) -> Column:
        # A word that repeats the one before is cut off too: one word over and over would have no other cuts.
        ends = (F.xxhash64(word) % CUT_ONE_IN == 0) | (word == before)
        for end in "\n.!?":
            ends = ends | word.endswith(end)
        return F.when(ends, F.concat(word, F.lit(CUT))).otherwise(word)

    marks = F.zip_with("words", F.concat(F.array(F.lit(None).cast("string")), "words"), marked)
    return rows.withColumn("words", words).withColumn("lines", F.split(F.array_join(marks, " "), CUT)).drop("words")


def _restored(lines: Column) -> Column:
    """The text that lines were cut from."""
    text = F.replace(F.array_join(lines, ""), F.lit("\n "), F.lit("\n"))
    return F.replace(F.replace(text, F.lit(ESCAPE + "a"), F.lit(CUT)), F.lit(ESCAPE + "b"), F.lit(ESCAPE))


def _windows(rows: DataFrame) -> DataFrame:
    """(doc, row_key, first, window): the hash of every three consecutive lines and the first one's position."""
    hashes = F.col("hashes")
    window = F.transform(
        hashes,
        lambda h, i: F.when(
            i + WINDOW_LINES <= F.size(hashes), F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_LINES)))
        ),
    )
    return (
        _with_lines(rows)
        .select("doc", "row_key", F.transform("lines", lambda line: F.xxhash64(F.trim(line))).alias("hashes"))
        # Not posexplode, whose filter on empty arrays would work out the windows once more.
        .select("doc", "row_key", F.posexplode_outer(window).alias("first", "window"))
        .where("window IS NOT NULL")
    )


def _filter_word(window: Column) -> Column:
    return F.pmod(F.shiftright(window, 6), F.lit(FILTER_WORDS))


def _filter_bit(window: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(window, F.lit(64)).cast("int"))


def _runs(firsts: Column) -> Column:
    """(first, last) line of each run of lines that windows with these sorted first lines cover."""
    reach = WINDOW_LINES - 1

    def edges(step: int) -> Column:
        def edge(x: Column, i: Column) -> Column:
            apart = F.abs(F.get(firsts, i + step) - x) > WINDOW_LINES
            return F.when(F.coalesce(apart, F.lit(True)), x + (reach if step > 0 else 0))

        return F.filter(F.transform(firsts, edge), lambda x: x.isNotNull())

    return F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))


def _ends_sentence(line: Column) -> Column:
    return F.coalesce(F.rtrim(line, F.lit(" ")).rlike(r"[.!?\n]\z"), F.lit(False))


def _without_cuts(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``kept`` text and the number of lines ``removed``; null where nothing is cut.

    ``firsts`` has the sorted first lines of a text's surplus windows. The work follows a
    text's length, not the number of its cuts.
    """
    lines, cuts = F.col("lines"), F.col("cuts")

    def long_enough(cut: Column) -> Column:
        own = (F.when(cut["first"] + k <= cut["last"], F.length(F.get(lines, cut["first"] + k))) for k in range(SURELY_LONG))
        chars = sum((F.coalesce(n, F.lit(0)) for n in own), F.lit(0))
        return (cut["last"] - cut["first"] >= SURELY_LONG) | (chars >= MIN_REPEATED_CHARS)

    # Which lines go, told by lengths that alternate: lines that stay, lines that are cut, and so on.
    gone = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(-1)), cuts["last"]),
            F.concat(cuts, F.array(F.struct(F.size(lines).alias("first"), (F.size(lines) - 1).alias("last")))),
            lambda before, cut: F.concat(
                F.array_repeat(F.lit(False), cut["first"] - before - 1),
                F.array_repeat(F.lit(True), cut["last"] - cut["first"] + 1),
            ),
        )
    )
    stays = F.zip_with("lines", "gone", lambda line, cut: F.when(~cut, line))
    ended = F.filter(F.zip_with("lines", "gone", lambda line, cut: cut & _ends_sentence(line)), lambda x: x)
    open_ended = F.filter(cuts, lambda cut: ~_ends_sentence(F.get(lines, cut["last"])))
    # The space before the first line that stays goes with the lines before it.
    text = F.when(F.get(cuts, F.lit(0))["first"] == 0, F.regexp_replace("joined", "^ ", "")).otherwise(F.col("joined"))
    return (
        _with_lines(rows)
        .withColumn("cuts", F.filter(_runs(F.col("firsts")), long_enough))
        .withColumn("gone", gone)
        .withColumn("joined", F.when(F.size("cuts") > 0, _restored(stays)))
        .withColumn("kept", text)
        .withColumn("removed", F.when(F.size("cuts") > 0, F.size(ended) + F.size(open_ended)))
        .drop("lines", "cuts", "gone", "joined")
    )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_lines`` and ``n_removed`` besides.

    The first occurrence is the one in the document with the smallest id, and in
    it the earliest. ``n_lines`` and ``n_removed`` count line breaks and ends of
    sentences, in the text and in what is cut from it; they take the place of input
    columns with these names, all other columns stay. Null and empty texts stay as they
    are, and texts of any length are read whole. Rows that repeat both id and text count
    as one document, and keep or lose the same words. A null id comes before all others.
    """
    steps = StepTables(docs.sparkSession, "line-dedup")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    windows = _windows(source.where("text IS NOT NULL").withColumn("row_key", F.xxhash64("doc", "text")))

    repeated = windows.groupBy("window").count().where("count > 1")
    bit = _filter_bit(F.col("window"))
    bits = steps.put(repeated.groupBy(_filter_word(F.col("window")).alias("word")).agg(F.bit_or(bit).alias("bits")))
    # Whatever passes the filter by chance is found once below, and stays.
    copies = steps.put(
        windows.withColumn("word", _filter_word(F.col("window")))
        .join(F.broadcast(bits), "word")  # at most FILTER_WORDS rows
        .where(F.col("bits").bitwiseAND(bit) != 0)
        .select("window", "doc", "row_key", "first")
    )
    place = F.struct("doc", "row_key", "first")
    # Stored, so that a join with one very common window can be split over tasks.
    originals = steps.put(
        copies.groupBy("window").agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    surplus = steps.put(
        copies.join(bounded_broadcast(originals), "window")
        .where(~place.eqNullSafe(F.col("original")))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("first")).alias("firsts"))
    )
    steps.release(keep=[surplus])
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    text = F.col("row")[text_col]
    joined = rows.join(surplus, "row_key", "left").withColumn("text", F.when(F.col("firsts").isNotNull(), text))
    # Stored, as filters on the result would otherwise be moved below the cuts and repeat them for every line.
    result = steps.put(
        _without_cuts(joined).select(
            *(F.coalesce("kept", text).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns),
            F.coalesce(F.regexp_count(text, F.lit(LINE_END)) + 1, F.lit(0)).alias("n_lines"),
            F.coalesce("removed", F.lit(0)).alias("n_removed"),
        )
    )
    steps.release(keep=[result])
    return result

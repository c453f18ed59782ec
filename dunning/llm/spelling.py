"""Groups words that are spelt almost alike, by their rotations.

A word is closed by a mark and rotated so that any of its characters can stand
last. Words that differ in that character alone then share all that stands
before it, and a word that lacks the character is that beginning itself. So
all rotations are sorted by that beginning, and each range of equal ones
holds neighbours. A range has no more words than there are characters, and every
pair of neighbours meets in exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.functions.lineage import cut_lineage

#: Closes a word; no word may hold it.
_MARK = "\0"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word`` and ``n``, its number in all texts, of the words of ``shortest`` characters or more found ``fewest`` times or more.

    Words are runs of the letters a-z and of Latin-1 characters from U+00C0 on; A-Z count as lower
    case, other capitals do not. NULL and empty texts have no words.
    """
    run = F.explode(F.regexp_extract_all(docs[text], F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0)))
    word = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", _UPPER, _UPPER.lower()))
    return docs.select(run.alias("run")).groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``near``, the most frequent near word with its count, of every word that has a near one.

    ``words`` has different words in ``word`` and counts in ``n``. Near are
    words with exactly one character inserted, deleted or replaced. Ties
    go to the smaller word.
    """
    word, size = F.col("word"), F.length("word")

    def after(i: Column) -> Column:
        return F.substring(word, i + 2, size)

    def before(i: Column) -> Column:
        return F.substring(word, F.lit(1), i)

    ends = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.concat(after(i), F.lit(_MARK), before(i)).alias("range"), F.substring(word, i + 1, F.lit(1)).alias("last")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(after(i - 1), F.lit(_MARK), before(i)).alias("range"), F.lit("").alias("last")))
    rotations = words.where(size > 0).select(F.explode(F.concat(ends, whole)).alias("r"), "n").select("r.*", "n")
    ranges = rotations.groupBy("range").agg(F.collect_list(F.struct("last", "n")).alias("all")).where(F.size("all") > 1)

    # The words of a range, smallest first among the most frequent.
    halves = F.split("range", _MARK)
    members = F.transform("all", lambda m: F.struct((-m["n"]).alias("order"), F.concat(halves[1], m["last"], halves[0]).alias("word"), m["last"].alias("last")))
    # One of several equal characters in a row can go at any place; the first of them counts.
    repeated = F.right("range", F.lit(1))

    def others(m: Column) -> Column:
        shorter = lambda x, y: (x["last"] == "") & (y["last"] == F.col("repeated"))
        return F.filter("members", lambda o: (o["last"] != m["last"]) & ~shorter(m, o) & ~shorter(o, m))

    found = ranges.select(members.alias("members"), repeated.alias("repeated")).select(
        F.explode(F.transform("members", lambda m: F.struct(m["word"].alias("word"), others(m).alias("near")))).alias("m"))
    return found.where(F.size("m.near") > 0).groupBy("m.word").agg(
        F.sum(F.size("m.near")).alias("n_near"), F.min(F.array_min("m.near")).alias("best")
    ).select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, from ``word`` and ``form``.

    Each round doubles the steps taken. A form is several times as frequent as its word, so there are few.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return steps
        steps = longer.select("word", "root")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word: its most frequent near word, if that is at least ``times`` as frequent.

    ``words`` has different words in ``word`` and counts in ``n``. Returns
    ``word``, ``form`` (or NULL), ``root`` (the last word that forms lead to; a
    word without a form is its own), ``n``, ``n_near`` and ``form_n``.
    """
    words = cut_lineage(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    usual = F.col("near.n") >= times * F.col("n")
    found = cut_lineage(near.select(
        "word", F.when(usual, F.col("near.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, F.col("near.n")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

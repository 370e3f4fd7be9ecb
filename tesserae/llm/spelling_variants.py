"""Spelling variants: words one letter apart, each led to the form that is most used.

All words are laid out as a trie. A search walks down it level by level, with
all words at once. Its states say how much of a word is left to match at which
node, and whether the one edit was made. Up to the edit a word follows its own
path. There, another letter is taken from the node (replaced or inserted), or one of
the word's is left out. From then on the rest of the word must lead to the end of
another word.

An edit in the first half of a word leaves its second half whole. Such words are
found in a second trie, of reversed words. So no search has to branch near the
top, where every node has nearly all letters below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.words import stored

#: A word is a run of these letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: A form occurs so many times as often as its variant, at least.
LEAST_RATIO = 2
#: Longer words are compared by their halves, so that the number of levels stays small.
TRIE_LETTERS = 40


def words_of(text: Column) -> Column:
    """All words of a text, with A to Z in lower case; null has none."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(small, F.lit(LETTERS), F.lit(0))


def letters(word: Column, start: Column, size: int) -> Column:
    """``size`` letters of a word from ``start`` (from 0); blanks stand for those beyond its end."""
    return F.rpad(F.substring(word, start + 1, F.lit(size)), size, " ")


def trie(words: DataFrame) -> DataFrame:
    """The nodes of the tries of ``words`` (side, word): ``side``, ``depth``, ``node`` (the beginning that
    leads there) and ``next``, the next two letters of all words through it.

    Only nodes in the second half of a word are needed.
    """
    depths = F.sequence(F.floor((F.length("word") - 1) / 2).cast("int"), F.length("word"))
    steps = words.select("side", "word", F.explode(depths).alias("depth"))
    steps = steps.select("side", "depth", F.expr("left(word, depth)").alias("node"), letters(F.col("word"), F.col("depth"), 2).alias("next"))
    return steps.groupBy("side", "depth", "node").agg(F.collect_set("next").alias("next"))


def edited(word: Column, depth: Column, after: Column) -> Column:
    """What may follow ``depth`` letters of ``word`` at a node, if the one edit is made there.

    ``after`` has the next two letters of words at the node. Each result is the
    rest of a word, of which the first two letters are known to exist.
    """
    own, rest, later = letters(word, depth, 1), F.substring(word, depth + 1, F.length(word)), F.substring(word, depth + 2, F.length(word))
    others = F.filter(after, lambda two: (F.left(two, F.lit(1)) != own) & (F.left(two, F.lit(1)) != " "))
    replaced = F.filter(others, lambda two: (own != " ") & (F.substring(two, 2, 1) == letters(later, F.lit(0), 1)))
    inserted = F.filter(others, lambda two: F.substring(two, 2, 1) == own)
    left_out = F.when((own != " ") & F.array_contains(after, letters(later, F.lit(0), 2)), F.array(later)).otherwise(F.array().cast("array<string>"))
    return F.concat(
        F.transform(replaced, lambda two: F.concat(F.left(two, F.lit(1)), later)),
        F.transform(inserted, lambda two: F.concat(F.left(two, F.lit(1)), rest)), left_out)


def near_in_trie(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of ``words`` (word, up to ``TRIE_LETTERS`` letters) that are one edit apart."""
    sides = stored(words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).select(
        "side", F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word")).alias("word")), "spelling-words")
    nodes = stored(trie(sides), "spelling-trie")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    # A word starts in the middle: the letters before it are the same in both words.
    start = F.floor((F.length("word") + F.col("side")) / 2).cast("int")
    waiting, found = {}, []
    for depth in range(deepest + 1):
        own = sides.where((start <= depth) & (F.length("word") >= depth)).select(
            "side", "word", F.expr(f"left(word, {depth})").alias("node"), F.lit(None).cast("string").alias("rest"))
        states = own.union(waiting.pop(depth)) if depth in waiting else own
        here = states.join(nodes.where(F.col("depth") == depth).select("side", "node", "next"), ["side", "node"])
        follow = F.when(F.col("rest").isNull(), edited(F.col("word"), F.lit(depth), F.col("next"))).when(
            F.array_contains("next", letters(F.col("rest"), F.lit(0), 2)), F.array("rest"))
        moved = here.select("side", "word", "node", F.explode(follow).alias("rest")).select(
            "side", "word", F.concat("node", F.left("rest", F.lit(2))).alias("node"),
            F.when(F.length("rest") >= 2, F.substring("rest", 3, TRIE_LETTERS)).alias("rest"))
        moved = stored(moved, "spelling-states")
        # Where fewer than two letters were left, the end of a word is reached.
        found.append(moved.where("rest is null").select("side", "word", F.col("node").alias("near")))
        waiting[depth + 2] = moved.where("rest is not null")
    pairs = reduce(DataFrame.union, found)
    return pairs.select(*(F.when(F.col("side") == 0, F.col(c)).otherwise(F.reverse(c)).alias(c) for c in ("word", "near")))


def near_by_halves(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of ``words`` (word) that are one edit apart, found by their equal first or last halves."""
    size = F.length("word")
    # The shorter word of a pair decides where the halves end.
    keyed = words.select("word", F.explode(F.array(size, size - 1)).alias("shorter"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    keyed = keyed.select("word", F.explode(F.array(
        F.struct("shorter", F.lit(0).alias("side"), F.left("word", half).alias("half")),
        F.struct("shorter", F.lit(1).alias("side"), F.right("word", half).alias("half")))).alias("key"))
    keyed = keyed.select("word", F.md5(F.to_json("key")).alias("key"))
    pairs = keyed.join(keyed.withColumnRenamed("word", "near"), "key")
    return pairs.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """All distinct pairs ``word``, ``near`` of ``words`` (word) that differ by one inserted, deleted or replaced letter."""
    short, long = words.where(F.length("word") <= TRIE_LETTERS), words.where(F.length("word") >= TRIE_LETTERS)
    return near_in_trie(short).union(near_by_halves(long)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` at the end of the chain of forms for every ``word`` of ``forms`` (word, form).

    Each round doubles the steps taken.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        found = moved.select("word", "root")


def variants(occurrences: DataFrame) -> DataFrame:
    """The variants among all ``occurrences`` of words (one in each row, column ``word``).

    Returns each ``word`` of at least ``LEAST_LETTERS`` letters and ``LEAST_TIMES``
    occurrences (``n``), with the number of words one edit away (``n_near``), the most
    frequent of them as its ``form`` (``form_n`` times) if it is at least twice as
    frequent, and the ``root`` where the chain of forms ends. Of equally frequent
    words the first in the order of code points counts. Null words are left out;
    without words there are no rows.
    """
    counts = occurrences.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= LEAST_TIMES), "spelling-counts")
    # Both words of a pair find each other, so the near word's own count comes along with it.
    near = near_words(words.select("word")).join(words, "word").groupBy(F.col("near").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("near"))).alias("most"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("most.less"))
    leads = F.col("form_n") >= F.col("n") * LEAST_RATIO
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("most.near")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")), "spelling-forms")
    return known.join(last_forms(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

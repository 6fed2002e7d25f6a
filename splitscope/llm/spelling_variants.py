"""Grouping words that differ by one letter, through sorted rotations.

Every word is closed by a mark and written in all its rotations. The rotation that ends with
a letter has the rest of the word before it, so words that differ in that letter alone have
this rest in common, and a word that lacks the letter is the rest itself. Sorted by rests,
near words therefore lie side by side, wherever in the word they differ. A scan gives each
word the number of its neighbours and the most frequent one; pairs are never listed. A rest
has at most as many words as there are letters, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.staging import staged

#: Letters of a word, as a regular-expression class body.
LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Closes a word; no letter.
MARK = "$"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``word`` of every run of letters in every text, A-Z as a-z; none for a null text."""
    found = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower())))


def rests(words: DataFrame) -> DataFrame:
    """Every word's rests: without one letter, and whole, from each place on.

    ``less`` is the negated frequency, so that the smallest ``mate`` is the most frequent
    word. Without any one of several equal letters in a row a word is the same; ``leads``
    marks the first of them, so that each shorter word is met once.
    """
    size, at = F.length("word"), F.col("at")
    turned = words.select("*", F.explode(F.sequence(F.lit(0), size)).alias("at")).select(
        F.struct((-F.col("n")).alias("less"), "word").alias("mate"),
        F.concat(F.col("word").substr(at + 1, size), F.lit(MARK), F.col("word").substr(F.lit(1), at)).alias("rotation"),
        ((at == 1) | (F.col("word").substr(at, F.lit(1)) != F.col("word").substr(at - 1, F.lit(1)))).alias("leads"),
    )
    # A rotation from the start on ends with the mark, not with a letter.
    open_ = F.col("rotation").substr(F.lit(1), F.length("rotation") - 1)
    both = F.array(
        F.struct(F.col("rotation").alias("rest"), F.lit(True).alias("whole")),
        F.struct(F.when(~F.endswith("rotation", F.lit(MARK)), open_).alias("rest"), F.lit(False).alias("whole")),
    )
    return turned.select("mate", "leads", F.inline(both)).where("rest is not null")


def neighbours(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word, ``best``, of each ``word`` with its frequency ``n``."""
    group = Window.partitionBy("rest").orderBy("whole", "mate")
    everything = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leading = ~F.col("whole") & F.col("leads")
    found = rests(words).select(
        "mate",
        "whole",
        "leads",
        F.first("mate").over(everything).alias("first"),
        F.when(~F.lead("whole").over(group), F.lead("mate").over(group)).alias("next"),
        F.when(F.last("whole").over(everything), F.last("mate").over(everything)).alias("shorter"),
        F.count_if(~F.col("whole")).over(everything).alias("equal"),
        F.count_if(leading).over(everything).alias("longer"),
        F.min(F.when(leading, F.col("mate"))).over(everything).alias("longest"),
    )
    shorter = F.when(F.col("leads"), F.col("shorter"))
    replaced = F.when(F.col("mate") == F.col("first"), F.col("next")).otherwise(F.col("first"))
    near = F.when(F.col("whole"), F.col("longer")).otherwise(F.col("equal") - 1 + shorter.isNotNull().cast("long"))
    best = F.when(F.col("whole"), F.col("longest")).otherwise(F.least(replaced, shorter))
    return found.groupBy("mate").agg(F.sum(near).alias("n_near"), F.min(best).alias("best")).select("mate.word", (-F.col("mate.less")).alias("n"), "n_near", "best")


def last_forms(forms: DataFrame) -> DataFrame:
    """The last word, ``root``, that following ``form`` from word to word leads to.

    Every step multiplies the frequency, so chains are short; each round halves what is left.
    """
    chain, open_ = forms.select("word", F.col("form").alias("root")), True
    while open_:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = staged(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "last-forms")
        open_ = not chain.where("next is not null").isEmpty()
        chain = chain.drop("next")
    return chain


def spelling_variants(words: DataFrame, letters: int = 6, uses: int = 5, times: int = 5) -> DataFrame:
    """For every frequent ``word`` its likely right spelling.

    ``words`` has one row per occurrence; nulls and other columns are ignored. Words count
    from ``letters`` letters and ``uses`` occurrences on. Two are near if they differ by one
    inserted, deleted or replaced letter. ``form`` is the most frequent near word (of equal
    ones the first in code-point order) if it occurs ``times`` as often, else null; ``root``
    is the word at the end of that chain, or the word itself. ``n`` and ``form_n`` are
    frequencies, ``n_near`` the number of near words.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= letters) & (F.col("n") >= uses))
    known = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    found = staged(neighbours(staged(counts, "word-counts")).withColumn("best", known), "near-words")
    roots = last_forms(found.where("best is not null").select("word", F.col("best.word").alias("form")))
    return found.join(roots, "word", "left").select(
        "word",
        F.col("best.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        (-F.col("best.less")).alias("form_n"),
    )

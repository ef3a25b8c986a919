"""Quality rules on documents, applied as a short-circuit cascade ordered by measured benefit."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import SPACE, WORD, stored

#: Documents on which the rules' costs and selectivities are estimated.
SAMPLE_ROWS = 2_000

WINDOW = 8

#: A word that the next word equals.
DOUBLED = rf"(?<![^{SPACE}])([^{SPACE}]++)(?=[{SPACE}]++\1(?![^{SPACE}]))"
#: Thai, Lao, Burmese, Khmer, kana and Han characters, written without spaces between words, and their
#: punctuation. Ranges are tested faster than named scripts.
UNSPACED = (r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, characters: str) -> Column:
    """Number of the text's characters that are among ``characters`` (as in a regular expression's class)."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))


def word_characters(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, f"[{SPACE}]+", ""))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more, the first one included.

    Windows are compared by 64-bit hashes. Only where two are equal are they sorted to find which;
    the covered words are then counted from the sorted start positions.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                          lambda i: F.xxhash64(F.slice(words, i, width)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.transform(F.filter(
            F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                ((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"]))
        return F.aggregate(
            F.sort_array(starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, i: F.struct((seen["n"] + i + width - F.greatest(seen["end"], i)).alias("n"),
                                     (i + width).alias("end")),
            lambda seen: seen["n"])

    return F.when(F.size(words) > width, let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts on which the fixed limits rest, and ``base_failed``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``# * $ % & | < >``),
    ``n_dup_lines`` and ``n_repeat_words`` are 0 for a null or blank text, which fails. Columns of
    the same names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return (counted
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": word_characters(text).cast("long"),
                "n_symbols": matches(text, "#*$%&|<>").cast("long"),
                "n_dup_lines": duplicate_lines(text).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long")})
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .drop("_words"))


@dataclass(frozen=True)
class Rule:
    """A named condition on ``text`` under which a document is rejected."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules for web prose that ordinary text, tables and code samples within prose don't meet."""
    text = F.coalesce("text", F.lit(""))
    n_words = F.regexp_count(text, F.lit(WORD))
    spaced = F.regexp_replace(text, f"[{UNSPACED}]+", " ")
    return [
        Rule("more than one symbol in ten words", 10 * matches(text, "#*$%&|<>") > n_words),
        Rule("mostly capitals", 2 * matches(text, r"\p{Lu}") > matches(text, r"\p{L}")),
        Rule("shouting", 10 * matches(text, "!") > 3 * n_words),
        Rule("hardly any letters", 2 * matches(text, r"\p{L}\p{M}") < word_characters(text)),
        Rule("unbroken strings", word_characters(spaced) > 25 * F.regexp_count(spaced, F.lit(WORD))),
        Rule("doubled words", 5 * F.regexp_count(text, F.lit(DOUBLED)) > n_words),
    ]


def ordered_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second, most first, as measured on a sample.

    The order changes how soon a document is rejected, never whether it is.
    """
    n = docs.count()
    if n == 0:
        return list(rules)
    sample = stored(docs.select("text").sample(min(1.0, sample_rows / n), seed=7).coalesce(2))
    benefit = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        benefit[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -benefit[rule.name])


def cascade(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = SAMPLE_ROWS,
            name: str = "rejected_by") -> DataFrame:
    """Add the name of the first rule that rejects the document, null for documents to keep.

    The rules form one CASE expression, so a document is not measured further once rejected. All
    columns of ``docs`` stay, but one called ``name`` is replaced. Null texts count as empty and
    are rejected by none of the default rules; repeated rows are judged alike.
    """
    chain = F
    for rule in ordered_rules(docs, rules or default_rules(), sample_rows):
        chain = chain.when(rule.rejects, F.lit(rule.name))
    return docs.withColumn(name, F.lit(None).cast("string") if chain is F else chain)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of :func:`measured` and ``kept``: passes the limits and the cascade."""
    judged = cascade(measured(docs), name="_rejected_by")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("_rejected_by").isNull()).drop("_rejected_by")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents to keep, with their columns unchanged."""
    # Stored before it is filtered: a filter pushed down would compute the counts again for every use.
    judged = stored(judge_documents(docs.select(F.struct("*").alias("doc"), "text")).select("doc", "kept"))
    return judged.where("kept").select("doc.*")

"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every rule looks at one line: how much of it is punctuation, whether it is
site navigation, and whether it is a notice that sites repeat on every page. Prose that
only mentions such a notice passes: a line needs one in every few words to fail.
Lines that fail are removed. A document is rejected when the removed lines
held more than ``max_lost`` of its word characters, or when it is too short or
too repetitive to be prose.

NULL and empty texts have no words and are rejected. Repeated rows are judged
alike, each on its own. All columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import SPACES, beside, spaced_words

SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
MENU_BAR = r"\s[|»›·•](\s|$)"
NAVIGATION = (
    "home",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "click here",
    "skip to content",
    "back to top",
)
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "this site uses cookies",
    "our use of cookies",
    "enable javascript",
    "powered by",
    # The usual filler text, a phrase for every few of its words.
    "lorem ipsum",
    "consectetur adipiscing",
    "labore et dolore",
    "quis nostrud exercitation",
    "duis aute irure",
    "excepteur sint occaecat",
    "deserunt mollit anim",
)


def line_fails(
    line: Column, max_punctuation: float = 0.17, min_navigation: float = 0.5, max_notice_words: int = 20
) -> Column:
    """Whether a line with words breaks a rule; lines without words never do.

    A line is navigation if at least ``min_navigation`` of its words belong to such phrases,
    and a notice if it holds a phrase of one for every ``max_notice_words`` words.
    """
    marks = F.length(line) - F.length(F.regexp_replace(line, PUNCTUATION, ""))
    n_words = F.size(F.split(F.trim(line), SPACES))
    bars = F.size(F.split(line, MENU_BAR)) - 1
    pattern = lambda phrases: r"(?i)\b(" + "|".join(phrases) + r")\b"
    any_of = lambda phrases: line.rlike(pattern(phrases))
    other_words = F.size(spaced_words(F.regexp_replace(line, pattern(NAVIGATION), " ")))
    notices = F.regexp_count(line, F.lit(pattern(BOILERPLATE)))
    return (
        (marks > F.greatest(F.length(line) * F.lit(max_punctuation), F.lit(1)))
        | line.rlike(MENU_BAR) & (bars >= 2) & (bars * 5 >= n_words)
        | any_of(NAVIGATION) & ~line.rlike(r"[.!?]\s*$") & (other_words <= (1 - min_navigation) * n_words)
        | any_of(BOILERPLATE) & (notices * max_notice_words >= n_words)
    )


def sorted_windows(words: Column) -> Column:
    """The hash and place of every three neighbouring words, equal windows side by side.

    ``words`` must be a column reference, since each element looks at its neighbours.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )
    return F.sort_array(windows)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document) with counts of its words, symbols and repeats.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in
    three-word windows found twice or more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = beside(
        docs,
        words=spaced_words(F.col(text)),
        lines=F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        n_symbols=F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
    )
    windows = split.withColumn("windows", sorted_windows(F.col("words")))
    same = lambda window, k: F.get(F.col("windows"), k)["hash"] == window["hash"]
    repeats = F.filter(
        F.col("windows"),
        lambda window, k: F.coalesce((k > 0) & same(window, F.greatest(k - 1, F.lit(0))), F.lit(False))
        | F.coalesce(same(window, k + 1), F.lit(False)),
    )
    covered = F.flatten(
        F.transform(repeats, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
    )
    return windows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )


def judge(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_lost: float = 0.4,
) -> DataFrame:
    """``row`` with its statistics, cleaned text and verdict.

    Adds to ``text_statistics`` cleaned (the text without failing lines),
    lost (share of word characters in failing lines), base_failed (fewer than
    ``min_words`` words, or more than ``max_repeated_percent`` of them in
    repeated windows) and kept.
    """
    counted = text_statistics(docs, text)
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    marked = counted.withColumn(
        "cleaned",
        F.array_join(F.filter(F.split(body, "\n"), lambda line: ~line_fails(line)), "\n"),
    )
    left = F.length(F.regexp_replace("cleaned", SPACES, ""))
    shorter = F.length("cleaned") < F.length(body)
    return (
        marked.withColumn(
            "lost",
            F.when(shorter & (F.col("word_chars") > 0), 1 - left / F.col("word_chars")).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
    )


def clean_documents(docs: DataFrame, text: str = "text", **rules) -> DataFrame:
    """The documents that pass, without their failing lines; columns as in ``docs``."""
    # Behind explode, the verdict is a finished column: a plain filter on it would be
    # pushed to the scan, with all rules written out again for each column they use.
    judged = judge(docs, text, **rules).select(F.struct("row", "cleaned", "kept").alias("judged"))
    kept = judged.select(F.explode_outer(F.array("judged")).alias("judged")).where("judged.kept")
    return kept.select(
        *(
            (F.col("judged.cleaned") if name == text else F.col("judged.row")[name]).alias(name)
            for name in docs.columns
        )
    )

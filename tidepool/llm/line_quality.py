"""Line-first cleaning: drop bad lines, then documents that lost too much.

Everything is built from Spark's own functions and works within one row, so no
row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# A sentence's end, perhaps within closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？؟]["'”’»)\]]*[\x20\x09-\x0D]*$"""
SEPARATORS = "|»>•·"
BOILERPLATE = (
    r"(?i)\b(?:lorem ipsum|enable javascript|uses? cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|skip to (?:main )?content|(?:sign|log) in to|subscribe to our newsletter)"
)


def line_passes(line: Column, min_open_words: int = 8) -> Column:
    """Whether a line reads as text.

    It ends a sentence or has ``min_open_words`` words, and holds no boilerplate
    phrase.  Menus and tables fail: they have three separators or more, and
    under five words for each.  So does a line with over a tenth of symbols.
    """
    words = F.size(F.split(F.trim(line), " "))
    ends = line.rlike(SENTENCE_END) | (words >= min_open_words)
    separators = F.length(line) - F.length(F.translate(line, SEPARATORS, ""))
    menu = (separators >= 3) & (words < 5 * separators)
    plain = F.length(line) - F.length(F.translate(line, "#*$%&|<>", "")) <= F.length(line) * 0.1
    return ends & ~menu & plain & ~line.rlike(BOILERPLATE)


def clean(docs: DataFrame, text: str = "text", max_loss: float = 0.4) -> DataFrame:
    """Add ``cleaned`` (the text without failed lines), ``lost`` (the share of characters in them) and ``enough_left``.

    Lines without a word count for nothing and stay.  A null text is treated as
    empty: nothing is lost.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    passed = F.filter(lines, lambda line: ~line.rlike(WORD) | line_passes(line))
    out = docs.withColumn("cleaned", F.array_join(passed, "\n"))
    whole = F.length(F.coalesce(text, F.lit("")))
    out = out.withColumn("lost", F.when(whole == 0, 0.0).otherwise((whole - F.length("cleaned")) / whole))
    return out.withColumn("enough_left", F.col("lost") <= max_loss)


def repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    ``hashes`` has, for the window starting at each word, its hash with the
    last bits replaced by its place (see `measures`), in ascending order.
    Windows with one hash are then neighbours.
    """
    n = F.size(words).cast("long")

    def group(x: Column) -> Column:
        return x - F.pmod(x, n)

    twice = F.filter(hashes, lambda x, i: (group(F.get(hashes, i - 1)) == group(x)) | (group(F.get(hashes, i + 1)) == group(x)))
    covered = F.flatten(F.transform(twice, lambda x: F.sequence(F.pmod(x, n), F.pmod(x, n) + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words.

    A null text has none of them.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumns({"_words": F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), "_lines": lines})
    n = F.size("_words")
    windows = F.slice(F.arrays_zip("_words", F.slice("_words", 2, F.greatest(n, F.lit(1))), F.slice("_words", 3, F.greatest(n, F.lit(1)))), F.lit(1), F.greatest(n - 2, F.lit(0)))

    def placed(window: Column, i: Column) -> Column:
        hashed = F.shiftright(F.xxhash64(window), 1)
        return hashed - F.pmod(hashed, n.cast("long")) + i

    out = out.withColumn("_hashes", F.sort_array(F.transform(windows, placed)))
    return out.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words"), F.col("_hashes")),
        }
    ).drop("_words", "_lines", "_hashes")


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures and the cleaned text of each row, with ``base_failed`` and ``kept``.

    A row fails at the outset with under 50 words, or with over half of them in
    repeated windows.  Of the others, those that lose too much in cleaning are
    not kept.
    """
    judged = clean(measures(docs, text), text)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("enough_left"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"]
    return judge(table(spark, folder, "documents").select("doc_id", "text")).select(*columns)

"""Line-first cleaning: judge every line, remove the bad ones, and reject texts that lose too much.

Everything is a Spark SQL expression over one row, so a text is cleaned where it is
read: no shuffle, no Python, and no row depends on another.

A line fails if one of these holds:

* punctuation: it has no sentence end at all, or marks (``# * $ % & | < >`` and runs of
  exclamation marks) come with more than every fifth word;
* navigation: it has three or more menu separators, as many as a fifth of its words;
* boilerplate: a short line names cookies, licences, subscriptions and the like; a long
  line repeats few words over and over; or the line has come before.

A text is kept if it passes the basic limits on its size and repeated words, and at
least half of its characters are in lines that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
MARKS = "#*$%&|<>"
BOILERPLATE = (
    r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|licen[cs]ed under"
    r"|copyright|subscribe|newsletter|sign (in|up)|log ?in|click here|read more|share this)\b"
)
SENTENCE_END = r"""[.!?\x{2026}\x{3002}]["'\x{00BB}\x{201D})\]]*([\x20\x09-\x0D]|$)"""
SEPARATORS = r"[|\x{00BB}\x{203A}\x{00B7}\x{2022}]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MARK_WORDS = 5  # one mark in so many words is too much
BOILERPLATE_WORDS = 30  # longer lines only mention such words
REPEATING_WORDS = 20  # shorter lines may repeat words
MIN_KEPT_SHARE = 0.5


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _line_fails(line: Column, words: Column) -> Column:
    n = F.size(words)
    no_end = ~line.rlike(SENTENCE_END)
    marks = (_count_chars(line, MARKS) + F.regexp_count(line, F.lit("!!+"))) * MARK_WORDS > n
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    navigation = (separators >= 3) & (separators * MARK_WORDS >= n)
    boilerplate = (n <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE)
    repeating = (n >= REPEATING_WORDS) & (F.size(F.array_distinct(words)) * 4 < n)
    return no_end | marks | navigation | boilerplate | repeating


def _repeated_words(runs: Column) -> Column:
    """Words inside three-word runs that occur twice or more; ``runs`` holds each run's hash and start in order of hash."""
    starts = F.filter(
        F.transform(
            runs,
            lambda r, i: F.when((r["hash"] == F.get(runs, i - 1)["hash"]) | (r["hash"] == F.get(runs, i + 1)["hash"]), r["start"]),
        ),
        lambda s: s.isNotNull(),
    )
    return F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.least(F.lit(3), s + 3 - acc["end"])).alias("n"), (s + 3).alias("end")),
        lambda acc: acc["n"],
    )


def cleaned(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with its counts, its cleaned text and the verdict.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``kept_share`` and ``clean_text`` (the lines that pass).
    Null and empty texts have no words and aren't kept.  Repeated and missing ids are kept
    as they are; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # A line and its words stay in one struct: looked up in a second array, Spark may build that array anew for each line.
    line = F.transform(
        F.split("text", "\n"), lambda line: F.struct(line.alias("line"), F.filter(F.split(line, SPACES), lambda w: w != "").alias("words"))
    )
    rows = rows.withColumn("lines", F.filter(line, lambda x: F.size(x["words"]) > 0))
    rows = rows.withColumn("words", F.flatten("lines.words"))
    rows = rows.withColumns(
        {
            "full": F.col("lines.line"),
            "runs": F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
            ),
        }
    )
    rows = rows.withColumns(
        {
            "distinct_full": F.array_distinct("full"),
            "sorted_runs": F.when(
                F.size(F.array_distinct("runs")) < F.size("runs"),
                F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
            ),
        }
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("sorted_runs")), F.lit(0)))
    good = F.filter("lines", lambda x: ~_line_fails(x["line"], x["words"]))
    # Of equal lines the first one stays.
    rows = rows.withColumn("clean_text", F.array_join(F.array_distinct(good["line"]), "\n"))
    n_words = F.size("words")
    failed = (n_words < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n_words * MAX_REPEATED_PERCENT)
    share = F.coalesce(F.try_divide(F.length("clean_text"), F.length("text")), F.lit(0.0))
    return rows.select(
        F.col("id").alias(id_column),
        n_words.cast("bigint").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        _count_chars(F.col("text"), MARKS).cast("bigint").alias("n_symbols"),
        (F.size("full") - F.size("distinct_full")).cast("bigint").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("bigint").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (share >= MIN_KEPT_SHARE)).alias("kept"),
        share.alias("kept_share"),
        "clean_text",
    )


def document_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of all documents, without their cleaned texts."""
    return cleaned(read_table(spark, source_dir, "documents")).drop("clean_text")

"""Cleaning of documents line by line, and rejection of those that lose too much text.

Every line is judged on its own: by its punctuation, by signs of a navigation bar, and by
phrases of page furniture. Failed lines go; a document that loses more than half of its
characters this way is rejected, as are very short and very repetitive ones.
Only built-in functions are used, so the whole job stays in Spark's own execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a run that counts as repeated when it stands twice in a text.
RUN = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of its characters that a document may lose with its failed lines.
MAX_LOST = 0.5
#: A line of so many words may end without a mark: it was cut, or goes on in the next line.
LONG_LINE_WORDS = 25
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "cookie policy", "enable javascript", "privacy policy", "terms of service",
    "subscribe to our newsletter", "sign in", "log in", "click here", "share this", "read more",
    "skip to content", "back to top", "lorem ipsum",
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a run of RUN words which the text has at least twice."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.when(i == 0, RUN).otherwise(F.least(F.lit(RUN), start - F.get(starts, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        same = lambda pairs, i, run: F.coalesce(F.get(pairs, i)["run"] == run, F.lit(False))
        starts = bound(placed, lambda pairs: F.sort_array(F.transform(
            F.filter(pairs, lambda pair, i: same(pairs, i - 1, pair["run"]) | same(pairs, i + 1, pair["run"])), lambda pair: pair["i"])))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(starts, covered))

    def runs_of(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)]))
        return F.slice(runs, 1, F.size(hashes) - RUN + 1)

    return F.when(F.size(words) < RUN + 1, 0).otherwise(
        bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: bound(runs_of(hashes), repeated)))


def without(text: Column, letters: str) -> Column:
    for letter in letters:
        text = F.replace(text, F.lit(letter), F.lit(""))
    return text


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose; lines without a word pass."""
    length = F.length(line)
    words = length - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marked = (words >= LONG_LINE_WORDS) | F.right(F.rtrim(line), F.lit(5)).rlike(r"""[.!?…:;。！？]["'”’»)\]]*$""")
    navigation = length - F.length(F.replace(line, F.lit("|"), F.lit(""))) >= 2
    symbols = (length - F.length(without(line, SYMBOLS))) * 10 > length
    furniture = (words < LONG_LINE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (F.trim(line) == "") | (marked & ~navigation & ~symbols & ~furniture)


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of every text, its verdict and its cleaned form.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words``, ``base_failed`` (too short or repetitive),
    ``lost`` (share of characters in failed lines), ``kept`` and ``clean_text``. A null text
    counts as empty, and fails. Columns of ``docs`` that have one of the new names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept", "clean_text"]
    docs = docs.drop(*new)
    text = F.coalesce("text", F.lit(""))
    total = lambda lines: F.aggregate(lines, F.lit(0), lambda sum_, line: sum_ + F.length(line))
    lines = F.split(text, "\n")
    by_words = bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), total(words).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_lines = bound(lines, lambda all_: bound(F.filter(all_, line_passes), lambda passed: F.struct(
        (1 - total(passed) / F.greatest(total(all_), F.lit(1))).alias("lost"), F.array_join(passed, "\n").alias("clean_text"))))
    measured = docs.select(
        "*", by_words.alias("__words"), by_lines.alias("__lines"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        bound(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("__words.n_words") < MIN_WORDS) | (100 * F.col("__words.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("__words.n_words"))
    return measured.select(
        *docs.columns, "__words.n_words", "__words.word_chars", "n_symbols", "n_dup_lines", "__words.n_repeat_words",
        failed.alias("base_failed"), "__lines.lost", (~failed & (F.col("__lines.lost") <= MAX_LOST)).alias("kept"), "__lines.clean_text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")

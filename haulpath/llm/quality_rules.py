"""Line-first cleaning of texts, with Spark's own functions only.

Rules on punctuation, navigation and boilerplate judge each line.  Lines that
fail are taken out, and a document goes if that takes too much of its text or
if the text as a whole is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Punctuation: a line fails if it has at least so many marks (neither letters, digits nor spaces) and they are more than this share of its characters ...
MIN_MARKS, MAX_MARKS = 8, 0.15
#: ... or if it has at least so many and nothing else ...
MIN_ALONE = 4
#: ... or if so many words follow each other without the end of a sentence.
MAX_UNENDED = 60
SENTENCE_END = ".!?:;\u2026\u3002\uff01\uff1f\u0964\u061f\u06d4"

#: Navigation: a line fails if it has at least so many separators, and at most so many characters for each ...
MIN_SEPARATORS, ITEM_LENGTH = 2, 30
SEPARATOR = r"\s[|>\u00bb\u203a\u00b7\u2022\u2192]+(?=\s)"
#: ... or if it has only words with a capital and no sentence, at least MENU of them or on one of at least MENU such lines in a row.
MENU = 4
NOT_TITLES = r"[^\p{L}\p{M}\s'\u2019&/-]|(?:^|\s)[^\p{Lu}\s&/-]"

#: Boilerplate: a line fails if it has at most this many characters and one of the phrases.
BOILERPLATE_LENGTH = 120
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "enable javascript", "click here", "sign up for")

#: A document goes if its lines that failed held more than this share of its characters.
MAX_LOST = 0.5

WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` worked out once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found more than once in the text."""

    def hashes(w: Column) -> Column:
        windows = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return _let(
            F.transform(w, lambda word: F.xxhash64(word)),
            lambda h: F.transform(windows, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))),
        )

    def starts(found: Column) -> Column:
        """Places of the windows whose hash stands beside its equal once sorted."""
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            pairs,
            lambda p: F.array_sort(
                F.array_distinct(
                    F.flatten(
                        F.zip_with(
                            F.slice(p, 1, F.size(p) - 1),
                            F.slice(p, 2, F.size(p) - 1),
                            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
                        )
                    )
                )
            ),
        )

    def covered(s: Column) -> Column:
        steps = F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(starts(found), covered))

    return F.when(F.size(words) > WINDOW, _let(hashes(words), count)).otherwise(0).cast("long")


def _symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def _punctuation_fails(line: Column) -> Column:
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\p{Z}\s]+", ""))
    alone = ~line.rlike(r"[\p{L}\p{N}]")
    unended = (F.length(line) > 2 * MAX_UNENDED) & ~line.rlike(f"[{SENTENCE_END}]") & (F.size(F.split(line, SPACE)) > MAX_UNENDED)
    return _let(marks, lambda n: ((n >= MIN_MARKS) & (n > MAX_MARKS * F.length(line))) | ((n >= MIN_ALONE) & alone)) | unended


def _separated(line: Column) -> Column:
    """A menu whose short items stand between separators."""
    return _let(F.regexp_count(line, F.lit(SEPARATOR)), lambda n: (n >= MIN_SEPARATORS) & (F.length(line) <= ITEM_LENGTH * (n + 1)))


def _titles(line: Column) -> Column:
    """Number of words of a line on which all have a capital and no sentence stands, else 0."""
    return F.when(line.rlike(NOT_TITLES), 0).otherwise(F.regexp_count(line, F.lit(r"\p{L}\S*")))


def _in_menu(titles: Column, at: Column) -> Column:
    """Whether line `at` has enough titles itself or with the lines around it."""
    row = [F.coalesce(F.get(titles, at + k) > 0, F.lit(False)) for k in range(1 - MENU, MENU)]
    runs = [reduce(and_, row[first : first + MENU]) for first in range(MENU)]
    return (F.get(titles, at) >= MENU) | ((F.get(titles, at) > 0) & reduce(or_, runs))


def _boilerplate(line: Column) -> Column:
    return (F.length(line) <= BOILERPLATE_LENGTH) & F.lower(line).rlike("|".join(BOILERPLATE))


def _passing(lines: Column) -> Column:
    """The lines that no rule fails."""
    return _let(
        F.transform(lines, _titles),
        lambda titles: F.filter(lines, lambda line, at: ~(_in_menu(titles, at) | _boilerplate(line) | _separated(line) | _punctuation_fails(line))),
    )


def judge(docs: DataFrame) -> DataFrame:
    """Measures, verdict and cleaned text of every row of `docs`, which stands whole
    in `document` and has at least a `text`.

    - `n_words`, `word_chars` (characters in words), `n_symbols`;
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words in windows of five that the text has more than once;
    - `base_failed`: under ten words, or over a fifth of the words repeated;
    - `kept`: neither `base_failed` nor too much lost with its failed lines;
    - `clean_text`: the lines that passed.

    A null or empty text has no words, so it fails.  Repeated rows are judged each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split("body", "\n")
    with_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select(F.struct("*").alias("document"), text.alias("body"))
        .withColumn("words", F.filter(F.split("body", SPACE), lambda w: w != ""))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _symbols(F.col("body")).cast("long").alias("n_symbols"),
            _let(with_word, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            F.array_join(_passing(lines), "\n").alias("clean_text"),
            F.length("body").alias("length"),
        )
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", SPACE, "")) >= (1 - MAX_LOST) * F.col("word_chars")
    whole = F.length("clean_text") == F.col("length")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (whole | left)).drop("length")


def clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without the lines that failed; `n_chars`, if
    there is such a column, is counted anew."""
    text = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    columns = [text[f.name].cast(f.dataType).alias(f.name) if f.name in text else F.col("document").getField(f.name).alias(f.name) for f in docs.schema.fields]
    return judge(docs).where("kept").select(*columns)

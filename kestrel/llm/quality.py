"""Quality rules for text documents as a short-circuit cascade.

Every rule is a column that is true when the document is to be rejected.  The
cost of each rule and the share of documents it rejects are measured on a sample,
and the rules are chained in the order of rejections per cost: a document leaves
at the first rule that rejects it, and the dear rules see only what is left.  The
order changes how fast the verdict is found, never the verdict.

All columns are built-in functions evaluated inside the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Scripts that put no spaces between words; what stands between blanks there is a phrase or a paragraph.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
#: Documents (about) on which cost and selectivity of the rules are measured.
SAMPLE_ROWS = 2000


def _strip(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return F.translate(text, characters, "")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the base rules need.

    ``n_words`` (runs of non-blank characters), ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word;
    those equal to an earlier one), ``n_repeat_words`` (words inside three-word windows that occur
    more than once in the text).  NULL counts as the empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    out = docs.withColumns({"_words": words, "_lines": lines})
    n = F.size("_words")
    windows = F.when(n >= 3, F.transform(
        F.sequence(F.lit(1), n - 2),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1))))
    out = out.withColumn("_windows", windows)
    # windows with their positions, sorted so that equal ones are neighbours; most texts have none
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda window, i: F.struct(window.alias("w"), i.alias("i"))))))
    equal = lambda row, i: F.coalesce(row["w"] == F.get("_sorted", i)["w"], F.lit(False))
    out = out.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_sorted", lambda row, i: equal(row, i - 1) | equal(row, i + 1)), lambda row: row["i"])))
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    counted = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(_strip(text, BLANKS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_strip(text, SYMBOLS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_starts")
    # Filters do not move below an observation; they would copy the counts once for each use.
    return counted.observe("text_counts", F.count(F.lit(1)).alias("documents"), F.sum("n_words").alias("words"))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _spaced(text: Column) -> Column:
    """Whether most letters of ``text`` are of scripts that put spaces between words."""
    letters = F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")
    return 2 * F.length(F.regexp_replace(letters, f"[{UNSPACED}]+", "")) >= F.length(letters)


def default_rules() -> dict[str, Column]:
    """Rules that reject noise in any language written with letters; each is true for a reject.

    Words have no upper length in scripts without spaces between words."""
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col("n_words")
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * words) | ((F.col("word_chars") > 20 * words) & _spaced(text)),
        "exclamations": 5 * (F.length(text) - F.length(_strip(text, "!"))) > words,
        "capitals": 2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > F.col("word_chars"),
        "few_letters": 10 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < 6 * F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of ``rules`` by rejections per second on ``sample``, most first."""
    def seconds(column: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(column)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(seconds(F.lit(False))[0] for _ in range(2))
    value = {}
    for name, column in rules.items():
        took, rejected = min(seconds(column) for _ in range(2))
        value[name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: -value[name])


def cascade(rules: Sequence[Column]) -> Column:
    """True when no rule rejects.  A CASE stops at the first branch that holds, so later rules
    are not evaluated for documents that an earlier one rejects; NULL does not reject."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule, False)
    return verdict.otherwise(True) if rules else F.lit(True)


def judge(docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the counts of :func:`with_text_counts`, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail the base rules or any of ``rules`` (default:
    :func:`default_rules`).  The rules are ordered on a sample of about ``sample_rows``
    documents.  Columns of ``docs`` named like a count are replaced.  NULL and empty texts have
    no words and fail.  An empty table gives no rows."""
    rules = dict(default_rules() if rules is None else rules)
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stored(with_text_counts(docs.select("text").sample(share, seed=0)).filter(~base_failed()),
                    new_run_dir(docs.sparkSession, "quality"), "sample")
    ordered = [rules[name] for name in order_rules(sample, rules)]
    return with_text_counts(docs).withColumn("base_failed", base_failed()).withColumn(
        "kept", cascade([F.col("base_failed"), *ordered]))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return judge(marked).filter("kept").select("_row.*")

"""Rule-based quality filter with thresholds that adapt to each language and source.

Counts of symbols, repeated lines, words said twice in a row and capitals are turned into
rates, and letters into a mean word length. KLL sketches summarise each per language and
source and merge to the language; their quartiles say what is usual. A document fails when
a rate lies far above what is usual for its source or for its language, or when its words
are far longer or shorter: a source made of junk cannot excuse its own documents. Sketches
have a fixed size and merge, so the statistics cover all documents in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SPREAD = 4.0
# Each rate, and how far beyond the usual it must at least lie to be a fault.
RATES = {
    "symbol_rate": ("n_symbols / n_words", 0.1),
    # A single repeat in a text of few lines is no pattern.
    "dup_line_rate": ("greatest(n_dup_lines - 1, 0) / n_lines", 0.25),
    "stutter_rate": ("n_stutters / n_words", 0.05),
    "capital_rate": ("n_capital_words / n_words", 0.1),
    "word_length": ("word_chars / n_words", 1.0),
}
# Rates that can be too low as well.
TWO_SIDED = ("word_length",)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in 8-word windows that occur twice or more in ``words``.

    Windows are hashed; only if some are equal are they sorted with their positions,
    where equal neighbours are repeats. Each repeated window adds its words beyond the
    end of the one before.
    """
    # Columns read inside a lambda are read outside it as well, which keeps Spark from
    # computing them again for every element.
    starts = F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1))
    windows = F.when(F.size("hashes") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    ordered = F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    after_first = F.slice("ordered", F.lit(2), F.size("ordered"))
    like_next = F.zip_with("ordered", after_first, lambda x, y: F.struct(x["i"].alias("i"), (x["h"] == y["h"]).alias("same"), y["i"].alias("next")))
    pairs = F.flatten(F.transform(F.filter(like_next, lambda x: x["same"]), lambda x: F.array(x["i"], x["next"])))
    covered = F.aggregate(
        F.sort_array(F.array_distinct(pairs)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda seen, i: F.struct(
            (i + WINDOW).alias("end"), (seen["total"] + i + WINDOW - F.greatest(seen["end"], i)).alias("total")
        ),
        lambda seen: seen["total"],
    )
    return (
        df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .drop("hashes", "windows", "ordered")
    )


def text_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use, and drops the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    df = (
        documents.withColumn("words", F.filter(F.split(text, SPACE), lambda w: w != ""))
        .withColumn("lines", lines)
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"))
        .withColumn("n_capital_words", F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("bigint"))
        .drop(text_col)
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
        .withColumn("n_lines", F.size("lines").cast("bigint"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
        .withColumn(
            "n_stutters",
            F.size(F.filter(F.zip_with("words", F.slice("words", F.lit(2), F.size("words") + 1), lambda a, b: a == b), lambda same: same)).cast("bigint"),
        )
        .drop("lines")
    )
    return _with_repeated_words(df).drop("words")


def _limit(sketch: str, least: float, quartile: float = 0.75) -> Column:
    """A rate far beyond a quartile of a sketch, measured by the quartile's distance from the median."""
    middle, outer = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, quartile))
    return outer + SPREAD * (outer - middle) + (least if quartile > 0.5 else -least)


def _limits(suffix: str) -> list[Column]:
    """Upper limits of all rates, and lower limits of those that have one."""
    return [_limit(name, least).alias(f"{name}_most_{suffix}") for name, (_, least) in RATES.items()] + [
        _limit(name, RATES[name][1], 0.25).alias(f"{name}_least_{suffix}") for name in TWO_SIDED
    ]


def quality_rules(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Counts and verdict of each document.

    Returns one row per input row: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30% of them
    in repeated passages) and ``kept``. NULL languages and sources are groups of their own.
    NULL and blank texts have no words and fail.
    """
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    # Written once: the sketches and the verdict both read the counts.
    counts = stored(text_counts(chosen), "counts").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    rated = counts.withColumns({name: F.when(~F.col("base_failed"), F.expr(rate)) for name, (rate, _) in RATES.items()})
    by_source = (
        rated.where(~F.col("base_failed")).groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(name).alias(name) for name in RATES))
    )
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(name) for name in RATES))
    source_limits = by_source.select(F.col("lang").alias("l"), F.col("source").alias("s"), *_limits("source"))
    lang_limits = by_lang.select(F.col("lang").alias("m"), *_limits("lang"))
    limits = source_limits.join(lang_limits, F.col("l").eqNullSafe(F.col("m"))).select(
        "l", "s",
        *(F.least(f"{name}_most_source", f"{name}_most_lang").alias(f"{name}_most") for name in RATES),
        *(F.greatest(f"{name}_least_source", f"{name}_least_lang").alias(f"{name}_least") for name in TWO_SIDED),
    )
    judged = rated.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    usual = F.lit(True)
    for name in RATES:
        usual &= F.col(name) <= F.col(f"{name}_most")
    for name in TWO_SIDED:
        usual &= F.col(name) >= F.col(f"{name}_least")
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(usual).alias("kept"),
    )

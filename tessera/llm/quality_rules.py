"""Rule-based quality filter, in DataFrame expressions only.

The base measures are counted for every document. The verdict then comes from
a cascade of rejection rules that stops at the first hit. A small sample tells
what each rule costs and how much it rejects; the rule with most rejections
per second runs first. The order decides the speed and ``failed_rule``, never
which documents stay.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 200

# Rejection rules over the columns that `measured` adds. Each is true for text
# that reads as a table, a word list, shouting or repeated filler.
RULES: dict[str, Column | str] = {
    "symbols": "n_symbols > 0.2 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines AND n_dup_lines > 2",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "no_letters": "size(filter(words, w -> NOT (w rlike '\\\\p{L}'))) > 0.4 * n_words",
    "shouting": "length(regexp_replace(doc_text, '[^!]', '')) > 0.3 * n_words",
    "capitals": "length(regexp_replace(doc_text, '[^\\\\p{Lu}]', '')) > 0.6 * word_chars",
    "ellipsis_lines": "size(filter(lines, x -> endswith(rtrim(x), '...') OR endswith(rtrim(x), '…'))) > 0.3 * n_lines AND n_lines > 2",
}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the working columns and base measures to the rows of ``docs``."""
    d = docs.withColumn("doc_text", F.coalesce(F.col(text), F.lit("")))
    d = d.withColumns({
        "words": F.array_remove(F.split("doc_text", SPACE), ""),
        "lines": F.filter(F.split("doc_text", "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0),
    })
    # Hash and place of every three-word window, equal windows side by side.
    d = d.withColumn("grams", F.expr(
        "CASE WHEN size(words) >= 3 THEN sort_array(transform(sequence(0, size(words) - 3), "
        "i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i))) "
        "ELSE CAST(array() AS array<struct<h: bigint, i: int>>) END"
    ))
    d = d.withColumn("places", F.expr(
        "CASE WHEN size(grams) > 1 THEN sort_array(transform(filter(sequence(0, size(grams) - 1), "
        "j -> (j > 0 AND grams[j].h = grams[greatest(j - 1, 0)].h) OR "
        "(j < size(grams) - 1 AND grams[j].h = grams[least(j + 1, size(grams) - 1)].h)), j -> grams[j].i)) "
        "ELSE CAST(array() AS array<int>) END"
    ))
    return d.withColumns({
        "n_words": F.size("words").cast("bigint"),
        "n_lines": F.size("lines").cast("bigint"),
        "word_chars": F.length(F.translate("doc_text", SPACES, "")).cast("bigint"),
        "n_symbols": (F.length("doc_text") - F.length(F.translate("doc_text", SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
        # Each window adds the words that the window before it did not cover.
        "n_repeat_words": F.expr(
            "aggregate(places, named_struct('last', -3, 'n', 0L), "
            "(a, p) -> named_struct('last', p, 'n', a.n + least(3, p - a.last)), a -> a.n)"
        ),
    })


def cascade_order(docs: DataFrame, text: str = "text", rules: dict = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on the first ``sample_rows`` rows."""
    texts = docs.select(F.col(text).cast("string").alias("text"))
    # take() reads only as many partitions as it needs.
    sample = measured(docs.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)).persist()
    try:
        total = sample.count()
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            hits = sample.where(rule).count()
            gain[name] = (hits + 0.5) / (total + 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda n: -gain[n])


def judged(docs: DataFrame, text: str = "text", rules: dict = RULES) -> DataFrame:
    """``measured`` rows with ``base_failed``, ``failed_rule`` and ``kept``.

    Too few words or too much repeated text always rejects. A NULL or empty
    text has no words and is rejected. Other columns pass through."""
    order = cascade_order(docs, text, rules)
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured(docs, text)
        .withColumn("base_failed", base)
        .withColumn("failed_rule", verdict)
        .withColumn("kept", F.col("failed_rule").isNull())
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): the base measures and the verdict."""
    return judged(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rule",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    whole = docs.select(F.struct("*").alias("row"), F.col("text"))
    # The row number makes the column non-deterministic. Otherwise the optimizer
    # would move the filter below the measures and repeat them for every use.
    passed = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged(whole).withColumn("passed", passed).where("passed").select("row.*")

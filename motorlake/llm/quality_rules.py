"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit for
each rule that failed. Policies are versioned sets of rules, so that a new policy, or the
question what a single rule costs, needs the ledger only and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.words import bound, words

#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 8

#: Rule name to its failure condition on the measurements. A rule's bit is its place here; add
#: new rules at the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
}
#: Policy version to the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a window of the text that occurs more than once."""
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0))), window)
    )

    def covered(starts: Column) -> Column:
        ends = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(ends, F.lit(0), lambda total, n: total + n)

    def twice(ordered: Column) -> Column:
        same = lambda one, k: (one["h"] == F.get(ordered, k + 1)["h"]) | (one["h"] == F.get(ordered, k - 1)["h"])
        return bound(F.sort_array(F.transform(F.filter(ordered, lambda one, k: F.coalesce(same(one, k), F.lit(False))), lambda one: one["at"])), covered)

    def count(found: Column) -> Column:
        # Most texts repeat no window, which a set of hashes tells faster than sorting.
        ordered = F.sort_array(F.transform(found, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bound(ordered, twice))

    return bound(windows, count)


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: bool = False) -> DataFrame:
    """(doc_id, n_words, measurements, failed) of each document.

    Measurements: word_chars, code points in words; n_symbols, characters of ``#*$%&|<>``;
    n_lines, lines that have a word; n_dup_lines, such lines that equal an earlier one;
    n_repeat_words, words in windows of 8 words that the text has twice or more;
    n_capitals, letters A-Z. ``failed`` has bit k set if the k-th rule of RULES failed.

    A null text has no words, and fails as an empty one does. Repeated rows each get a row.
    Windows are compared by 64-bit hashes. Other columns are ignored; with ``carry``, the struct
    ``row`` holds the whole input row.
    """
    kept = ["doc_id", "row"] if carry else ["doc_id"]
    text = F.coalesce(text_column, F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.struct("*").alias("row")).select(
        *kept, "text", words("text").alias("words"), lines.alias("lines"),
    )
    rows = rows.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bound(F.transform("words", lambda word: F.xxhash64(word)), _repeat_words).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    return rows.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failed: str | Column = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only) for each rule of a policy.

    ``n_only`` documents fail this rule and no other, so the policy would keep them without it.
    Rows are first counted by their bits, of which there are few combinations.
    """
    mask = _mask(POLICIES[policy])
    bits = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(_mask((name,))).alias("bit")) for name in POLICIES[policy]]))
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        bits.select("bits", "count", rule.alias("r")).groupBy("r.rule")
        .agg(F.sum(F.when(has, F.col("count")).otherwise(0)).alias("n_failed"), F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"))
    )


def filter_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with all their columns."""
    return rule_ledger(docs, carry=True).filter(passes("base") & passes(policy)).select("row.*")


def judge_quality(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """Measure all documents, and tell which the policy keeps."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failed",
    )

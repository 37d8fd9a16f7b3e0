"""Rule-based text quality, kept as a ledger of failure bits.

Every rule is evaluated once per text. The ledger stores the measurements and
one bit per failed rule; a policy is a named set of rules. Verdicts of any
policy, and what each rule alone changes in it, then come from the bits,
without reading the texts again. All expressions are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import let

SPACE = r"[ \t\n\x0B\f\r]+"


@dataclass(frozen=True)
class Rule:
    """A text fails the rule if the SQL condition over the measurements holds."""
    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "n_words > 0 AND NOT (word_chars BETWEEN 2 * n_words AND 20 * n_words)"),
)
#: Rule names of each policy version. ``base`` holds only the length and repetition limits.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the array.

    Windows are compared by a 64-bit hash. Equal ones become neighbours when
    sorted, so the work grows with n log n also for very repetitive texts.
    """
    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    def starts(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"]))

    def covered(p: Column) -> Column:
        def shifted(k: int) -> Column:
            return F.transform(p, lambda x: x + k)

        return F.size(F.array_distinct(F.concat(*[shifted(k) for k in range(size)])))

    counted = let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                  .otherwise(let(starts(h), covered)))
    return F.when(F.size(words) < size, F.lit(0)).otherwise(counted).cast("long")


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements behind the rules, one row per text; a null text counts as an empty one."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def of(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"))

    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    both = let(F.struct(words.alias("w"), lines.alias("l")), lambda x: of(x["w"], x["l"]))
    return df.select(F.col(f"`{id_col}`").alias(id_col), both.alias("m"), symbols.cast("long").alias("n_symbols")
                     ).select(id_col, "m.*", "n_symbols")


def quality_ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measurements and ``failed`` per text: bit i is set if the text fails rule i.

    Null and empty texts have no words and fail ``few_words``. Rows that share
    an id each keep a row; other columns are ignored.
    """
    bits = sum((F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, r in enumerate(rules)), F.lit(0).cast("long"))
    return measure(df, id_col, text_col).withColumn("failed", bits)


def policy_mask(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule name is an error."""
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
             rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: texts that fail it, and texts that only this rule rejects.

    The ledger is first counted by its bits, at most one row per combination of
    rules, so that everything after that is bitwise work on a tiny table.
    """
    names = [r.name for r in rules]
    spark = ledger.sparkSession
    cells = spark.createDataFrame(
        [(p, policy_mask(names_, rules), n, 1 << names.index(n)) for p, names_ in policies.items() for n in names_],
        "policy string, mask long, rule string, bit long")
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (cells.join(counts, F.col("failed").bitwiseAND(F.col("bit")) != 0, "left")
            .groupBy("policy", "rule").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                F.coalesce(F.sum(F.when(hit == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only")))

"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements; a policy is a versioned set of bits, so a new policy
or an ablation reads the ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import let, read_table, text_of, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` is a condition over the measurement columns."""

    name: str
    fails: str


#: A rule's place in this tuple is its bit. Add new rules at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("short_or_long_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
)

#: Versions of the keep policy: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur twice or more in the text.

    Window hashes are compared first; only texts with a repeat are sorted by hash
    to find the places. A place's window then covers the words up to the next
    place, eight at most, so overlapping windows count each word once.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )

    def places(seen: Column) -> Column:
        ordered = F.sort_array(
            F.transform(seen, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return let(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            o,
                            lambda x, k: F.when(
                                (x.h == F.get(o, k + 1).h) | (x.h == F.get(o, k - 1).h), x.i
                            ),
                        ),
                        lambda i: i.isNotNull(),
                    ),
                    lambda i: i,
                )
            ),
        )

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(
                at,
                lambda i, k: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))
                ),
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    def count(seen: Column) -> Column:
        repeats = F.size(F.array_distinct(seen)) < F.size(seen)
        return F.when(repeats, let(places(seen), covered)).otherwise(0)

    return F.when(
        F.size(words) > WINDOW,
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count)),
    ).otherwise(0)


def _measured(text: Column) -> Column:
    lines = F.split(text, "\n", -1)
    with_word = F.filter(lines, lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
            F.size(lines).cast("bigint").alias("n_lines"),
            let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("bigint")
            .alias("n_dup_lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )


def quality_ledger(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """One ledger row per document: ``document, failed, <measurements>``.

    ``document`` is the input row without its text; ``failed`` has bit *i* set when
    rule *i* of ``RULES`` fails. Measurements: ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_lines``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in repeated windows
    of eight). A null or empty text has no words and fails ``few_words``.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    measured = documents.select(
        F.struct(*others, F.lit(None).cast("string").alias(text_col)).alias("document"),
        _measured(text_of(text_col)).alias("measured"),
    ).select("document", "measured.*")
    failed = F.lit(0)
    for i, rule in enumerate(RULES):
        failed = failed + F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0)
    return measured.withColumn("failed", failed)


def kept_by(policy: str, failed: Column | str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return bits.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, only_this_rule``.

    ``only_this_rule`` counts the documents that would stay if the rule were left
    out. Ledger rows are combined by their bits first, at most one row per set of
    failed rules, so the texts are not read again.
    """
    mask = policy_mask(policy)
    by_bits = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).alias("bit"))
            for i, rule in enumerate(RULES)
            if mask >> i & 1
        ]
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        by_bits.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias(
                "only_this_rule"
            ),
        )
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measurements, the base verdict and the current policy's verdict."""
    return quality_ledger(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~kept_by("base")).alias("base_failed"),
        kept_by("v1").alias("kept"),
        "failed",
    )

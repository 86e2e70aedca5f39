"""Find secrets in texts: known shapes by pattern, unknown ones by their randomness.

Patterns find assignments, access keys and long hex strings. A battery of
randomness tests then looks at every other long token: is each symbol of its
encoding equally frequent (chi-squared), do character classes alternate as often as
by chance (runs), do neighbouring symbols depend on each other (serial
correlation)? Written language fails these tests clearly, generated keys don't. A
false-discovery procedure, run apart for each length class because long tokens
carry more evidence, decides which tokens count as structured; the rest are
reported as random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.common import let, read_table, saved, text_of

#: The look-ahead only names the words' first letters, which makes the search faster.
ASSIGN = (
    r"(?=[pstaPSTA])(?i:(password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: A run that is too short can't match later within itself, so these two patterns
#: state their least length directly.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
MIN_ASSIGNED = 8

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Share of structured tokens' discoveries that may be wrong, per length class.
FALSE_DISCOVERY_RATE = 0.01
LENGTH_CLASSES = (32, 64, 128)
#: Steps per unit of -log10(p) in the false-discovery tables, and their number.
P_STEPS, P_LIMIT = 20, 400


def _spans(documents: DataFrame, pattern: str, kind: str, value_group: int = 0) -> DataFrame:
    """Every match of a pattern: ``id, version, start, end, value``, one row each."""
    hits = (
        documents.filter(F.col("text").rlike(pattern))
        .withColumn("row", F.monotonically_increasing_id())
        .select(
        "id",
        "version",
        "row",
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"),
                F.regexp_extract_all("text", F.lit(pattern), value_group).alias("value"),
                F.transform(F.split("text", pattern, -1), F.char_length).alias("gap"),
            )
        ).alias("at", "m"),
        )
    )
    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("m.match")
    return (
        hits.select(
            "id",
            "version",
            "m.value",
            length.alias("length"),
            F.sum(F.col("m.gap") + length).over(so_far).alias("end"),
        )
        .filter("length IS NOT NULL")
        .select(
            "id",
            "version",
            F.lit(kind).alias("kind"),
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "value",
        )
    )


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by a logistic approximation (error under 0.0002)."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), 1.5976 * z + 0.070566 * z * z * z)))


def structure_p_value(token: Column) -> Column:
    """How likely a uniformly random string looks as structured as ``token`` (0 to 1).

    The encoding is inferred as the smallest of hex, base32, base36 and base64 that
    holds the token's symbols. The three tests' smallest p-value is taken, times
    three. Tokens of digits only, and those without a digit whose letters are all of one
    case, get 0: random bytes of this length hardly ever look like them.
    """
    size = (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike("^[A-Z2-7]+$"), 32)
        .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
        .cast("double")
    )

    def tests(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n

        def squared_counts() -> Column:
            return F.aggregate(
                F.array_distinct(codes),
                F.lit(0.0),
                lambda a, x: a + F.pow(F.size(F.filter(codes, lambda y: y == x)).cast("double"), 2.0),
            )

        chi = size / n * squared_counts() - n
        chi_z = (chi - (size - 1)) / F.sqrt(2 * (size - 1))
        # Classes: digit, upper case, lower case, sign; their expected share follows
        # from the classes that the token's encoding has.
        changes = F.regexp_count(
            token,
            F.lit(
                r"(?<=[0-9])(?=[^0-9])|(?<=[A-Z])(?=[^A-Z])|(?<=[a-z])(?=[^a-z])"
                r"|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
            ),
        ).cast("double")
        same = (
            F.when(size == 16, (10 * 10 + 6 * 6) / 256)
            .when(size == 32, (26 * 26 + 6 * 6) / 1024)
            .when(size == 36, (26 * 26 + 10 * 10) / 1296)
            .otherwise((26 * 26 * 2 + 10 * 10 + 2 * 2) / 4096)
        )
        expected = (n - 1) * (1 - same)
        runs_z = F.abs(changes - expected) / F.sqrt((n - 1) * same * (1 - same))

        def serial() -> Column:
            lagged = F.aggregate(
                F.zip_with(
                    F.slice(codes, 1, F.size(codes) - 1),
                    F.slice(codes, 2, F.size(codes) - 1),
                    lambda x, y: (x - mean) * (y - mean),
                ),
                F.lit(0.0),
                lambda a, x: a + x,
            )
            spread = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
            return F.when(spread > 0, F.abs(lagged / spread) * F.sqrt(n)).otherwise(F.sqrt(n))

        tails = F.least(_upper_tail(chi_z), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial()))
        return F.least(F.lit(1.0), 3 * tails)

    mixed = token.rlike("[A-Za-z]") & (
        token.rlike("[0-9]") | (token.rlike("[A-Z]") & token.rlike("[a-z]"))
    )
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    return F.when(mixed, let(codes, tests)).otherwise(0.0)


def random_tokens(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """The rows of ``tokens`` whose ``value`` is not found to be structured.

    Benjamini-Hochberg per length class: tokens up to the largest p with
    ``p <= rate * rank / tokens`` count as structured. Ranks come from counts per
    step of log p, a table of fixed size, so no class is ever sorted or gathered.
    """
    length = F.char_length("value")
    length_class = F.lit(0)
    for bound in LENGTH_CLASSES:
        length_class = length_class + F.when(length >= bound, 1).otherwise(0)
    p = F.greatest(F.col("p"), F.lit(1e-300))
    # Saved, so that the search for tokens and their tests run once.
    tested = saved(
        tokens.withColumn("p", structure_p_value(F.col("value")))
        .withColumn("class", length_class)
        .withColumn("step", F.least(F.lit(P_LIMIT), F.floor(-F.log10(p) * P_STEPS)).cast("int")),
        "long-tokens",
    )
    by_class = Window.partitionBy("class")
    smallest_first = by_class.orderBy(F.col("step").desc())
    limits = (
        tested.groupBy("class", "step")
        .count()
        .withColumn("rank", F.sum("count").over(smallest_first))
        .withColumn("of", F.sum("count").over(by_class))
        .filter(F.pow(F.lit(10.0), -F.col("step") / P_STEPS) <= rate * F.col("rank") / F.col("of"))
        .groupBy("class")
        .agg(F.min("step").alias("structured_from"))
    )
    # One row per length class.
    return (
        tested.join(F.broadcast(limits), "class", "left")
        .filter(F.col("structured_from").isNull() | (F.col("step") < F.col("structured_from")))
        .select(*tokens.columns)
    )


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans per distinct ``(id, version)``: an array of ``(start, kind, end)``.

    ``version`` is the text's hash. Documents without a span have no row.
    """
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_of(text_col)).alias("version"),
        text_of(text_col).alias("text"),
    )
    spans = (
        _spans(texts, ASSIGN, "assign", 2)
        .filter(F.char_length("value") >= MIN_ASSIGNED)
        .unionByName(_spans(texts, ACCESS, "access"))
        .unionByName(_spans(texts, HEX, "hex"))
        .unionByName(random_tokens(_spans(texts, TOKEN, "random")))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    return spans.groupBy("id", "version").agg(
        F.sort_array(
            F.collect_set(F.struct("start", order.alias("order"), "kind", "end"))
        ).alias("spans")
    )


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its secret spans: ``document, spans``.

    ``document`` is the input row without its text. ``spans`` is an array of structs
    with ``kind`` (assign, access, hex, random), ``start`` and ``end`` in code points,
    end exclusive, by start and kind; it is empty for null, empty and clean texts.
    A secret may be listed under several kinds. Repeated rows each get their spans.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    rows = documents.select(
        F.struct(*others, F.lit(None).cast("string").alias(text_col)).alias("document"),
        F.col(id_col).alias("row_id"),
        F.xxhash64(text_of(text_col)).alias("row_version"),
    )
    found = secret_spans(documents, id_col, text_col)
    return rows.join(
        found,
        F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")),
        "left",
    ).select("document", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known shape, and where all secrets lie."""

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s.kind != "random")
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

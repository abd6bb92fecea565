"""Quality rules whose failures are judged per host as well as per document.

Each document gets word, symbol and repetition counts over its whole text and
fails the base rule if it is very short or repeats itself. Failures are summed
per host; a host's failure rates are shrunk towards all hosts' mean by a beta
prior fitted to the hosts themselves, so a few bad pages do not condemn a
small host. Only the spread between hosts that chance does not explain counts
for the prior. Documents of hosts that still fail too often are dropped with
them. All of it is Spark SQL functions: repeated five-word windows are found
by sorting each text's window hashes inside its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import WORD_PATTERN, join_measured, saved

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
# A host is dropped when its shrunk failure rate on any rule is above this.
WORST_RATE = 0.5
# Documents that the prior counts as: the most when hosts differ no more than by chance, and never so few
# that a page or two could condemn a host.
LEAST_STRENGTH, MOST_STRENGTH = 5.0, 1000.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""

    def positions(ranked: Column) -> Column:
        equal = lambda a, b: F.coalesce(F.get(ranked, a)["hash"] == b, F.lit(False))
        return F.transform(F.filter(ranked, lambda x, i: equal(i - 1, x["hash"]) | equal(i + 1, x["hash"])),
                           lambda x: x["at"])

    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        F.array_sort(_let(ranked, positions)), start,
        lambda a, at: F.struct(at.alias("last"), (a["words"] + F.least(F.lit(WINDOW), at - a["last"])).alias("words")),
        lambda a: a["words"])


def _word_counts(words: Column) -> Column:
    """Words, their characters, and the words inside repeated windows."""
    n = F.size(words)
    windows = F.when(n < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    repeated = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))
    return F.struct(n.cast("bigint").alias("n_words"), F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                    repeated.cast("bigint").alias("n_repeat_words"))


def document_counts(df: DataFrame, text: str = "text", to: str = "counts") -> DataFrame:
    """``df`` with a struct of counts over the whole ``text``; null texts have no words."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.rlike(line, F.lit(WORD_PATTERN)))
    lined = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("same")))
    rows = df.withColumn("_words", _let(F.regexp_extract_all(value, F.lit(WORD_PATTERN), F.lit(0)), _word_counts)) \
        .withColumn("_lines", lined)
    return rows.withColumn(to, F.struct(
        F.col("_words.n_words"), F.col("_words.word_chars"), F.regexp_count(value, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.col("_lines.same").cast("bigint").alias("n_dup_lines"), F.col("_words.n_repeat_words"),
        F.col("_lines.n_lines").cast("bigint").alias("n_lines"))).drop("_words", "_lines")


def failures(c: Column) -> dict[str, Column]:
    """The rules: name -> whether a document with counts ``c`` fails."""
    return {
        "base": (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"]),
        "symbols": 10 * c["n_symbols"] > c["n_words"],
        "lines": 10 * c["n_dup_lines"] > 3 * c["n_lines"],
        "word_length": (c["word_chars"] < 2 * c["n_words"]) | (c["word_chars"] > 20 * c["n_words"]),
    }


def host_verdicts(judged: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Per host: documents, shrunk failure rate of each rule, and whether the host is kept."""
    hosts = saved(judged.groupBy(host).agg(F.count("*").alias("documents"), *[F.sum(F.col(r).cast("int")).alias(r) for r in rules]))
    size = F.col("documents")
    prior = hosts.agg(F.count("*").alias("hosts"), F.sum(size).alias("all"), F.sum(size.cast("double") * size).alias("squares"),
                      *[F.sum(value).alias(f"{k}_{r}") for r in rules
                        for k, value in (("failed", F.col(r)), ("squares", F.col(r).cast("double") * F.col(r) / size))]).first()
    out, total = hosts, prior["all"] or 1
    for r in rules:
        mean = (prior[f"failed_{r}"] or 0) / total
        chance = mean * (1 - mean)
        # Method of moments: squared distances from the mean, weighted by documents, less what chance adds to them.
        apart = (prior[f"squares_{r}"] or 0.0) - total * mean ** 2 - (prior["hosts"] - 1) * chance
        shared = apart / (total - prior["squares"] / total) / chance if chance and prior["hosts"] > 1 else 0.0
        strength = min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / shared - 1)) if shared > 0 else MOST_STRENGTH
        out = out.withColumn(f"rate_{r}", (F.col(r) + mean * strength) / (F.col("documents") + strength))
    worst = F.array_max(F.array(*[F.col(f"rate_{r}") for r in rules]))
    return out.select(host, "documents", *[f"rate_{r}" for r in rules], (worst <= WORST_RATE).alias("host_kept"))


def quality_verdicts(df: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: its counts, ``base_failed``, its host's verdict and ``kept``.

    Null and empty texts have no words and fail. Null hosts form one host.
    Repeated rows are judged alike and each counts for its host. An empty
    table gives no rows.
    """
    counted = document_counts(df.select(F.col(id_column), F.col(host).alias("_host"), F.col(text).alias("_text")), "_text")
    rules = failures(F.col("counts"))
    judged = saved(counted.select(id_column, "_host", "counts", *[rule.alias(f"_{name}") for name, rule in rules.items()]))
    hosts = saved(host_verdicts(judged, "_host", [f"_{name}" for name in rules]).select(F.col("_host").alias("_key"), "host_kept"))
    joined = join_measured(judged, hosts, F.col("_host").eqNullSafe(F.col("_key")), "inner")
    return joined.select(id_column, "counts.*", F.col("_base").alias("base_failed"), "host_kept",
                         (~F.col("_base") & F.col("host_kept")).alias("kept"))

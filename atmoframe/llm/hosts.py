"""Quality rules for documents and for the hosts they come from, in SQL functions throughout."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.joins import join_by_key
from atmoframe.workspace import new_folder

#: White space that ends a word, and the symbols counted as noise.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def rule_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """What the rules count in each text: words, their characters, symbols, lines, repeated lines and repeated windows.

    ``n_repeat_words`` counts the words that lie in a window of three words found at least twice in the text.
    A null or empty text has none of anything.  Repeated rows are each counted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    base = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), words.alias("words"))
    # Equal windows lie side by side once (hash, position) pairs are sorted.
    windows = base.select(
        "doc_id", "host", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""array_sort(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                  struct(xxhash64(w, words[i + 1], words[i + 2]) AS h, i AS i)))""").alias("windows"))
    repeated = windows.withColumn("at", F.expr("""
        array_sort(transform(filter(windows, (x, k) -> x.h = get(windows, k - 1).h OR x.h = get(windows, k + 1).h),
                             x -> x.i))"""))
    # A window adds its three words, less those that the next repeated window covers too.
    covered = F.expr("aggregate(transform(at, (x, k) -> least(3, coalesce(get(at, k + 1) - x, 3))), 0L, (s, x) -> s + x)")
    return repeated.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                           covered.alias("n_repeat_words"))


def beta_quantile(mean: float, weight: float, share: float) -> float:
    """The value that ``share`` of a beta distribution lies below, given its mean and its weight in documents."""
    a, b = mean * weight, (1 - mean) * weight
    if a <= 0 or b <= 0:
        return mean
    # Over log odds the density has no poles, whatever a and b are.
    spread = 1 / a + 1 / b
    odds = math.log(a / b) + np.linspace(-1, 1, 100_001) * (12 * math.sqrt(spread) + 40 * spread)
    density = -a * np.logaddexp(0, -odds) - b * np.logaddexp(0, odds)
    below = np.cumsum(np.exp(density - density.max()))
    return float(np.exp(-np.logaddexp(0, -np.interp(share * below[-1], below, odds))))


def host_verdicts(judged: DataFrame, usual: float = 0.99, most: float = 0.5) -> DataFrame:
    """Each host's share of failed documents, shrunk towards all hosts' share, and whether the host is kept.

    The prior is the beta distribution with the mean and the spread of the hosts' own shares, by the method of
    moments.  A host with few documents is thereby judged mostly by what is usual.  Hosts without spread leave
    no prior to fit; then the prior weighs as much as one average host.

    A host is kept if its shrunk share is at most what ``usual`` of all hosts stay below under the prior.  Where bad
    hosts are so common that they are usual, ``most`` is the limit.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    mean, spread, average = hosts.select("n", (F.col("failed") / F.col("n")).alias("share")).agg(
        F.avg("share"), F.var_samp("share"), F.avg("n")).first()
    if mean is None:  # no document has a host
        mean, average = 0.0, 1.0
    weight = mean * (1 - mean) / spread - 1 if spread and spread < mean * (1 - mean) else average
    shrunk = (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    cut = min(beta_quantile(mean, weight, usual), most) if mean else most
    return hosts.select("host", "n", "failed", shrunk.alias("host_failure_rate"), (shrunk <= cut).alias("host_kept"))


def judge(docs: DataFrame, host: str = "source", usual: float = 0.99, most: float = 0.5, least_words: int = 50,
          most_repeated: int = 50, most_symbols: int = 10, most_dup_lines: int = 30) -> DataFrame:
    """Judge every document by its own text and by its host.

    ``base_failed`` marks texts with under ``least_words`` words, or with more than ``most_repeated`` percent of their
    words in repeated windows.  A text also fails with more than ``most_symbols`` symbols for each hundred words, or
    if more than ``most_dup_lines`` percent of its lines repeat earlier ones.  A document is kept if its text passes
    all rules and :func:`host_verdicts`, which counts the failures under all of them, keeps its host.  Documents
    without a host are judged by their text alone.  An empty table gives an empty result.
    """
    folder = new_folder(docs.sparkSession, "rule-counts")
    rule_counts(docs, host).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    ).withColumn(
        "failed", F.col("base_failed") | (100 * F.col("n_symbols") > most_symbols * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > most_dup_lines * F.col("n_lines"))
    ).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    folder = new_folder(docs.sparkSession, "host-verdicts")
    host_verdicts(judged, usual, most).select("host", "n", "host_failure_rate", "host_kept").write.parquet(folder)
    return join_by_key(judged, docs.sparkSession.read.parquet(folder), "host", "n").drop("n").withColumn(
        "kept", ~F.col("failed") & F.coalesce("host_kept", F.lit(True)))

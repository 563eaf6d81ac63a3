"""Quality rules for documents, and verdicts on the hosts they come from.

A host with many failing documents is rejected as a whole. Its failure rate is shrunk
towards that of all hosts with a beta prior fitted to them, so a host with three documents
isn't judged by three documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import settled, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Documents that the prior counts for at least, however much hosts differ.
LEAST_PRIOR = 5.0
SYMBOLS = re.compile(r"[#*$%&|<>]")


def _codes(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    if len(seen) < 1 << 21:
        windows = (ids[:-2] * len(seen) + ids[1:-1]) * len(seen) + ids[2:]
    else:
        windows = _codes(ids[:-2] * len(seen) + ids[1:-1]) * len(seen) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    at = np.concatenate([order[1:][same], order[:-1][same]])
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[at + k] = True
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of `COUNTS` for one text. Words are runs of anything but ASCII white
    space; a missing text has none."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - spaces, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words))


def document_counts(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """Documents -> (`id`, `host`, and the columns of `COUNTS`)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(2)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T.copy())],
                                             names=["id", "host", *COUNTS])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "host")]
    return rows.mapInArrow(counted, ", ".join(kinds + [f"{c} long" for c in COUNTS]))


def base_failure(min_words: int = 50, max_repeated: int = 50) -> Column:
    """Too short, or more than `max_repeated` percent of the words in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def rule_failures() -> dict[str, Column]:
    """The rules whose failures are held against a host."""
    return {
        "base": base_failure(),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
    }


def host_rates(counts: DataFrame) -> DataFrame:
    """(`host`, `documents`, and each rule's shrunken failure rate).

    For each rule, a beta distribution is fitted to all hosts' rates by their mean and
    variance, less the variance that chance alone gives; a host's rate is then the mean
    after seeing its documents. When rates vary no more than by chance, the prior is as
    strong as all documents together. Documents without a host form none.
    """
    rules = rule_failures()
    hosts = counts.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(c).alias(r) for r, c in rules.items()])
    n = F.col("documents")
    all_hosts = hosts.agg(F.sum(n).alias("all"), F.count(n).alias("hosts"), F.sum(n * n.cast("double")).alias("squares"),
                          *[F.sum(r).alias(f"{r}_sum") for r in rules],
                          *[F.sum(F.col(r) * F.col(r).cast("double") / n).alias(f"{r}_spread") for r in rules]).first()
    total = all_hosts["all"] or 1
    out = [F.col("host"), n]
    for r in rules:
        mean = (all_hosts[f"{r}_sum"] or 0) / total
        within = mean * (1 - mean)
        # Weighted variance between hosts, corrected for the binomial noise within them.
        free = total - (all_hosts["squares"] or 0) / total
        between = ((all_hosts[f"{r}_spread"] or 0) - total * mean**2 - (all_hosts["hosts"] - 1) * within) / free if free else 0
        strength = max(within / between - 1, LEAST_PRIOR) if between > 0 else float(total)
        out.append(((F.col(r) + strength * mean) / (n + strength)).alias(r))
    return hosts.select(*out)


def rejected_hosts(counts: DataFrame, max_rate: float) -> DataFrame:
    """Hosts (`bad_host`) that fail any rule in more than `max_rate` of their documents."""
    bad = F.greatest(*[F.col(r) for r in rule_failures()]) > max_rate
    return written(host_rates(counts).where(bad).select(F.col("host").alias("bad_host")), "rejected-hosts")


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    max_rate: float = 0.8) -> DataFrame:
    """One row per document: the id, the columns of `COUNTS`, `base_failed`, and `kept`.

    A document is kept when it passes the base rules itself and its host isn't rejected.
    Documents without a host are judged alone.
    """
    counts = settled(document_counts(docs, doc_id, text, host))
    bad = rejected_hosts(counts, max_rate)
    return counts.join(bad, F.col("host") == F.col("bad_host"), "left").select(
        F.col("id").alias(doc_id), *COUNTS, base_failure().alias("base_failed"),
        (~base_failure() & F.col("bad_host").isNull()).alias("kept"))


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                        max_rate: float = 0.8) -> DataFrame:
    """The documents that `judge_documents` keeps, with all their columns.

    Texts are counted twice, once for the hosts' rates and once to filter, so that no text
    is shuffled unless the rejected hosts are too many to send to every executor.
    """
    bad = rejected_hosts(settled(document_counts(docs, doc_id, text, host)), max_rate)
    rows = docs.select(F.struct("*").alias("row")).join(bad, F.col("row")[host] == F.col("bad_host"), "left_anti")
    schema = rows.select("row").schema

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text)
            counts = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
            words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
            yield batch.filter(pa.array((words >= 50) & (100 * repeated <= 50 * words)))

    return rows.mapInArrow(passing, schema).select("row.*")

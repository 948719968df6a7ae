"""Allow and block rules for URLs, held as a sorted array of digests.

A rule is a host and a path prefix. The 64-bit xxhash of every rule, host and
path joined, is kept in one sorted array, next to the rule strings themselves.
The file with both is put into the cluster's shared folder and sent once to
each executor, whose Python workers map it into memory. A URL is probed with
each of its parent domains and each path length that occurs among the rules, a
whole batch per binary search; a digest that is found counts only if the stored
string is equal, so a collision cannot give a wrong verdict.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column, free_name
from tierload.session import new_work_dir
from tierload.sources.tables import read_parquet_table

RULE_SCHEMA = "host string, path string, verdict string"
# Crawl rules of the page table: one language edition, and the hosts it is taken from.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
# A rule list up to this size becomes one digest array; a longer one is joined by shuffle.
ARRAY_BYTES = 256 * 1024 * 1024


def host_and_path(url):
    """(host, path) columns of a URL column; both empty without `://`. Only A-Z of the host are lower-cased."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


class DigestArray:
    """Sorted rule digests with their strings, in one file that is mapped, not read."""

    def __init__(self, data: np.ndarray):
        n, n_lengths, n_text = (int(x) for x in data[:24].view("<u8"))
        cuts = np.cumsum([24, 8 * n, 8 * (n + 1), 8 * n_lengths, n])
        self.keys = data[cuts[0]:cuts[1]].view("<u8")
        self.offsets = data[cuts[1]:cuts[2]].view("<u8")
        self.lengths = data[cuts[2]:cuts[3]].view("<u8").tolist()
        self.blocked = data[cuts[3]:cuts[4]]
        self.text = data[cuts[4]:cuts[4] + n_text]

    @staticmethod
    def pack(rules: list[tuple[str, str, str]]) -> bytes:
        """The file for (host, path, verdict) rules; a rule given with both verdicts blocks."""
        verdicts: dict[bytes, int] = {}
        for host, path, verdict in rules:
            rule = (host + path).encode()
            verdicts[rule] = max(verdicts.get(rule, 0), int(verdict == "block"))
        order = sorted(verdicts, key=lambda r: (xxhash.xxh64_intdigest(r), r))
        lengths = np.array(sorted({len(path) for _, path, _ in rules}), "<u8")
        text = b"".join(order)
        return b"".join([
            np.array([len(order), len(lengths), len(text)], "<u8").tobytes(),
            np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8").tobytes(),
            np.cumsum([0] + [len(r) for r in order]).astype("<u8").tobytes(),
            lengths.tobytes(), bytes(verdicts[r] for r in order), text])

    def find(self, probes: list[bytes]) -> np.ndarray:
        """Index of the rule equal to each probe, or -1."""
        digests = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), "<u8", len(probes))
        at, found = np.searchsorted(self.keys, digests), np.full(len(probes), -1)
        for i in np.flatnonzero(at < len(self.keys)):
            j = int(at[i])
            while j < len(self.keys) and self.keys[j] == digests[i]:  # equal digests stand side by side
                if self.text[self.offsets[j]:self.offsets[j + 1]].tobytes() == probes[i]:
                    found[i] = j
                    break
                j += 1
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list, list]:
        """The longest fitting rule of each URL and its verdict (None where no rule fits)."""
        probes, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            domain = host
            while True:
                for n in self.lengths:
                    if n <= len(path):
                        probes.append((domain + path[:n]).encode())
                        owners.append((i, len(domain) + n, len(domain)))
                _, dot, domain = domain.partition(".")
                if not dot:
                    break
        best: dict[int, tuple] = {}
        found = self.find(probes)
        for k in np.flatnonzero(found >= 0):
            i, *size = owners[k]
            best[i] = max(best.get(i, ((0, 0), -1)), (tuple(size), int(found[k])))
        rule, verdict = [None] * len(hosts), [None] * len(hosts)
        for i, (_, j) in best.items():
            rule[i] = self.text[self.offsets[j]:self.offsets[j + 1]].tobytes().decode()
            verdict[i] = "block" if self.blocked[j] else "allow"
        return rule, verdict


def _share(spark: SparkSession, data: bytes) -> str:
    """Put a file into the shared folder and have every executor fetch it; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for i in range(0, len(data), 1 << 22):
        out.write(bytearray(data[i:i + (1 << 22)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _by_join(urls: DataFrame, rules: DataFrame, row: str, rule: str, verdict: str) -> DataFrame:
    """The same verdicts for a rule list too long for one array: probes joined with the rules by string."""
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda p: p.isNotNull())
    probes = urls.select(row, F.explode(domains).alias("domain"), heads.alias("heads")) \
                 .select(row, "domain", F.explode("heads").alias("head")).withColumn(rule, F.concat("domain", "head"))
    known = rules.groupBy(F.concat("host", "path").alias(rule)).agg(F.max(F.col("verdict") == "block").alias("blocked"))
    best = probes.join(known, rule).groupBy(row).agg(
        F.max(F.struct(F.length(rule), F.length("domain"), rule, "blocked")).alias("best"))
    return urls.join(best, row, "left").withColumn(rule, F.col("best")[rule]) \
        .withColumn(verdict, F.when(F.col("best.blocked"), "block").when(~F.col("best.blocked"), "allow")).drop("best")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", key: str = "page_id",
               array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Each page's host, path, longest fitting rule and verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's path. The longest rule wins (between equally long ones, that with
    the longer host); without one, `default` is the verdict. Returns the key
    column, host, path, rule, verdict for every row: a null URL and one
    without `://` have an empty host and path, and repeated rows stay. Rules
    with a null host or path are ignored. Other columns of `pages` are dropped.
    """
    spark = pages.sparkSession
    host, path = host_and_path(column(pages, url))
    urls = pages.select(column(pages, key).alias("page_id"), host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null")
    size = rules.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 17)).first()[0] or 0
    if size > array_bytes:
        row = free_name(urls, "row")
        out = _by_join(urls.withColumn(row, F.struct("host", "path")).select(row, "host", "path").distinct(), rules, row, "rule", "verdict")
        out = urls.join(out.select("host", "path", "rule", "verdict"), ["host", "path"])
    else:
        name = _share(spark, DigestArray.pack([tuple(r) for r in rules.collect()]))

        def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            array = DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))
            for batch in batches:
                found = array.judge(batch["host"].tolist(), batch["path"].tolist())
                yield batch.assign(rule=pd.Series(found[0], batch.index, object), verdict=pd.Series(found[1], batch.index, object))

        kind = dict(urls.dtypes)["page_id"]
        out = urls.mapInPandas(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
    return out.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by the crawl rules."""
    pages = read_parquet_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULE_SCHEMA))

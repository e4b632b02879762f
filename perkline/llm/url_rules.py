"""Allowing and blocking pages by rules on their host and path.

A host read from its last label to its first makes all its subdomains follow it
in the order of text, so a rule covers one interval of keys.  Pages and rules are
sorted together, and a sweep over them keeps a stack of the rules whose
intervals are open: the rules of a page are on the stack when it comes by.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys looked at for each slice of the order.  They only decide how evenly pages are spread.
SAMPLED_PER_SLICE = 50

# Host with path, and what happens to pages there.
RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host with A-Z lower-cased, then the path; both empty without one."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot; empty for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class Open(NamedTuple):
    """The rules of one host, while pages of it and its subdomains come by."""

    key: str
    paths: dict[str, tuple[str, str]]
    lengths: list[int]


def _longest(stack: list[Open], path: str) -> tuple[str | None, str | None]:
    """Rule and verdict of the longest open rule whose path starts ``path``; the longer host wins a tie."""
    best, found = -1, (None, None)
    for host in reversed(stack):
        size = max(0, len(host.key) - 1)  # without the last dot
        for n in host.lengths:
            if size + n <= best:
                break
            rule = host.paths.get(path[:n]) if n <= len(path) else None
            if rule:
                best, found = size + n, rule
                break
    return found


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their rules, from sorted ``slice, key, path, rule, verdict, page``; a rule's page is null."""
    stack, within = [], None
    for batch in batches:
        part, keys, paths, rules, verdicts = (batch.column(i).to_pylist() for i in range(5))
        kept, found = [], []
        for i, (number, key, path, rule) in enumerate(zip(part, keys, paths, rules)):
            if number != within:
                stack, within = [], number
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                kept.append(i)
                found.append(_longest(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(Open(key, {}, []))
            host = stack[-1]
            if path not in host.paths or verdicts[i] == BLOCK:
                host.paths[path] = (rule, verdicts[i])
            if len(path) not in host.lengths:
                host.lengths.append(len(path))
                host.lengths.sort(reverse=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(5).take(pa.array(kept, pa.int64())), pa.array([r for r, _ in found], pa.string()),
             pa.array([v for _, v in found], pa.string())], names=["page", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """The longest rule that fits each page's URL: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``rule`` (a host, then a path from the first ``/`` on) and
    ``verdict`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains where the path starts with its own; without a host it fits all.
    Of equally long ones that of the longer host wins, and ``block`` of equal
    ones.  Pages without a fitting rule have a null ``rule`` and the verdict
    ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Null ids and repeated pages are kept; null rules are not rules; other
    columns are not looked at.

    The order of keys is cut into slices with about as many pages each; a host
    with more pages than that is dealt over several.  Each slice gets the rules
    whose intervals touch it: those that begin there and the few around them.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.struct(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).alias("page"))
    pages = pages.select(host_key(F.col("page.host")).alias("key"), "page.path", "page")
    rules = rules.where("rule IS NOT NULL").select(
        host_key(F.translate(F.regexp_extract("rule", "^[^/]*", 0), UPPER, LOWER)).alias("key"),
        F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("path"), "rule", "verdict")

    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = slices * SAMPLED_PER_SLICE
    share = min(1.0, 1.2 * wanted / max(1, pages.count()))
    sample = sorted(r.key for r in pages.select("key").sample(share, seed=1).limit(2 * wanted).collect())
    bounds = [sample[i * len(sample) // slices] for i in range(1, slices)] if sample else []

    @F.pandas_udf("struct<low: int, high: int>")
    def touched(first: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect_left(bounds, k) for k in first],
                             "high": [bisect_right(bounds, k) for k in last]})

    # Every key that a rule covers begins with its own, so none comes after this one.
    end = F.concat("key", F.lit("\U0010ffff"))
    span = rules.withColumn("span", touched("key", end)).select(
        F.explode(F.sequence("span.low", "span.high")).alias("slice"), "key", "path", "rule", "verdict",
        F.lit(None).cast(pages.schema["page"].dataType).alias("page"))
    # A key that bounds several slices may go to any of them.
    dealt = F.col("span.low") + F.pmod(F.xxhash64("page"), F.col("span.high") - F.col("span.low") + 1)
    placed = pages.withColumn("span", touched("key", "key")).select(
        dealt.cast("int").alias("slice"), "key", "path", F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"), "page")
    kind = pages.schema["page"].dataType.simpleString()
    swept = (
        span.unionByName(placed).repartition(slices, "slice")
        .sortWithinPartitions("slice", "key", F.col("rule").isNull(), "path")
        .select("slice", "key", "path", "rule", "verdict", "page")
        .mapInArrow(_sweep, f"page {kind}, rule string, verdict string"))
    return swept.select(F.col("page.id").alias(id_col), "page.host", "page.path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page, under the rules above."""
    return judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))

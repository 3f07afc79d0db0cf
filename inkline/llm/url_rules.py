"""URL rules for hosts and paths, applied by one sorted sweep.

A host is written from its top domain down, followed by the path, so everything a rule covers lies in
one interval that starts at the rule itself, and intervals either nest or are apart.  Rules and URLs are
sorted together over all tasks; each task walks through its part with a stack of the rules open there and
reads the longest one off the top.  Rules opened before a part starts are looked up by its first key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.decontamination import CAPITALS
from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://`` or for null."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def _top_down(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule`` of each distinct host and path in ``urls`` to which a rule applies.

    ``rules`` has one text ``rule`` per row, a host and a path together.
    """
    checkpoint_root(urls.sparkSession)
    cut = F.regexp_extract("rule", r"(?s)\A([^/]*)(.*)", 1)
    rule_keys = rules.select(F.concat(F.concat_ws(".", _top_down(cut)), F.regexp_extract("rule", r"(?s)\A([^/]*)(.*)", 2)).alias("key"), "rule").distinct()
    # A rule for a host holds for its subdomains, so a URL asks under each domain above its host.
    # Only depths and lengths that some rule has are tried, so a URL of any length takes few rows.
    labels = _top_down(F.col("host"))
    sizes = rule_keys.agg(F.collect_set(F.size(F.split(cut, r"\."))).alias("depths"), F.collect_set(F.length("key")).alias("lengths")).first()
    numbers = lambda found: F.array(*map(F.lit, sorted(found))).cast("array<int>")
    domains = F.transform(F.filter(numbers(sizes.depths), lambda n: n <= F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, F.lit(1), n)))
    url_keys = urls.select("host", "path").distinct().withColumn("domain", F.explode(domains)) \
        .select(F.concat("domain", "path").alias("key"), "host", "path")
    both = rule_keys.unionByName(url_keys, allowMissingColumns=True)
    ordered = both.orderBy("key", F.col("rule").asc_nulls_last()).withColumn("part", F.spark_partition_id()).checkpoint()

    firsts = ordered.groupBy("part").agg(F.min("key").alias("first"))
    starts = firsts.select("part", F.explode(F.transform(F.filter(numbers(sizes.lengths), lambda n: n <= F.length("first")),
                                                         lambda n: F.substring("first", F.lit(1), n))).alias("key"))
    open_at: dict[int, list[tuple[str, str]]] = {}  # a few nested rules for each task
    for part, key, rule in starts.join(rule_keys, "key").select("part", "key", "rule").collect():
        open_at.setdefault(part, []).append((key, rule))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str]] | None = None
        for batch in batches:
            found = []
            for key, rule, part in zip(*(batch.column(c).to_pylist() for c in ("key", "rule", "part"))):
                if stack is None:
                    stack = sorted(open_at.get(part, []))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule))
                found.append(stack[-1][1] if stack and rule is None else None)
            rules_found = pa.array(found, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("path"), rules_found], ["host", "path", "rule"]) \
                .filter(rules_found.is_valid())

    hits = ordered.mapInArrow(sweep, "host string, path string, rule string")
    return hits.groupBy("host", "path").agg(F.max_by("rule", F.struct(F.length("rule"), "rule")).alias("rule"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = DEFAULT_VERDICT,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row.

    The longest rule that fits gives the verdict, and ``default`` where none does.  A null or malformed
    URL has an empty host and path.  Repeated rows are judged alike; other columns are not read.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    table = spark.createDataFrame([*rules.items()], "rule string, verdict string")
    found = longest_rules(urls, table.select("rule")).join(table, "rule")
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its host and path."""
    return judge_urls(read_table(spark, sf_dir, "pages"), RULES)

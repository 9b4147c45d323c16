"""Judge URLs by curated rules and, where none fits, by what their path template has shown so far.

The paths of each host form a tree whose variable segments are wildcards.
Labelled pages give every branch a share of good pages; a branch that does
not differ significantly from the one above it is merged into it, and shares
are smoothed by the level above, so that few labels decide little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.exact_dedup import normalized
from signalframe.llm.html_blocks import ARTICLE, page_blocks
from signalframe.llm.page_text import url_host, url_path

#: Curated rules: a host with its subdomains, then the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A segment in a smaller share of its host's pages is variable, as is one with a digit.
FIXED_SHARE = 0.01
#: Branches merge with the one above them below this many standard errors of difference.
DIFFERENT = 2.0
#: Labelled pages' worth of weight that the level above has in a branch's share of good pages.
PRIOR_PAGES = 20.0
MIN_GOOD_SHARE = 0.5


def rule_for(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits a host and path, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (F.col(host) == rule_host) | F.col(host).endswith("." + rule_host)
        fitting.append(F.when(fits & F.col(path).startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``good`` (0 to 1) of the pages whose article is a labelled document.

    The article is compared with and without its heading, white space aside.
    """

    def articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks = ["".join(t.split()) for t, kind in page_blocks(html or "") if kind == ARTICLE]
                for text in {"".join(blocks), "".join(blocks[1:])} - {""}:
                    ids.append(name)
                    hashes.append(hashlib.md5(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["page_id", "hash"])

    # Texts are hashed where they are stored, so that none is shuffled.
    hashed = documents.select("doc_id", F.md5(normalized("text")).alias("hash"))
    known = hashed.join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
    known = known.groupBy("hash").agg(F.avg("quality").alias("good"))
    shown = pages.select(F.col("page_id").cast("long"), "html").mapInArrow(articles, "page_id long, hash string")
    return shown.join(known, "hash").groupBy("page_id").agg(F.avg("good").alias("good"))


def _templates(pages: DataFrame) -> DataFrame:
    """Add ``_branch``: the path's segments, variable ones as ``*``, as an array."""
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    pages = pages.withColumn("_parts", F.transform(parts, lambda x: F.when(x.rlike("[0-9]"), F.lit("*")).otherwise(x)))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("_pages"))
    fixed = (
        pages.select("host", F.posexplode("_parts").alias("_at", "_part"))
        .groupBy("host", "_at", "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(sizes, "host")
        .where((F.col("_n") > 1) & (F.col("_n") >= FIXED_SHARE * F.col("_pages")))
        # At most 1 / FIXED_SHARE segments for each host and position.
        .groupBy("host")
        .agg(F.collect_set(F.concat_ws("/", "_at", "_part")).alias("_fixed"))
    )
    known = F.coalesce("_fixed", F.array().cast("array<string>"))
    branch = F.transform("_parts", lambda x, i: F.when(F.array_contains(known, F.concat_ws("/", i, x)), x).otherwise(F.lit("*")))
    return pages.join(fixed, "host", "left").withColumn("_branch", branch).drop("_parts", "_fixed")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``good_share``.

    A fitting rule decides; otherwise the page is blocked where fewer than
    half of its template's pages are likely good. Without any labels such
    pages are allowed. A null URL, or one without ``://``, has an empty host
    and path and belongs to one host with the others of its kind.
    """
    rows = _templates(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")))
    rows = rows.withColumn("rule", rule_for("host", "path", rules))
    labelled = rows.join(labels, "page_id").select("host", "_branch", "good")
    # Level 0 is the host; each deeper level adds a segment.
    levels = labelled.withColumn("_level", F.explode(F.sequence(F.lit(0), F.size("_branch"))))
    counts = levels.groupBy("host", F.slice("_branch", F.lit(1), F.col("_level")).alias("_node")).agg(
        F.sum("good").alias("_good"), F.count(F.lit(1)).alias("_n")
    )
    # A host's branches: at each level no more than it has labelled pages.
    tree = counts.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("_node", F.struct("_good", "_n")))).alias("_tree"))
    corpus = labelled.agg(F.avg("good")).first()[0]
    everywhere = F.lit(1.0 if corpus is None else float(corpus))

    def deeper(share: Column, level: Column) -> Column:
        node = F.try_element_at("_tree", F.slice("_branch", F.lit(1), level))
        good, n = node["_good"], node["_n"]
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / n)
        # The host always counts; a branch only where it differs from what is above it.
        own = (level == 0) | (F.abs(good / n - share) > DIFFERENT * error)
        return F.when(n.isNotNull() & own, (good + PRIOR_PAGES * share) / (n + PRIOR_PAGES)).otherwise(share)

    share = F.aggregate(F.sequence(F.lit(0), F.size("_branch")), everywhere, deeper)
    judged = rows.join(tree, "host", "left").withColumn("good_share", share)
    by_template = F.when(F.col("good_share") < MIN_GOOD_SHARE, "block").otherwise("allow")
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("_branch", "/")).alias("template"), "good_share",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all ``pages``; labelled ``documents`` that the pages show tell good from bad."""
    pages, documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pages", "documents", "labels"))
    return judge_urls(pages, workspace.reliable_checkpoint(page_labels(pages, documents, labels)), RULES)

"""Document quality from a text classifier and the record of the document's site.

The classifier's evidence on a document is combined, as log odds, with how
its site and section fare across the corpus. Sites with few documents say
little about themselves, so their rates are shrunk toward the section's site
and the site toward the corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000

#: Documents below this probability of being good are rejected.
MIN_QUALITY = 0.5

FEATURES = ("log_chars", "symbols", "capitals", "digits", "bars", "stops", "spaces", "lines", "word_chars")


def _share(column: Column, characters: str) -> Column:
    """Share of the text's characters that are among ``characters``."""
    n = F.char_length(column)
    return (n - F.char_length(F.translate(column, characters, ""))) / F.greatest(n, F.lit(1))


def text_features(text: str = "text") -> list[Column]:
    """The columns ``FEATURES`` of a text; a null text counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    n = F.greatest(F.char_length(t), F.lit(1))
    spaces = F.char_length(t) - F.char_length(F.translate(t, " \n\t\r", ""))
    return [
        F.log1p(F.char_length(t).cast("double")).alias("log_chars"),
        _share(t, "#*$%&<>!").alias("symbols"),
        _share(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"),
        _share(t, "0123456789").alias("digits"),
        _share(t, "|").alias("bars"),
        _share(t, ".,;:?").alias("stops"),
        (spaces / n).alias("spaces"),
        _share(t, "\n").alias("lines"),
        F.log1p(n / (spaces + 1)).alias("word_chars"),
    ]


def fit_classifier(labelled: DataFrame, text: str = "text", label: str = "quality") -> LogisticRegressionModel | None:
    """Fit the text classifier on at most ``TRAINING_ROWS`` rows; None where both labels do not occur.

    The rows are drawn by a hash of the text, so a repeated fit sees the same ones.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), F.col(text))
    n = rows.groupBy("label").count().collect()  # one row per label
    if len(n) < 2:
        return None
    share = min(1.0, 0.9 * TRAINING_ROWS / sum(r["count"] for r in n))
    draw = F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000
    sample = rows.where(draw).limit(TRAINING_ROWS).select("label", *text_features(text))
    staged = workspace.reliable_checkpoint(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))
    # A fitted model of two classes refers to the session, which tasks cannot take once it has observed a metric; a loaded one does not.
    path = workspace.run_folder(labelled.sparkSession, "quality_model")
    LogisticRegression(maxIter=50, regParam=1e-4).fit(staged.select("label", "features")).write().save(path)
    return LogisticRegressionModel.load(path)


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _spread(ss_between: Column, df_between: Column, ss_within: Column, df_within: Column, size: Column) -> tuple[Column, Column]:
    """Variance within groups, and between their true means, from sums of squares and degrees of freedom.

    ``size`` is how often the variance between groups counts in ``ss_between``. Unknown variances are 0.
    """
    within = F.greatest(F.try_divide(ss_within, df_within), F.lit(0.0))
    between = F.try_divide(ss_between - df_between * within, size)
    return F.coalesce(within, F.lit(0.0)), F.greatest(F.coalesce(between, F.lit(0.0)), F.lit(0.0))


def site_priors(sections: DataFrame) -> DataFrame:
    """One row: the corpus mean ``_all`` and the variances within and between sites, and sections of a site.

    ``sections`` has one row per ``_site`` and ``_section`` with its documents' number ``_n``,
    sum ``_good`` and sum of squares ``_squares``. The variances are those of a nested analysis of variance.
    """
    sites = sections.groupBy("_site").agg(
        F.sum("_n").cast("double").alias("n"), F.sum("_good").alias("good"), F.sum("_squares").alias("squares"),
        F.count(F.lit(1)).alias("sections"), F.sum(F.col("_good") ** 2 / F.col("_n")).alias("by_section"),
        F.sum(F.col("_n").cast("double") ** 2).alias("section_n2"),
    )
    t = sites.agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"),
        F.count(F.lit(1)).alias("sites"), F.sum("sections").alias("sections"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("by_site"), F.sum("by_section").alias("by_section"),
        F.sum(F.col("n") ** 2).alias("site_n2"), F.sum(F.col("section_n2") / F.col("n")).alias("nested_n2"),
    )
    n, sites_, sections_, by_site, by_section = (F.col(c) for c in ("n", "sites", "sections", "by_site", "by_section"))
    of_sites = _spread(by_site - F.col("good") ** 2 / n, sites_ - 1, F.col("squares") - by_site, n - sites_, n - F.col("site_n2") / n)
    of_sections = _spread(by_section - by_site, sections_ - sites_, F.col("squares") - by_section, n - sections_, n - F.col("nested_n2"))
    return t.select(
        (F.col("good") / n).alias("_all"),
        of_sites[0].alias("_site_within"), of_sites[1].alias("_site_between"),
        of_sections[0].alias("_section_within"), of_sections[1].alias("_section_between"),
    )


def site_rates(scored: DataFrame, value: str) -> DataFrame:
    """The posterior mean ``site_quality`` of ``value`` per ``_site`` and ``_section``, and the corpus mean ``_all``."""
    sections = scored.groupBy("_site", "_section").agg(
        F.sum(value).alias("_good"), F.count(F.lit(1)).alias("_n"), F.sum(F.col(value) ** 2).alias("_squares")
    )
    sites = sections.groupBy("_site").agg(F.sum("_good").alias("_site_good"), F.sum("_n").alias("_site_n"))

    def shrunk(good: str, n: str, prior: str, level: str) -> Column:
        known = F.col(n) * F.col(f"_{level}_between")
        weight = F.coalesce(F.try_divide(known, known + F.col(f"_{level}_within")), F.lit(0.0))
        return F.col(prior) + weight * (F.col(good) / F.col(n) - F.col(prior))

    return (
        sections.join(sites, "_site")
        .join(F.broadcast(site_priors(sections)))  # one row
        .withColumn("_of_site", shrunk("_site_good", "_site_n", "_all", "site"))
        .select("_site", "_section", "_all", shrunk("_good", "_n", "_of_site", "section").alias("site_quality"))
    )


def score_quality(
    docs: DataFrame, model: LogisticRegressionModel | None, key: str = "doc_id", text: str = "text",
    site: str = "source", section: str = "lang",
) -> DataFrame:
    """Score every document: ``key``, ``text_quality``, ``site_quality``, ``quality`` and ``kept``.

    ``text_quality`` is the classifier's probability; ``site_quality`` the
    shrunk mean of its site and section over all documents; ``quality``
    adds the log odds by which the site differs from the corpus to those of
    the text. A missing site or section is a group of its own. Null and empty
    texts are scored as texts without characters. Without a model every
    document has quality 0.5 and is kept.
    """
    names = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("_section")
    rows = docs.select(F.col(key), *names, *text_features(text))
    if model is None:
        scored = rows.select(key, "_site", "_section", F.lit(0.5).alias("text_quality"))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        scored = model.transform(vectors).select(key, "_site", "_section", vector_to_array("probability")[1].alias("text_quality"))
    scored = workspace.reliable_checkpoint(scored)
    rates = site_rates(scored, "text_quality")
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("site_quality")) - _log_odds(F.col("_all"))
    quality = 1 / (1 + F.exp(-odds))
    return scored.join(rates, ["_site", "_section"]).select(
        key, "text_quality", "site_quality", quality.alias("quality"), (quality >= MIN_QUALITY).alias("kept")
    )


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled among ``docs`` and score all of them."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return score_quality(docs, fit_classifier(labelled))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all ``documents`` with a classifier fitted on ``labels``."""
    return classify_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

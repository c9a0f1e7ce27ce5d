"""From raw documents to a training mix, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it left and the folder of tables, and returns documents with the
same columns.  A stage tells rows apart by key and text together, so repeated or
missing keys never make it drop the wrong document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import benchmark_matches, is_contaminated
from kestrel.llm.language_id import has_letters, train, training_sample, with_language
from kestrel.llm.mixing import take_copies, with_copies
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.secret_scan import redact_secrets
from kestrel.sources.scratch import Scratch
from kestrel.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to clash with no column."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _identity() -> Column:
    """Key and text of a row; rows without a key sort last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language, and name the language of those without a label.

    Texts without a letter go before the network reads anything: a filter on what it
    says would make Spark run it once for the filter and again for the label.  The model learns from the documents that carry a label; without any, nothing
    can be told and all documents stay.  A doubtful language is no reason to go.
    """
    model = train(training_sample(docs))
    if not model.languages:
        return docs
    found = _unused(docs, "language")
    judged = with_language(docs.where(has_letters(F.col("text"))), model, into=found)
    return judged.withColumn("lang", F.coalesce("lang", F.col(found)["label"])).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group, once if its row is repeated."""
    key = _unused(docs, "key")
    named = docs.withColumn(key, _identity())
    kept = near_duplicate_groups(named, key=key).where("kept").select(key)
    return named.dropDuplicates([key]).join(kept, key, "left_semi").drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats passages of the benchmark."""
    key = _unused(docs, "key")
    named = docs.withColumn(key, _identity())
    matches = benchmark_matches(named, read_table(spark, folder, "benchmark"), key=key)
    spoiled = matches.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(key).distinct()
    return named.join(spoiled, key, "left_anti").drop(key)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets inside the texts and count their characters anew; every document stays."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: each document as often as its source's target asks for, or not at all."""
    mix = _unused(docs, "mix")
    return take_copies(with_copies(docs, into=mix), mix)


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated),
    ("secrets", remove_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    scratch = Scratch(spark, "pipeline")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs

"""The operators applied to the tables of a folder, one result row per document, page or match.

Each job reads whole tables and derives counts and digests from what its
operator returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import benchmark_matches, is_contaminated
from kestrel.llm.language_id import train, training_sample, with_language
from kestrel.llm.language_model_scores import target_scores
from kestrel.llm.license_scan import with_licenses
from kestrel.llm.mixing import with_copies
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.secret_scan import KINDS, with_secret_spans
from kestrel.llm.sharding import even_tree, shard_of, with_new_region, with_slots
from kestrel.llm.token_counts import read_model, with_token_counts
from kestrel.llm.url_filter import Rule, with_url_verdicts
from kestrel.llm.vector_search import top_inner_products
from kestrel.sources.tables import read_table

#: Documents with more tokens do not fit the training context.
CONTEXT_TOKENS = 4096

#: Regions, racks in each and shards in each rack.
SHARD_LEVELS = (2, 3, 4)

PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the training context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, read_model()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with a digest of those of known shape."""
    docs = with_secret_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    known = KINDS[:3]
    return docs.select(
        "doc_id",
        *(F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in known),
        F.sha2(_span_list(_of_kinds(spans, *known)), 256).alias("base_sha256"),
        _span_list(spans).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may stay, judged by its address alone."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return with_url_verdicts(pages, PAGE_RULES).select("page_id", "judged.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = F.col("mix")
    return with_copies(docs, columns=["doc_id", "source"]).select(
        "doc_id", mix.size.alias("size"), mix.source_size.alias("source_size"), mix.target.alias("target"),
        (mix.copies * mix.size).alias("taken"), "source", mix.copies.alias("copies"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document, and where the first and last phrase stands."""
    docs = with_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.col("license.phrases")
    starts = F.transform(places, lambda p: p.start.cast("long"))
    return docs.select(
        "doc_id", "license.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that contaminates it.

    A document counts as contaminated if at least a twentieth of its words stand
    in benchmark passages.
    """
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return benchmark_matches(docs, benchmark).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "near_items",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document sounds like those that were labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return target_scores(read_table(spark, folder, "documents"), good)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them.

    ``held_out`` marks that quarter: predictions there tell how good the model is.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(training_sample(docs.where(~held_out)))
    return with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.label").alias("lang_pred"), "language.score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its slot there, and where it would be with one shard more."""
    tree = even_tree(*SHARD_LEVELS)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"),
    )
    return with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

"""Predefined corpus queries. Each applies one operator to a full table in a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.llm.bit_sliced_search import build_index
from shelfkin.llm.documents import materialize_shared, word_count
from shelfkin.llm.exact_dedup import flag_exact_duplicates
from shelfkin.llm.minhash import NearDuplicateRule, flag_near_duplicates
from shelfkin.llm.mixing import cyclic_weights, mix_sources
from shelfkin.llm.pieces import Vocabulary, encode, load_vocabulary
from shelfkin.llm.quality import fit_classifier, score_documents
from shelfkin.llm.secret_scan import DETECTORS, scan_secrets
from shelfkin.llm.sharding import assign_shards
from shelfkin.llm.url_filter import UrlRule, classify_urls, url_path
from shelfkin.operators.joins import skew_aware_join
from shelfkin.plans.inputs import Inputs

# Documents have no URL, so the source is used as the host and the language as the path.
DOCUMENT_SITE = ("source", "lang")
# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary for these queries. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a classifier fitted on ``labels`` and a prior for its source and language."""
    inputs = Inputs(spark, data_dir)
    docs = inputs.table("documents")
    return score_documents(
        docs, fit_classifier(docs, inputs.table("labels")), DOCUMENT_SITE
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as a sampled sequence of pieces, and flag whether the text round-trips."""
    encoded_df = encode(
        Inputs(spark, data_dir).table("documents"), piece_vocabulary(tokenizer_dir)
    )
    return encoded_df.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), "lossless"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 over three-word shingles, marking the lowest ID as kept."""
    rule = NearDuplicateRule(shingle_words=3, threshold=0.85)
    return flag_near_duplicates(Inputs(spark, data_dir).table("documents"), rule)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the highest ID as kept."""
    docs = Inputs(spark, data_dir).table("documents")
    flagged_df = flag_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget equal to the corpus size across sources, and return the word count taken per document."""
    docs = Inputs(spark, data_dir).table("documents")
    sizes_df = materialize_shared(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    ).frame
    mixed_df = mix_sources(sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), "size")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to host reputation.

    A page whose path ends in the ID of a labelled document counts as good if that document is high quality and not
    toxic. Other pages are also classified, but do not contribute to host reputation.
    """
    inputs = Inputs(spark, data_dir)
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.html|/)?\z", 1).try_cast(
        "bigint"
    )
    pages_df = inputs.table("pages").select("page_id", "url", doc_id.alias("doc_id"))
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    outcomes = materialize_shared(
        inputs.table("labels").groupBy("doc_id").agg(F.bool_and(is_good).alias("good"))
    )
    verdicts_df = classify_urls(
        materialize_shared(
            skew_aware_join(pages_df, outcomes, ["doc_id"], "left")
        ).frame,
        URL_RULES,
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "reputation", "reputation_bound"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document, treating each document as a repository owned by its source."""
    scanned_df = scan_secrets(
        Inputs(spark, data_dir).table("documents"), repository="doc_id", owner="source"
    )
    base_kinds = [detector.kind for detector in DETECTORS if detector.always_reported]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        *(
            format_spans(filter_findings("status", status)).alias(f"{status}_spans")
            for status in ("live", "example")
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by at most one."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(content).cast("bigint") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    stats_df = materialize_shared(
        Inputs(spark, data_dir).table("documents").select("doc_id", size, checksum)
    ).frame
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(stats_df, SHARDS).select(
        *stats_df.columns, strategy, "shard", "slot", grown_shard
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose ID is a multiple of 100, return the top 10 others by quantised inner product."""
    embeddings_df = Inputs(spark, data_dir).table("embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.where("vec_id % 100 = 0"), limit=10
    )

"""Jobs that run each operator on a table directory with production settings and compact output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from jointstats.llm.bpe import encode, round_trip_digests
from jointstats.llm.corpus import text_digest, text_or_empty
from jointstats.llm.mixing import (
    classify_topic_by_keywords,
    compute_mixture,
    word_count,
)
from jointstats.llm.near_duplicates import cluster_near_duplicates
from jointstats.llm.quality import QUALITY_METRICS, score_quality, train_quality_model
from jointstats.llm.repeats import remove_repeated_substrings
from jointstats.llm.secrets import find_secrets, with_redactions
from jointstats.llm.sharding import assign_shards
from jointstats.llm.token_counts import apply_edits, index_tokens
from jointstats.llm.top_k import quantize, top_k
from jointstats.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    filter_urls,
    mine_url_rules,
    url_path,
)
from jointstats.llm.vocabulary import load_vocabulary
from jointstats.sources.tables import SourceTables

# Exponents applied to each category's token count: sources are flattened most, topics least.
MIXTURE_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = SourceTables(spark, data_dir)["documents"]
    return encode_and_verify(docs, tokenizer_dir).drop("token_ids")


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's multilingual `token_ids`, token count and round-trip digests."""
    vocabulary = load_vocabulary(docs.sparkSession, folder=tokenizer_dir)
    ids = col("token_ids")
    encoded = encode(docs, vocabulary).withColumn(
        "digests", round_trip_digests(ids, vocabulary)
    )
    return encoded.select(
        "doc_id", size(ids).cast("long").alias("n_tokens"), "digests.*", ids
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Return the top `k` matches for each vector whose id is divisible by `every`.

    Embeddings are quantized in steps of 1/256.
    """
    embeddings = SourceTables(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % every == 0), vectors, k)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and sampled copies for a balanced 50% corpus sample."""
    mixed = mix_by_source_language_topic(SourceTables(spark, data_dir)["documents"])
    n_words = word_count().alias("n_words")
    return mixed.select("doc_id", *MIXTURE_TARGETS, n_words, "sampling_rate", "copies")


def mix_by_source_language_topic(docs: DataFrame) -> DataFrame:
    """Add a keyword-based `topic` and rake the rows to `MIXTURE_TARGETS`, weighted by word count."""
    return compute_mixture(
        docs.withColumn("topic", classify_topic_by_keywords()),
        word_count(),
        MIXTURE_TARGETS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clustered = cluster_near_duplicates(SourceTables(spark, data_dir)["documents"])
    return clustered.select("doc_id", "class_id", "class_size", "is_representative")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end` and a summary of strong matches.

    `base_sha256` is the digest of the strong matches' spans, and `values_sha256` is the digest of
    their value spans.
    """
    secrets = col("secrets")
    strong_matches = F.filter(secrets, lambda match: match.strong)
    value_spans = transform(
        strong_matches, lambda match: match.withField("start", match.value_start)
    )

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda match: concat_ws(":", match.kind, match.start, match.end)
        )
        return array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(secrets, lambda match: match.kind == kind)).cast("long")

    return find_secrets(SourceTables(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(strong_matches), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        sha2(format_spans(sort_array(value_spans)), 256).alias("values_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(
        SourceTables(spark, data_dir)["documents"]
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def redacted_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after its secrets are redacted."""
    vocabulary = load_vocabulary(spark, folder=tokenizer_dir)
    indexed = index_tokens(
        with_redactions(SourceTables(spark, data_dir)["documents"]), vocabulary
    )
    return apply_edits(
        indexed.withColumn("before", col("n_tokens")), vocabulary
    ).select(
        "doc_id",
        col("before").alias("n_tokens"),
        size("edits").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_edited"),
        "recounted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules and the quality model.

    The model is trained on the `labels` table.
    """
    tables = SourceTables(spark, data_dir)
    docs = tables["documents"]
    scored = score_quality(docs, train_quality_model(docs, tables["labels"]))
    return scored.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "quality_probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `SITE_RULES`, falling back to rules mined from `labels`.

    The trailing number in a page's path is its `doc_id`. A page is a positive example for blocking
    if that document is labelled toxic or low quality.
    """
    tables = SourceTables(spark, data_dir)
    pages = tables["pages"].select("page_id", "url")
    path_doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(?:/|\.\w+)?$", 1)
    should_block = greatest(col("quality") == 0, col("toxic") == 1)
    examples = pages.withColumn("doc_id", path_doc_id.try_cast("long")).join(
        tables["labels"].select("doc_id", should_block.alias("blocked")).distinct(),
        "doc_id",
    )
    classified = filter_urls(pages, SITE_RULES, mine_url_rules(examples))
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    doc_metadata = SourceTables(spark, data_dir)["documents"].select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(doc_metadata, col("size"), array("digest"), shards).drop(
        "digest"
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))

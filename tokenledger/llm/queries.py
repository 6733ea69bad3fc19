"""Queries that run each corpus operator on a full table with production settings.

Each query takes a folder containing the Parquet tables `documents`, `labels`, `benchmark` and
`embeddings`. Texts, spans and ids are reduced to counts and digests, so that results are small enough
to store and compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tokenledger.llm.clustering import cluster_vectors, quantise_embeddings
from tokenledger.llm.decontamination import find_contamination
from tokenledger.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_orders,
    compute_failure_masks,
    count_by_mask,
)
from tokenledger.llm.language import identify_language, learn_profiles
from tokenledger.llm.license_scan import find_licenses
from tokenledger.llm.mixing import assign_cyclic_weights, mix_sources
from tokenledger.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tokenledger.llm.nearest import quantize, is_finite, top_inner_products
from tokenledger.llm.quality_rules import apply_quality_rules
from tokenledger.llm.repeats import find_maximal_repeats, remove_repeats
from tokenledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tokenledger.llm.tables import covered_length, read_table, store_and_clean_up
from tokenledger.llm.token_counts import count_tokens
from tokenledger.llm.token_files import read_token_files, write_token_files
from tokenledger.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)

COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and in each of its sentences."""
    ranks_path = resolve_tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_table(spark, folder, "documents"), ranks_path).selectExpr(
        "* EXCEPT (sections)",
        "bigint(size(sections)) AS n_sentences",
        "array_join(CAST(CAST(sections.tokens AS array<bigint>) AS array<string>), ',') AS sentence_tokens",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken per document when a budget of 150% of the corpus is split by source weight."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop(
        "version"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those matching a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        "n_allowed",
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every license whose notice appears in a document."""
    return find_licenses(read_table(spark, folder, "documents"))


def token_files(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token ids, then read them back and return a summary of each.

    The dataset is written to `output`, which defaults to a new folder under `spark.checkpoint.dir`.
    """
    path = output or new_scratch_path(spark, "tokens")
    tokenizer = resolve_tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer, END_OF_DOCUMENT
    )
    return read_token_files(spark, path, with_ids=False)


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` matches for every `query_every`-th embedding id, quantized in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing every repeated substring of at least 200 bytes."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        covered_length("runs").alias("n_removed"),
        size("runs").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeat_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the boilerplate left after deduplication: every maximal repeat of at least 200 bytes.

    Only one document per near-duplicate cluster is used, so that copies do not inflate a passage's count.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_docs = store_and_clean_up(
        lambda: drop_near_duplicates(docs, find_near_duplicates(docs))
    )
    return find_maximal_repeats(deduplicated_docs, min_length=200)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and 85% similarity."""
    config = MinHashConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, folder, "documents"), config).drop(
        "version"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained with a quarter of the documents held out."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: the words covered and the items matched."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each step removes in every permutation of the five standard filters."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return audit_orders(
        count_by_mask(compute_failure_masks(docs), labels), "".join(STANDARD_FILTERS)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, and whether it is kept after removing its source's boilerplate lines."""
    return apply_quality_rules(read_table(spark, folder, "documents")).selectExpr(
        "* EXCEPT (removed_lines, clean_text)",
        "bigint(size(removed_lines)) AS n_removed_lines",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings, quantized in steps of 1/1024, with ten iterations of k-means (k = 8)."""
    vectors = quantise_embeddings(
        read_table(spark, folder, "embeddings"), dimensions=64, steps=1024
    )
    result = cluster_vectors(vectors, k=8, iterations=10, seed=3)
    cluster_stats = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.members.join(broadcast(cluster_stats), "cluster").selectExpr(
        "vec_id", "* EXCEPT (vec_id)"
    )

"""Pipeline that turns raw documents into token files for a training run.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the input schema unchanged. Empty input
produces empty output.
"""

import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tokenledger.llm.decontamination import drop_contaminated, find_contamination
from tokenledger.llm.language import filter_by_language, learn_profiles
from tokenledger.llm.mixing import assign_cyclic_weights, mix_sources, materialize_mix
from tokenledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tokenledger.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    TRAINING_TOKENIZER,
    resolve_tokenizer_file,
)
from tokenledger.llm.tables import read_table
from tokenledger.llm.token_files import read_token_files, write_token_files
from tokenledger.sources import files
from tokenledger.sources.scratch import new_scratch_path

# Keep a document if its distance to a language profile is below half the maximum possible distance.
MIN_LANGUAGE_SCORE = 0.5

TRAINING_ORDER_SEED = 0

# Earlier stages grow the executor heaps to their maximum, so the last stage must use little extra memory.
TOKEN_OPTIONS = {"block_ids": 2**19, "frugal": True}


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, that match a language profile learned from the labelled ones.

    Null texts and texts without letters are dropped. If no document is labelled, all other rows are kept.
    Each row is scored on its own text, so duplicate rows and duplicate or null ids have no effect.
    """
    if profiles := learn_profiles(docs):
        return filter_by_language(docs, profiles, MIN_LANGUAGE_SCORE)
    return docs.filter(col("text").rlike(r"\p{L}"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and one copy of each duplicate row.

    Documents without words are never grouped and are kept. Different texts with the same id or a null id
    are distinct documents. A document with a null id is dropped in favour of any near duplicate with an id.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Documents without words are kept. Duplicate rows are kept or dropped together, and texts that share
    an id are evaluated independently.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to match the source weights.

    A null source is treated as its own source. Each row is sampled separately, including duplicates.
    """
    return materialize_mix(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared scratch storage and return their index, with the path in `dataset`.

    Every row is written, and a null text produces only the end-of-document id. Rows are shuffled so that
    copies of a document do not appear consecutively during training.
    """
    path = new_scratch_path(spark, "tokens")
    tokenizer = resolve_tokenizer_file(TRAINING_TOKENIZER)
    write_token_files(
        docs,
        path,
        tokenizer,
        END_OF_DOCUMENT,
        shuffle_seed=TRAINING_ORDER_SEED,
        **TOKEN_OPTIONS,
    )
    return read_token_files(spark, path, with_ids=False).withColumn(
        "dataset", lit(path)
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the last stage's output.

    Each stage's output is checkpointed as Parquet under `output` (by default a new shared scratch
    directory) and read back for the next stage. Rerunning with the same `output` skips completed
    stages, and raises ValueError if the inputs or settings have changed.
    """
    output = output or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    _register_output_dir(spark, output, _build_run_fingerprint(spark, sf_dir))
    for name, stage in STAGES:
        attempt_paths = (f"{output}/{name}/attempt-{attempt}" for attempt in count(1))
        # Skip partial output from failed attempts without reading or deleting it.
        path = next(
            path
            for path in attempt_paths
            if _has_success_marker(spark, path) or not files.exists(spark, path)
        )
        if not _has_success_marker(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _build_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Serialize the input paths, file fingerprints and settings that determine the results as JSON."""
    paths = (
        files.qualify_path(spark, f"{sf_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    )
    settings = (
        MIN_LANGUAGE_SCORE,
        SOURCE_WEIGHTS,
        TRAINING_TOKENIZER,
        END_OF_DOCUMENT,
        TRAINING_ORDER_SEED,
    )
    inputs = {path: files.fingerprint(spark, path) for path in paths}
    return json.dumps({"inputs": inputs, "settings": settings})


def _register_output_dir(spark: SparkSession, output: str, description: str) -> None:
    metadata_path = f"{output}/_run.json"
    if not (stored_description := files.read_text_file(spark, metadata_path)):
        files.write_text_file(spark, metadata_path, description)
    elif stored_description != description:
        raise ValueError(
            f"{output} holds a run with other input or settings: {stored_description}"
        )


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")

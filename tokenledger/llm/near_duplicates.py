"""Near-duplicate detection with b-bit MinHash (Li and Koenig, 2010).

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by LSH band.
Within a bucket, only the lowest bits of each MinHash value are compared. They are packed into a few
machine words, so a popcount estimates the similarity. Candidates that pass the estimate form clusters,
which are verified by exact Jaccard similarity on the full sets. Pages built from the same template form
large clusters with few true matches, so these are first split by prefix filtering on their rarest shingles.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from tokenledger.llm.banding import bands_needed
from tokenledger.llm.grams import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    lengths_to_offsets,
    concat_texts,
    gram_hashes,
    mix64,
    split_words,
)
from tokenledger.llm.linking import components, link_groups, find_similarity_components
from tokenledger.llm.tables import row_key, store, stored, text_bytes
from tokenledger.llm.tasks import map_chunks
from tokenledger.operators.skew import salted_join

# Per-task comparison limits. Blocks of full sets are bounded by both set count and total shingles.
BLOCK_SIGNATURES = 4096
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000

_SKETCH = "digest binary, n_shingles long, signature binary, bands array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Documents are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles
    is at least `threshold`. Banding and the similarity estimate each miss a pair at the threshold with
    probability at most `miss_probability`; the false-negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    band_rows: int = 6
    miss_probability: float = 1e-6

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        return bands_needed(self.threshold, self.band_rows, self.miss_probability)

    @cached_property
    def minima(self) -> int:
        """The number of hash functions: enough for all bands, rounded up so bit planes fill 64-bit words."""
        return 64 * math.ceil(max(self.bands * self.band_rows, 256) / 64)

    @cached_property
    def cutoff(self) -> float:
        """The minimum estimate for a candidate; rejects a pair at the threshold with at most `miss_probability`."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.minima
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            next(
                k
                for k, probability in enumerate(cdf)
                if probability > self.miss_probability
            )
        )

    def shingle_sets(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(texts, WHITE_SPACE)
        word_hashes = words.hashes()
        shingle_hashes = gram_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                sets.append(gram_hashes(word_hashes[start:end], max(end - start, 1)))
        return sets

    def sketch(self, chunk: pa.RecordBatch) -> dict:
        """Compute each text's shingle set digest, shingle count, packed signature and LSH band keys."""
        sets = self.shingle_sets(chunk["text"])
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Each permutation multiplies the hashes by an odd number.
        multipliers = (
            mix64(np.arange(1, self.minima + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(sets), self.minima), np.uint64)
        minhashes.T[:, sizes > 0] = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        # The low bits of a product depend only on the operands' low bits, so mix the MinHash values first.
        minhashes = mix64(minhashes)

        bit_planes = np.concatenate(
            [(minhashes >> bit & 1).astype(bool) for bit in range(self.bits)], axis=1
        )
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            band_keys = (
                band_keys * GOLDEN_RATIO_64
                + minhashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return {
            "digest": [xxh3_128_digest(shingle_set) for shingle_set in sets],
            "n_shingles": sizes,
            "signature": [row.tobytes() for row in np.packbits(bit_planes, axis=1)],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.bands, band_keys.ravel().view(np.int64)
            ),
        }

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Unpack signatures into a uint64 array indexed by bit plane, word and document."""
        words = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        return np.ascontiguousarray(words.transpose(1, 2, 0))

    def estimate(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between the document at index `query` and each candidate."""
        mismatches = np.bitwise_or.reduce(
            signatures.take(candidates, axis=2) ^ signatures[:, :, query, None]
        )
        return self._corrected(
            self.minima - np.bitwise_count(mismatches).sum(0, dtype=np.int32)
        )

    def by_estimate(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters a document's candidates by estimated similarity."""
        unpacked = self.unpack(signatures)
        return lambda query, candidates: candidates[
            self.estimate(unpacked, query, candidates) >= self.cutoff
        ]

    def by_full_sets(
        self, signatures: Sequence[bytes], sets: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters a document's candidates by estimated, then exact, Jaccard similarity."""
        prefilter = self.by_estimate(signatures)
        threshold = Fraction(str(self.threshold))
        sizes = np.array(list(map(len, sets))) // 8
        unique_shingles, shingle_ids = np.unique(
            np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
        )
        shingle_ids, in_query = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(unique_shingles), bool
        )

        def verify_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prefilter(query, candidates)):
                return candidates
            in_query[shingle_ids[query]] = True
            is_shared = in_query[
                np.concatenate([shingle_ids[candidate] for candidate in candidates])
            ]
            in_query[shingle_ids[query]] = False
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[query] + sizes[candidates] - intersection
            return candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]

        return verify_candidates

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity estimate, correcting for chance collisions in the low bits."""
        p_collision = 2**-self.bits
        return (num_matches / self.minima - p_collision) / (1 - p_collision)


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return each document's `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the minimum id in the connected component, and `kept` marks that document. Text is
    split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle is treated as a
    single shingle. Null texts and texts with no words never match.

    Duplicate rows count as one document. Different texts with the same id, or a null id, are compared
    separately and distinguished by `version`. Exactly one document per component is kept; it has a null
    id only if all ids in the component are null.
    """
    texts = docs.select(row_key(), text_bytes())
    sketches = store(map_chunks(texts, config.sketch, _SKETCH, carry=["row"]))
    precedence = struct(col("row.doc_id").isNull(), "row").alias("precedence")
    non_empty = sketches.filter("n_shingles > 0").select(precedence, "*").drop("row")
    # Materialize so the generated node ids are stable across reads.
    unique_sketches = store(
        _first_row_per_key("digest", non_empty).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    buckets = unique_sketches.select("node", explode("bands").alias("group"))
    shared_buckets = store(
        buckets.groupBy("group").count().filter("count > 1").select("group")
    )
    signatures = unique_sketches.select(
        "node", lit(1 / BLOCK_SIGNATURES).alias("load"), "signature"
    )
    candidates = salted_join(buckets, shared_buckets, ["group"], "left_semi").join(
        signatures, "node"
    )
    clusters = find_similarity_components(
        candidates, config.by_estimate, overflow=link_groups
    )

    def link_with_prefix_filter(members: DataFrame) -> DataFrame:
        subgroups = _split_by_prefix_filter(members, Fraction(str(config.threshold)))
        return find_similarity_components(subgroups, config.by_full_sets).toDF(
            "source", "target"
        )

    members = _with_shingle_sets(clusters, unique_sketches, texts, config)
    verified_components = find_similarity_components(
        members, config.by_full_sets, overflow=link_with_prefix_filter
    )
    rows = sketches.select("digest", "row", "n_shingles")
    representative = coalesce("keeper", "row")
    classes = salted_join(
        rows,
        _select_representatives(unique_sketches, verified_components),
        ["digest"],
        "left",
    ).select(
        "row.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (col("row") == representative).alias("kept"),
        "row.version",
    )
    return classes.distinct()


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Remove the rows of `docs` where `kept` is false in `classes`, and deduplicate repeated rows."""
    duplicate_keys = store(
        classes.filter("NOT kept").select(struct("doc_id", "version").alias("row"))
    )
    # Match the join key types exactly so the join and the deduplication share one shuffle.
    key = row_key().cast(duplicate_keys.schema["row"].dataType).alias("row")
    return (
        docs.select(key, struct("*").alias("document"))
        .join(duplicate_keys, "row", "left_anti")
        .dropDuplicates(["row"])
        .select("document.*")
    )


def _first_row_per_key(key: str, rows: DataFrame) -> DataFrame:
    non_key_cols = struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key).agg(F.min(non_key_cols).alias("first")).select(key, "first.*")
    )


def _select_representatives(
    unique_sketches: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Map each shingle set's `digest` to `keeper`, the row key of its component's representative."""
    classes = unique_sketches.join(node_components, "node", "left")
    classes = store(
        classes.select(
            "digest", "precedence", coalesce("component", "node").alias("class")
        )
    )
    representatives = store(
        classes.groupBy("class").agg(F.min("precedence")["row"].alias("keeper"))
    )
    return salted_join(classes, representatives, ["class"]).select("digest", "keeper")


def _with_shingle_sets(
    clusters: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return cluster members with their shingle sets, recomputed rather than stored since few rows need them."""

    def compute_shingle_sets(chunk: pa.RecordBatch) -> dict:
        return {
            "shingles": [
                shingle_set.tobytes()
                for shingle_set in config.shingle_sets(chunk["text"])
            ]
        }

    load = greatest(
        lit(1 / BLOCK_SETS), least(lit(1.0), col("n_shingles") / BLOCK_SHINGLES)
    )
    members = clusters.join(unique_sketches, "node").select(
        col("component").alias("group"),
        "node",
        load.alias("load"),
        "signature",
        "precedence.row",
    )
    with_texts = members.join(texts, "row").dropDuplicates(["node"])
    return map_chunks(
        with_texts, compute_shingle_sets, "shingles binary", members.drop("row").columns
    )


def _split_by_prefix_filter(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split groups by prefix filtering, keeping near duplicates together and dropping members that cannot match.

    A set of n shingles must share at least threshold * n with another set to reach the threshold. With
    shingles sorted rarest first, their first common shingle is therefore within each set's prefix of
    length n - ceil(threshold * n) + 1.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        data, offsets = concat_texts(chunk["text"])
        sizes = np.diff(offsets) // 8
        prefix_lengths = (
            sizes + (-sizes * threshold.numerator) // threshold.denominator + 1
        )
        columns = {
            "group": chunk["group"],
            "node": chunk["node"],
            "reach": prefix_lengths,
        }
        repeated = {name: np.repeat(values, sizes) for name, values in columns.items()}
        return repeated | {"shingle": np.frombuffer(data, np.int64)}

    key = ["group", "shingle"]
    sets = members.selectExpr("group", "node", "shingles AS text")
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(asc_nulls_first("count"), "shingle")
    )
    with stored(
        map_chunks(
            sets, explode_shingles, "group long, node long, reach long, shingle long"
        )
    ) as shingles:
        shingle_counts = store(shingles.groupBy(*key).count().filter("count > 1"))
        ranked = salted_join(shingles, shingle_counts, key, "left").withColumn(
            "place", frequency_rank
        )
        prefix_shingles = store(
            ranked.filter("place <= reach AND count > 1").select(*key, "node")
        )
    return members.drop("group").join(
        components(link_groups(prefix_shingles, key)).toDF("node", "group"), "node"
    )

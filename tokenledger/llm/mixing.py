"""Mix sources to target weights using balanced sampling with the cube method.

Every document in a source has the same expected number of copies, for example 1.4. It gets the integer
part, plus one more copy with probability equal to the fractional part. Independent draws would randomly
miss the source's target. Instead, the *flight phase* of the cube method (Deville and Tille, 2004) moves
the probabilities in an unbiased random walk that preserves the source's expected word and document
counts, until all but at most two are 0 or 1. The *landing phase* then rounds the rest.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, product
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tokenledger.llm.tables import row_key, store
from tokenledger.llm.tasks import map_groups
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.ordering import add_row_number
from tokenledger.operators.skew import salted_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate documents per cell in the flight phase. Those left fractional are regrouped into new cells.
CELL_DOCUMENTS = 256

# Word count and document count. The flight phase leaves at most one fractional document per constraint.
_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9

# In a small source, rounding one long document can cause a large error. The final flight phase is
# attempted up to this many times, until the error relative to the target is within this tolerance.
_LAST_FLIGHTS, _TOLERANCE = 64, 0.001

_FLIGHT_SCHEMA = """source string, cells long, cell long, size long, copies double,
    doc_id long, version long, source_size long, target double"""


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    ranked = add_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weight_cycle))), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the number of `copies` sampled for each row and the resulting word count, `taken`.

    `size` is a row's word count. A total of `budget` times the corpus size is allocated to sources by
    `weight`. Each `target` is capped at `max_repeats` times the `source_size`, and the excess is
    redistributed. A source's sampled word count is within half a document of its target, and its total
    copies differ from the expected number by less than two. The result is deterministic for a given
    seed, regardless of partitioning.

    Null and empty texts have size 0. Null is treated as its own source. Sources with no positive weight
    or no words get no copies. Every input row, including duplicates and rows with a null id, produces one
    output row; `version` distinguishes different rows with the same id.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct(col("source").cast("string").alias("source")).alias("stratum")
    doc_sizes = store(docs.select(row_key("source"), stratum, word_count.alias("size")))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(stratum)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = store(
        doc_sizes.groupBy("stratum")
        .agg(
            F.sum("size").alias("source_size"),
            ceil(F.count("*") / CELL_DOCUMENTS).alias("cells"),
        )
        .join(source_weights, "stratum", "left")
        .fillna({"weight": 0.0})
    )
    expected_copies = salted_join(
        doc_sizes, _with_target_sizes(sources, budget, max_repeats), ["stratum"]
    ).select(
        "stratum.source",
        "cells",
        pmod(xxhash64("row", lit(seed)), "cells").alias("cell"),
        "size",
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("copies"),
        "row.*",
        "source_size",
        "target",
    )
    return _round_copies(expected_copies, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "bigint(copies) * size AS taken",
        "bigint(copies) AS copies",
        "source",
        "version",
    )


def materialize_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `mix`. Copies keep the original id."""
    copy_counts = mix.groupBy(struct("doc_id", "version").alias("row")).agg(
        F.sum("copies").alias("copies")
    )
    # Match the join key types exactly so the join can reuse the deduplication shuffle.
    join_key = row_key("source").cast(copy_counts.schema["row"].dataType).alias("row")
    return (
        docs.select(join_key, struct("*").alias("document"))
        .dropDuplicates(["row"])
        .join(copy_counts.filter("copies > 0"), "row")
        .select("document", explode(sequence(lit(1), "copies")))
        .select("document.*")
    )


def _with_target_sizes(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    capacity = col("source_size") * float(max_repeats)
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = capacity > col("weight") * words_per_weight
        remaining_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum(
                col("source_size") * float(budget)
                - when(is_uncapped, 0).otherwise(capacity)
            ),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources.withColumn(
                "target", least(capacity, col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _round_copies(pending: DataFrame, seed: int) -> DataFrame:
    """Round `copies` to integers, running the flight phase per cell and regrouping the rest into fewer cells.

    The landing phase runs once a source is down to a single cell.
    """
    is_integer = col("copies") == rint("copies")
    rounded_dfs = []
    for level in count():
        sample_cell = partial(_sample_cell, seed=(seed, level))
        sort_cols = ["size", "doc_id", "version", "copies"]
        sampled = store(
            map_groups(
                pending,
                ["source", "cells", "cell"],
                sample_cell,
                _FLIGHT_SCHEMA,
                sort_cols,
            )
        )
        rounded_dfs.append(sampled.filter(is_integer))
        pending = (
            sampled.filter(~is_integer)
            .withColumn("cells", ceil(col("cells") * _NUM_CONSTRAINTS / CELL_DOCUMENTS))
            .withColumn("cell", col("cell") % col("cells"))
        )
        if pending.isEmpty():
            return union_all_by_name(*rounded_dfs)


@dataclass(slots=True)
class SamplingUnit:
    """A document with its word count (`size`), expected number of `copies` and identifying `labels`."""

    size: int
    copies: float
    labels: Sequence = ()


def run_flight_phase(units: Sequence[SamplingUnit], rng: Random) -> list[SamplingUnit]:
    """Round the units' copies in place and return the at most two units that remain fractional.

    Each step takes three fractional units, for which the constraints leave one free direction, and moves
    forward or backward along it until a unit reaches an integer. The probabilities of the two moves
    preserve each unit's expected value.
    """
    active_units = []
    for unit in units:
        active_units = _fractional_units([*active_units, unit])
        if len(active_units) > _NUM_CONSTRAINTS:
            a, b, c = (active_unit.size for active_unit in active_units)
            direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
            forward, backward = (
                _max_step_size(active_units, direction, sign) for sign in (1, -1)
            )
            step = (
                forward if rng.random() * (forward + backward) < backward else -backward
            )
            for active_unit, slope in zip(active_units, direction):
                active_unit.copies += step * slope
    return _fractional_units(active_units)


def run_landing_phase(units: Sequence[SamplingUnit]) -> float:
    """Round the remaining units in place to minimize word error, then count error; return the word error."""

    def rounding_error(outcome: tuple[int, ...]) -> tuple[float, float]:
        deltas = [rounded - unit.copies for rounded, unit in zip(outcome, units)]
        return abs(sum(delta * unit.size for delta, unit in zip(deltas, units))), abs(
            sum(deltas)
        )

    outcomes = product(
        *((math.floor(unit.copies), math.ceil(unit.copies)) for unit in units)
    )
    (word_error, _), best_outcome = min(
        (rounding_error(outcome), outcome) for outcome in outcomes
    )
    for unit, rounded in zip(units, best_outcome):
        unit.copies = float(rounded)
    return word_error


def _fractional_units(units: list[SamplingUnit]) -> list[SamplingUnit]:
    for unit in units:
        if abs(unit.copies - round(unit.copies)) < _ROUNDING_TOLERANCE:
            unit.copies = float(round(unit.copies))
    return [unit for unit in units if unit.copies % 1]


def _max_step_size(
    units: Sequence[SamplingUnit], direction: Sequence[int], sign: int
) -> float:
    """Return the step size at which the first unit's copies reach an integer."""
    return min(
        (1 - unit.copies % 1 if sign * slope > 0 else unit.copies % 1) / abs(slope)
        for unit, slope in zip(units, direction)
        if slope
    )


def _sample_cell(cell: tuple, rows: Iterator[tuple], seed: tuple) -> Iterator[tuple]:
    (_, num_cells, _), documents, rng = cell, list(rows), Random(repr((seed, cell)))
    *_, target = documents[0]
    attempts = []
    for _ in range(_LAST_FLIGHTS):
        units = [
            SamplingUnit(size, copies, labels) for size, copies, *labels in documents
        ]
        # Process long documents first so that those left for the landing phase tend to be short.
        remaining = run_flight_phase(units[::-1], rng)
        word_error = run_landing_phase(remaining) if num_cells == 1 else 0
        attempts.append((word_error, units))
        if word_error <= _TOLERANCE * target:
            break
    _, units = min(attempts, key=lambda attempt: attempt[0])
    return ((*cell, unit.size, unit.copies, *unit.labels) for unit in units)

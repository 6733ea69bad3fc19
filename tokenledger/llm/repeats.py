"""Find long duplicate substrings in a corpus by scanning suffix arrays for maximal repeats.

A suffix array of the whole corpus would be several times its size, and most of it would contain no
repeats. Instead, each window of the minimum length is assigned an *anchor* (a minimizer: a shorter
substring selected by content), and consecutive windows with the same anchor form a *segment*. Identical
windows have identical anchors, so segments with a unique anchor are pruned, and the rest need only a
small suffix array per anchor. Hashes are used only to group segments; matches are verified on the bytes.

Padding or a repeated word produces consecutive identical segments, up to one per byte. From the third
onward these *tandem repeats* (the `echoes` column) are known duplicates and reveal no new matches.

Enumerating full repeats requires longer suffixes, grouped by *prefix* (the `head` column). Each suffix
is truncated after the next occurrence of its prefix, so the suffixes of a periodic run are identical and
collapse into one row. Longer repeats either keep the period, and are derived from the run lengths alone,
or extend past the end of the run and are found in another pass with a longer prefix.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tokenledger.llm.grams import GOLDEN_RATIO_64, Anchors, concat_texts, mix64, winnow
from tokenledger.llm.periods import (
    PeriodicRun,
    group_into_series,
    find_periodic_repeats,
    repeated,
)
from tokenledger.llm.suffix_intervals import (
    MIXED_BYTE,
    Suffix,
    common_prefix_length,
    maximal_intervals,
)
from tokenledger.llm.tables import (
    merge_overlapping_spans,
    row_key,
    runs_or_empty,
    store,
    store_and_clean_up,
    stored,
    text_bytes,
)
from tokenledger.llm.tasks import map_chunks, map_groups, map_partitions, python_values
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join, get_shuffle_partitions

# Maximum number of distinct segments per suffix array.
MAX_VARIANTS = 4096

# Initial number of distinct full suffixes scanned per slice.
SLICE_SUFFIXES = 4096

# Maximum windows per segment in each successive pass that re-splits anchors exceeding MAX_VARIANTS.
_FINER_SEGMENTS = (12, 1)

# Number of bytes after a periodic run that are compared to check whether another run continues identically.
_SEQUEL_BYTES = 32

# Width of a length band, in periods. Periodic repeats in the same band are expanded by one task.
_BAND_PERIODS = 32

# Number of suffixes a task buffers before emitting a batch.
_BATCH_SUFFIXES = 256

_ANCHORS = """anchors array<struct<anchor: long, lead: int, start: int, end: int>>,
    echoes array<struct<start: int, end: int>>"""
_SCANNED = "anchor long, variant long, openings array<int>, covered array<struct<start: int, end: int>>"
_GROUPS = """head long, variant long, undecided int,
    repeats array<struct<passage_md5: string, length: int, n_occurrences: long>>"""
_SUFFIXES = """row struct<doc_id: long, version: long>, head long, width int, base int, end int, times int,
    period int, reach int, stem binary, text binary, unit binary, sequel binary,
    first_before int, before int"""
_BANDS = "cycle long, band long, repeats array<struct<md5: binary, length: int, n_occurrences: long>>"


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove duplicate substrings, returning each row's `n_bytes`, duplicate `runs` and `kept` bytes.

    A byte is removed if it is part of a `min_length`-byte substring that also starts at another position,
    in the same or another document. All occurrences are removed. Matches never span documents. Texts are
    compared as UTF-8 bytes and a run may start or end mid-character, so `kept` is binary.

    Null text is treated as empty. Each input row produces one output row, even if its id is null.
    Duplicate rows count as repeats of each other.
    """
    texts = _docs_as_segments(docs)
    runs = merge_overlapping_spans(
        _covered_spans(_find_segment_repeats(texts, min_length)), ["row"]
    )
    starts = array_prepend(col("runs")["end"], 0)
    ends = array_append(col("runs")["start"], F.length("text"))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_bytes(start, end).cast("string")
    )
    return (
        texts.join(store(runs), "row", "left")
        .withColumn("runs", runs_or_empty())
        .select(
            "row.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "runs",
            concat_ws("", gaps).cast("binary").alias("kept"),
        )
    )


def find_maximal_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return the `doc_id` and `start` of every occurrence of each maximal repeat of at least `min_length` bytes.

    Occurrences of the same repeat share `passage_md5`, `length` and `n_occurrences`. Together they cover
    exactly the bytes that `remove_repeats` removes, and nulls and duplicate rows are handled the same way.
    Drop near-duplicates first: they overlap in many ways, yielding far more maximal repeats than documents.
    A string repeated n times in a row yields about n^2 / 2 occurrences of maximal repeats. These are
    exploded lazily from `find_repeat_series` as the result is read, and are never materialized or shuffled.
    """
    starts = sequence("start", col("start") + (col("times") - 1) * col("step"), "step")
    series = find_repeat_series(docs, min_length)
    return series.select(
        "passage_md5",
        "length",
        "n_occurrences",
        "doc_id",
        explode(starts).alias("start"),
    )


def find_repeat_series(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return the result of `find_maximal_repeats` in compact form.

    Each row represents `times` occurrences, beginning at `start` and spaced `step` bytes apart.
    A string repeated n times in a row yields about n rows.
    """
    texts, results = _docs_as_segments(docs), []
    suffixes = store_and_clean_up(
        lambda: _build_suffixes(texts, _initial_prefixes(texts, min_length), min_length)
    )
    # A prefix that extends past one period can only recur with a much longer one, so few passes are needed.
    while True:
        results.append(_aperiodic_series(suffixes, min_length))
        periodic_runs = suffixes.filter("period > 0").withColumn(
            "cycle", xxhash64("unit", "width")
        )
        if periodic_runs.isEmpty():
            return union_all_by_name(*results)
        results.append(_periodic_series(periodic_runs))
        prefixes = store(_extend_prefixes(periodic_runs))
        if prefixes.isEmpty():
            return union_all_by_name(*results)
        suffixes = store(_build_suffixes(texts, prefixes, min_length))


def _docs_as_segments(docs: DataFrame) -> DataFrame:
    """Convert documents to the segment schema: a `text` starting at offset `base` of its `row`."""
    return docs.select(row_key(), lit(0).alias("base"), text_bytes())


def _covered_spans(found: DataFrame) -> DataFrame:
    spans = found.select("row", "base", inline("covered"))
    return spans.selectExpr("row", "base + start AS start", "base + end AS end")


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("text", start + 1, end - start)


def _common_byte(col_name: str) -> Column:
    return (
        when(F.min(col_name) == F.max(col_name), F.min(col_name))
        .otherwise(MIXED_BYTE)
        .alias(col_name)
    )


def _by_text(spans: DataFrame) -> DataFrame:
    """Collect `spans` into one row per text, so each text is shuffled once regardless of its span count."""
    span = struct(*(name for name in spans.columns if name not in ("row", "base")))
    return spans.groupBy("row", "base").agg(collect_set(span).alias("spans"))


def _extract_spans(texts: DataFrame, grouped_spans: DataFrame) -> DataFrame:
    """Extract the bytes from `start` to `end` of each span grouped by `_by_text`, plus the byte `before` them."""
    extra_cols = [
        name
        for name in grouped_spans.select(inline("spans")).columns
        if name not in ("start", "end")
    ]
    start = col("start")
    prev_byte = when(
        start > 0, conv(F.hex(_slice_bytes(start - 1, start)), 16, 10).cast("int")
    )
    return (
        texts.join(grouped_spans, ["row", "base"])
        .select("row", "base", "text", inline("spans"))
        .select(
            "row",
            (col("base") + start).alias("base"),
            _slice_bytes(start, col("end")).alias("text"),
            prev_byte.otherwise(MIXED_BYTE).alias("before"),
            *extra_cols,
        )
    )


def _find_segment_repeats(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the segments containing repeats, with the repeat start offsets (`openings`) and `covered` spans.

    Tandem repeats are not scanned: they count as covered, but their start offsets are not listed.
    """
    lengths = {
        max(1, min_length - windows + 1)
        for windows in (min_length * 2 // 3 + 1, *_FINER_SEGMENTS)
    }
    results = []
    for anchor_length in sorted(lengths):
        segments, tandem_repeats = _find_shared_segments(
            texts, anchor_length, min_length
        )
        results.append(tandem_repeats)
        sizes = segments.groupBy("anchor").agg(
            count_distinct("variant").alias("variants")
        )
        # Single-window segments with the same anchor differ only on a hash collision, so they are never re-split.
        hot_anchors = store(
            sizes.filter(
                (col("variants") > MAX_VARIANTS) & lit(anchor_length < min_length)
            )
        )
        if hot_anchors.isEmpty():
            results.append(_scan_segments(segments, min_length))
            break
        results.append(
            _scan_segments(
                segments.join(hot_anchors, "anchor", "left_anti"), min_length
            )
        )
        texts = store(
            segments.join(hot_anchors, "anchor", "left_semi").select(
                "row", "base", "text"
            )
        )
    return union_all_by_name(*results)


def _find_shared_segments(
    texts: DataFrame, anchor_length: int, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose anchor (at offset `lead`) occurs more than once, and the skipped tandem repeats."""
    select_fn = partial(
        _select_anchors, length=anchor_length, window=window, skip_echoes=True
    )
    with stored(
        map_chunks(texts, select_fn, _ANCHORS, carry=["row", "base"])
    ) as selected:
        tandem_repeats = store(
            selected.filter("size(echoes) > 0").selectExpr(
                "row", "base", "echoes AS covered"
            )
        )
        anchors = selected.select("row", "base", inline("anchors"))
        with stored(
            anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
        ) as shared_anchors:
            grouped_spans = store(
                _by_text(salted_join(anchors, shared_anchors, ["anchor"], "left_semi"))
            )
    segments = (
        _extract_spans(texts, grouped_spans)
        .drop("before")
        .withColumn("variant", xxhash64("lead", "text"))
    )
    return store(segments), tandem_repeats.withColumn("openings", array())


def _select_anchors(
    chunk: pa.RecordBatch, length: int, window: int, skip_echoes: bool
) -> dict:
    data, bounds = concat_texts(chunk["text"])
    # Read the eight bytes at each position as one 64-bit word, masked to fewer bytes if the anchor is shorter.
    step = min(8, length)
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) & np.uint64(
        2 ** (8 * step) - 1
    )
    selected = winnow(_anchor_keys(words, length - step), bounds, length, window)

    hashes = np.zeros(len(selected.position), np.uint64)
    for offset in (*range(0, length - step, step), length - step):
        hashes = mix64(hashes + words[selected.position + offset])
    starts = selected.start - bounds[selected.text]
    ends = selected.end - bounds[selected.text]
    fields = hashes.view(np.int64), selected.position - selected.start, starts, ends
    is_tandem = (
        _is_tandem_repeat(data, selected, hashes)
        if skip_echoes
        else np.zeros(len(hashes), bool)
    )
    anchors = pa.StructArray.from_arrays(
        fields, ["anchor", "lead", "start", "end"]
    ).filter(~is_tandem)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_tandem, prepend=False, append=False)).reshape(-1, 2).T
    )
    tandem_spans = pa.StructArray.from_arrays(
        [starts[run_starts], ends[run_ends - 1]], ["start", "end"]
    )
    return {
        "anchors": pa.ListArray.from_arrays(
            np.searchsorted(selected.position[~is_tandem], bounds), anchors
        ),
        "echoes": pa.ListArray.from_arrays(
            np.searchsorted(selected.position[run_starts], bounds), tandem_spans
        ),
    }


def _anchor_keys(words: np.ndarray, last: int) -> np.ndarray:
    """Compute the anchor key at each position from its first word, falling back to the word at offset `last`.

    Inside a separator line or padding all words tie, so every window would select a different anchor.
    Words with a period of up to four bytes are therefore deprioritized.
    """
    low_bits = words.astype(np.uint32)
    is_periodic = (low_bits == (words >> 32).astype(np.uint32)) | (
        low_bits == (words >> 24).astype(np.uint32)
    )
    keys = (words * GOLDEN_RATIO_64) >> 2
    periodic_idx = np.flatnonzero(is_periodic)
    ends = np.minimum(periodic_idx + last, len(words) - 1)
    # The top bits set the priority: first-word keys, then last-word keys, then anchors periodic at both ends.
    keys[periodic_idx] = np.where(
        is_periodic[ends],
        keys[periodic_idx] | np.uint64(2**63),
        keys[ends] | np.uint64(2**62),
    )
    return keys


def _is_tandem_repeat(data: bytes, segments: Anchors, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the segments that are byte-identical to the previous two in the same text."""
    candidates = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (segments.text[1:] == segments.text[:-1])
    )
    bounds = (
        memoryview(bound[idx])
        for idx in (candidates, candidates + 1)
        for bound in (segments.start, segments.end)
    )
    is_equal = (
        data[start:end] == data[next_start:next_end]
        for start, end, next_start, next_end in zip(*bounds)
    )
    equals_prev = np.zeros(len(hashes), bool)
    equals_prev[candidates + 1] = np.fromiter(is_equal, bool)
    return equals_prev & np.roll(equals_prev, 1)


def _scan_segments(segments: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate the segments, scan each distinct one once, and join the results back to every copy."""
    variants = segments.groupBy("anchor", "variant", "lead", "text").count()
    scanned = store(
        map_groups(
            variants,
            ["anchor"],
            partial(_scan_anchor_group, min_length=min_length),
            _SCANNED,
        )
    )
    join_keys = ["anchor", "variant"]
    return salted_join(
        segments.select(*join_keys, "row", "base"), scanned, join_keys
    ).drop(*join_keys)


def _scan_anchor_group(
    anchor: tuple, rows: Iterator[tuple], min_length: int
) -> Iterator[tuple]:
    """Build and scan one suffix array for each candidate start distance before the anchor.

    A repeat can start only where two segments diverge when read backwards from the anchor, or where
    identical segments begin. No other suffixes need to be sorted.
    """
    variants = list(rows)
    reversed_leads = sorted(text[:lead][::-1] for _, lead, text, _ in variants)
    distances = {common_prefix_length(*pair) for pair in pairwise(reversed_leads)}
    distances.update(lead for _, lead, _, copies in variants if copies > 1)

    repeat_starts = defaultdict(list)
    covered = defaultdict(list)
    for distance in sorted(distances, reverse=True):
        suffixes = sorted(
            Suffix(
                text[start:],
                text[start - 1] if start else MIXED_BYTE,
                copies,
                (variant, start),
            )
            for variant, lead, text, copies in variants
            if 0 <= (start := lead - distance) <= len(text) - min_length
        )
        max_lengths = [0] * len(suffixes)
        for first, end, length in reversed(
            list(maximal_intervals(suffixes, min_length))
        ):
            max_lengths[first:end] = [length] * (end - first)
        for suffix, length in zip(suffixes, max_lengths):
            if length:
                variant, start = suffix.label
                repeat_starts[variant].append(start)
                _merge_span(covered[variant], start, start + length)
    return (
        (*anchor, variant, starts, covered[variant])
        for variant, starts in repeat_starts.items()
    )


def _merge_span(runs: list[tuple[int, int]], start: int, end: int) -> None:
    """Merge a span into `runs` in place. Spans must be added in order of `start`."""
    if runs and start <= runs[-1][1]:
        runs[-1] = runs[-1][0], max(end, runs[-1][1])
    else:
        runs.append((start, end))


def _initial_prefixes(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the `start` of each maximal repeat and the `end` of its duplicate run, excluding tandem repeats."""
    segment_repeats = store_and_clean_up(
        partial(_find_segment_repeats, texts, min_length)
    )

    # A repeat at the start of a segment may extend further left. It is left-maximal only if the
    # occurrences of its prefix (its first window) are preceded by different bytes.
    starts = segment_repeats.selectExpr(
        "row", "explode(transform(openings, place -> base + place)) AS start"
    )
    windows = _by_text(
        starts.withColumns({"base": lit(0), "end": col("start") + min_length})
    )
    prefixes = store(
        _extract_spans(texts, windows).select(
            "row", "base", "before", xxhash64("text").alias("head")
        )
    )
    left_maximal = (
        prefixes.groupBy("head")
        .agg(_common_byte("before"))
        .filter(col("before") == MIXED_BYTE)
    )
    run_end = "filter(runs, run -> run.end > base)[0].end AS end"
    return (
        salted_join(prefixes, left_maximal, ["head"], "left_semi")
        .join(merge_overlapping_spans(_covered_spans(segment_repeats), ["row"]), "row")
        .selectExpr(
            "row",
            "head",
            f"{min_length} AS width",
            "0 AS period",
            "base AS start",
            run_end,
        )
    )


def _build_suffixes(
    texts: DataFrame, prefixes: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per `OccurrenceSeries` of a prefix in a document, with the `text` of its suffixes.

    `text` begins with the last `min_length` bytes of the prefix; the earlier bytes are repetitions of `stem`.
    A periodic run consists of repetitions of `unit`, preceded by the byte `first_before` and followed by `sequel`.
    """

    def extract_suffixes(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        documents = (
            document
            for chunk in chunks
            for document in zip(*map(python_values, chunk.columns))
        )
        rows = (
            suffix
            for document in documents
            for suffix in _extract_series(*document, min_length)
        )
        return (
            dict(zip(schema.names, zip(*batch)))
            for batch in batched(rows, _BATCH_SUFFIXES)
        )

    schema = StructType.fromDDL(_SUFFIXES)
    texts_with_spans = texts.join(
        _by_text(prefixes.withColumn("base", lit(0))), ["row", "base"]
    )
    return map_partitions(
        texts_with_spans.select("row", "text", "spans"), extract_suffixes, schema
    )


def _extract_series(
    row: dict, text: bytes, spans: list[dict], min_length: int
) -> Iterator[tuple]:
    spans_by_prefix = defaultdict(dict)
    for span in spans:
        spans_by_prefix[span["head"], span["width"], span["period"]][span["start"]] = (
            span["end"]
        )
    for (prefix_hash, width, prefix_period), ends in spans_by_prefix.items():
        text_offset = width - min_length
        for series in group_into_series(text, ends, width):
            start, end, times, period, run_length = series
            stem = text[start : start + prefix_period]
            unit = text[start : start + period]
            suffix = text[
                start + text_offset : start + period + width if period else end
            ]
            lookahead = (
                text[start + run_length : min(end, start + run_length + _SEQUEL_BYTES)]
                if period
                else b""
            )
            first_prev_byte = text[start - 1] if start else MIXED_BYTE
            prev_byte = (
                first_prev_byte
                if times == 1 or first_prev_byte == unit[-1]
                else MIXED_BYTE
            )
            yield row, prefix_hash, width, *series, stem, suffix, unit, lookahead, first_prev_byte, prev_byte


def _aperiodic_series(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the occurrences of repeats that contain their prefix only once."""
    projected = suffixes.select(
        "row", "base", "times", "period", "head", "width", "stem", "text", "before"
    )
    return (
        union_all_by_name(*_scan_suffix_slices(projected, min_length))
        .select(inline("repeats"), "row.doc_id", "base", "period", "times", "width")
        .filter("period = 0 OR length < period + width")
        .withColumnsRenamed({"base": "start", "period": "step"})
        .drop("width")
    )


def _periodic_series(periodic_runs: DataFrame) -> DataFrame:
    """Return the occurrences of repeats in which the prefix recurs and that keep that period throughout.

    Identical runs are deduplicated, so the row count per unit is bounded by the longest document's byte length.
    """
    next_byte = when(
        F.length("sequel") > 0,
        conv(F.hex(substring("sequel", 1, 1)), 16, 10).cast("int"),
    )
    distinct_runs = (
        periodic_runs.withColumn("after", next_byte.otherwise(MIXED_BYTE))
        .groupBy("cycle", "unit", "width", "reach")
        .agg(
            _common_byte("first_before"),
            _common_byte("after"),
            count("*").alias("copies"),
        )
    )
    bands = store(
        map_groups(distinct_runs, ["cycle", "unit", "width"], _scan_cycle, _BANDS)
    )

    first_band, last_band = (
        f"({size}) div ({_BAND_PERIODS}L * period)"
        for size in ("period + width", "reach")
    )
    run_bands = periodic_runs.selectExpr(
        "row.doc_id",
        "base",
        "period",
        "reach",
        "cycle",
        f"explode(sequence({first_band}, {last_band})) AS band",
    )
    # These few rows expand into most of the output, so Spark must not coalesce their partitions by size.
    repartitioned = run_bands.repartition(
        get_shuffle_partitions(run_bands), "cycle", "band"
    )
    return (
        salted_join(repartitioned, bands, ["cycle", "band"])
        .select("doc_id", "base", "period", "reach", inline("repeats"))
        .filter("length <= reach")
        .selectExpr(
            "lower(hex(md5)) AS passage_md5",
            "length",
            "n_occurrences",
            "doc_id",
            "base AS start",
            "period AS step",
            "int((reach - length) div period) + 1 AS times",
        )
    )


def _scan_cycle(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    cycle, unit, width = key
    repeats = find_periodic_repeats(
        unit, len(unit) + width, list(map(PeriodicRun._make, rows))
    )
    bands = groupby(repeats, lambda repeat: repeat[1] // (_BAND_PERIODS * len(unit)))
    return ((cycle, band, list(band_repeats)) for band, band_repeats in bands)


def _extend_prefixes(periodic_runs: DataFrame) -> DataFrame:
    """Return the start positions of maximal repeats that extend past a periodic run.

    Each new prefix ends with the byte that breaks the period. All runs of such a repeat end the same way.
    The repeat must contain at least one of them in full; otherwise every occurrence would be preceded by
    the last byte of the unit.
    """
    ending_hash = xxhash64(
        "cycle", col("reach") % col("period"), substring("sequel", 1, 1)
    )
    terminated_runs = periodic_runs.filter("length(sequel) > 0").withColumn(
        "ending", ending_hash
    )
    last_unit_byte = (
        conv(F.hex(substring("unit", -1, 1)), 16, 10).cast("int").alias("inner_byte")
    )
    run_lengths = (
        terminated_runs.groupBy("ending", last_unit_byte, "reach")
        .agg(_common_byte("first_before"), count("*").alias("copies"))
        .withColumn("longest", F.max("reach").over(Window.partitionBy("ending")))
        .filter(
            f"if(reach < longest, first_before <> inner_byte, first_before = {MIXED_BYTE} AND copies > 1)"
        )
        .groupBy("ending")
        .agg(collect_list("reach").alias("reaches"))
    )
    run_ends = terminated_runs.selectExpr(
        "row", "base + reach AS stop", "end", "period", "reach", "ending", "sequel"
    )
    shared_endings = run_ends.groupBy("ending", "sequel").count().filter("count > 1")
    return (
        salted_join(
            salted_join(run_ends, shared_endings, ["ending", "sequel"], "left"),
            run_lengths,
            ["ending"],
        )
        .selectExpr("*", "explode(filter(reaches, other -> other <= reach)) AS taken")
        .selectExpr(
            "row",
            "xxhash64(ending, taken) AS head",
            "taken + 1 AS width",
            "period",
            "stop - taken AS start",
            "if(count > 1, end, stop + length(sequel)) AS end",
        )
    )


def _scan_suffix_slices(suffixes: DataFrame, min_length: int) -> Iterator[DataFrame]:
    """Scan the sorted suffixes in slices, iterating until every prefix group fits in a single slice.

    A repeat that touches a slice boundary may continue past it, so it is deferred to the next pass. For that
    pass, each suffix is truncated to its longest common prefix with a boundary suffix, which leaves a slice
    with no more distinct suffixes than its boundary suffixes have bytes. The slice size doubles only if this
    fails to halve the largest group.
    """
    slice_size = SLICE_SUFFIXES
    prev_largest = math.inf
    while True:
        sizes = suffixes.groupBy("head").agg(
            count_distinct(xxhash64("text")).alias("variants")
        )
        largest = sizes.agg(F.max("variants")).first()[0] or 0
        slice_size = slice_size if 2 * largest <= prev_largest else 2 * slice_size
        prev_largest = largest
        if largest <= slice_size:
            yield _with_repeats(suffixes, min_length, room=None)
            return
        scanned = _with_repeats(suffixes, min_length, slice_size)
        yield scanned
        truncated_text = _slice_bytes(lit(0), col("undecided"))
        deferred = scanned.filter(col("undecided") >= min_length)
        suffixes = store(
            deferred.withColumn("text", truncated_text).select(suffixes.columns)
        )


def _with_repeats(suffixes: DataFrame, min_length: int, room: int | None) -> DataFrame:
    """Add the maximal `repeats` that each suffix starts with, scanning in slices of `room` suffixes if given."""
    variant = xxhash64("text").alias("variant")
    group_keys = ["head", "width", "stem"]
    distinct = suffixes.groupBy(*group_keys, "text").agg(
        _common_byte("before"), F.sum("times").alias("copies")
    )
    scan_fn = partial(_scan_prefix_group, min_length=min_length, room=room)
    scanned = map_groups(
        distinct.select("*", variant),
        group_keys,
        scan_fn,
        _GROUPS,
        ["text"],
        bool(room),
    )
    return salted_join(
        suffixes.select("*", variant), store(scanned), ["head", "variant"]
    )


def _scan_prefix_group(
    key: tuple, rows: Iterator[tuple], min_length: int, room: int | None
) -> Iterator[tuple]:
    prefix_hash, width, stem = key
    text_offset = width - min_length
    stem_digest = hashlib.md5(repeated(stem, text_offset), usedforsecurity=False)
    sorted_suffixes = map(Suffix._make, rows)
    for suffixes in batched(sorted_suffixes, room) if room else [list(sorted_suffixes)]:
        repeats = [[] for _ in suffixes]
        for first, end, length in maximal_intervals(suffixes, min_length):
            if room and (first == 0 or end == len(suffixes)):
                continue
            digest = stem_digest.copy()
            digest.update(suffixes[first].text[:length])
            passage_md5 = digest.hexdigest()
            occurrences = sum(suffix.copies for suffix in suffixes[first:end])
            for suffix_repeats in repeats[first:end]:
                suffix_repeats.append((passage_md5, text_offset + length, occurrences))
        for suffix, suffix_repeats in zip(suffixes, repeats):
            boundary_lcp = max(
                common_prefix_length(suffix.text, edge.text)
                for edge in (suffixes[0], suffixes[-1])
            )
            yield prefix_hash, suffix.label, boundary_lcp, suffix_repeats

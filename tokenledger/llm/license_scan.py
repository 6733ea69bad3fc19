"""License notices in texts: retrieved by MinHash bands, then verified by exact shingle containment.

A text is cut into overlapping windows of word shingles, and a template into every short run of its
shingles, called a piece. A passage that keeps most of a template keeps some piece intact, and that
piece lies wholly within a window. The Jaccard similarity of the two has a known floor, from which
the number of bands follows. Everything is a built-in expression, and no text is shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tokenledger.llm.banding import bands_needed
from tokenledger.llm.license_notices import NOTICES
from tokenledger.llm.tables import doc_id
from tokenledger.operators.frames import union_all_by_name

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
PIECE_SHINGLES = 4
_STRIDE = WINDOW_SHINGLES - PIECE_SHINGLES + 1

# A template with fewer shingles must be there in full, as any word of it may be the name or the version.
VERBATIM_SHINGLES = 20

# The most template text whose index is broadcast. More templates take further passes over the corpus.
PASS_CHARACTERS = 250_000

# Hashes have 31 bits, so that the product of two cannot overflow.
_HASH_MASK = 2**31 - 1


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    band_rows: int = 1,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """A row for each `doc_id` and `license` of which it has a notice, with the best `containment`.

    Containment is the share of a template's distinct three-word shingles that occur in one passage:
    a retrieved window, and the template's length on either side. `near_word` is where that window
    starts. Words are runs of letters and digits, in any case. A notice with few enough words changed
    to reach `min_containment` is overlooked with at most `miss_probability`. More `band_rows` retrieve
    fewer false candidates, and need many more bands where a template is short.

    Related licenses share most of their wording, so a passage often matches several. The template with the
    most shingles found, less those missed, explains it best. Another one counts beside it only if the text
    has more shingles of that one alone than it lacks of it.

    Null and empty texts have no license. Rows that share an id, or have none, are reported together.
    A template of fewer than three words is an error.
    """
    passes = [
        _scan(
            docs, templates, Fraction(str(min_containment)), band_rows, miss_probability
        )
        for templates in _template_batches(notices)
    ]
    found = F.size("found")
    missed = col("size") - F.size("found")
    match = struct(
        (missed - found).alias("rank"), "near_word", "license", "size", "found"
    )
    best = F.min(
        struct((-col("containment")).alias("rank"), "containment", "near_word")
    )
    return (
        union_all_by_name(*passes)
        .groupBy("doc_id", "license", "wording")
        .agg(F.min(match).alias("match"))
        .groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .select(
            "doc_id",
            inline(F.filter("matches", lambda one: ~_is_explained(one, "matches"))),
        )
        .withColumn("containment", found / col("size"))
        .groupBy("doc_id", "license")
        .agg(best.alias("best"))
        .select("doc_id", "license", "best.containment", "best.near_word")
    )


def _is_explained(match: Column, matches: str) -> Column:
    """Whether a better one of a document's matches, at most one for each template, accounts for it."""
    missed = match["size"] - F.size(match["found"])

    def explains(other: Column) -> Column:
        own = F.size(array_except(match["found"], other["found"]))
        return (other["rank"] < match["rank"]) & (own <= missed)

    return exists(matches, explains)


def _template_batches(
    notices: Mapping[str, Sequence[str]],
) -> Iterator[list[tuple[str, str]]]:
    templates, characters = [], 0
    for name, wordings in notices.items():
        for wording in wordings:
            if len(wording) > PASS_CHARACTERS:
                raise ValueError(
                    f"a template of {name} has over {PASS_CHARACTERS} characters"
                )
            if characters + len(wording) > PASS_CHARACTERS:
                yield templates
                templates, characters = [], 0
            templates.append((name, wording))
            characters += len(wording)
    if not templates:
        raise ValueError("there are no notices to look for")
    yield templates


def _scan(
    docs: DataFrame,
    wordings: list[tuple[str, str]],
    share: Fraction,
    band_rows: int,
    miss_probability: float,
) -> DataFrame:
    templates = _build_templates(docs, wordings, share)
    fewest_words, shortest_piece = templates.agg(
        F.min(F.size("words")), F.min("piece")
    ).first()
    if fewest_words < SHINGLE_WORDS:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    bands = bands_needed(shortest_piece / WINDOW_SHINGLES, band_rows, miss_probability)

    pieces = templates.withColumn(
        "start", explode(sequence(lit(0), F.size("hashes") - col("piece")))
    )
    index = _lsh_band_keys(pieces, col("piece"), bands, band_rows)
    index = index.select(
        "band_key", "template", F.size("words").alias("reach")
    ).distinct()

    windows = (
        docs.select(doc_id(), _words().alias("words"))
        .withColumn("hashes", _shingle_hashes())
        .withColumn("start", explode(_positions(F.size("hashes"), _STRIDE)))
    )
    first = greatest(col("start") - col("reach"), lit(0))
    last = col("start") + WINDOW_SHINGLES + col("reach")
    retrieved = (
        _lsh_band_keys(windows, lit(WINDOW_SHINGLES), bands, band_rows)
        .join(broadcast(index), "band_key")
        .select(
            "doc_id",
            "template",
            "start",
            F.slice("words", first + 1, last - first).alias("words"),
        )
        .distinct()
    )
    expected = templates.selectExpr(
        "template", "license", "xxhash64(words) AS wording", "shingles", "needed"
    )
    return (
        retrieved.join(broadcast(expected), "template")
        .withColumn("found", array_intersect("shingles", _shingles()))
        .filter("size(found) >= needed")
        .selectExpr(
            "doc_id",
            "license",
            "wording",
            "found",
            "size(shingles) AS size",
            "start AS near_word",
        )
    )


def _build_templates(
    docs: DataFrame, wordings: list[tuple[str, str]], share: Fraction
) -> DataFrame:
    """Each template with the shingles `needed` for a match, and the `piece` that these keep intact."""
    names, texts = (lit(list(values)) for values in zip(*wordings))
    size = F.size("shingles")
    most = ceil(size.cast("long") * share.numerator / share.denominator)
    unbroken = ceil(col("needed") / (size - col("needed") + 1))
    return (
        docs.sparkSession.range(1, numPartitions=1)
        .select(posexplode(texts).alias("template", "text"))
        .select(
            "template", get(names, "template").alias("license"), _words().alias("words")
        )
        .withColumns(
            {"hashes": _shingle_hashes(), "shingles": array_distinct(_shingles())}
        )
        .withColumn("needed", when(size < VERBATIM_SHINGLES, size).otherwise(most))
        .withColumn("piece", least(unbroken, lit(PIECE_SHINGLES)).cast("int"))
    )


def _lsh_band_keys(
    windows: DataFrame, length: Column, bands: int, band_rows: int
) -> DataFrame:
    """A row for each band of each window of `length` hashes from `start`, with its `band_key`."""
    # Each permutation multiplies the hashes by an odd number.
    random = Random(0)
    rows = range(band_rows)
    slots = range(WINDOW_SHINGLES)
    factors = [
        struct(
            *(
                lit(random.getrandbits(31) | 1).cast("long").alias(f"factor{row}")
                for row in rows
            )
        )
        for _ in range(bands)
    ]
    # A slot beyond the window's end repeats its last hash, which changes no minimum.
    last = least(col("start") + length, F.size("hashes")) - 1
    held = [
        get("hashes", least(col("start") + slot, last)).alias(f"hash{slot}")
        for slot in slots
    ]
    minima = [
        least(
            *(
                (col(f"hash{slot}") * col(f"factor{row}")).bitwiseAND(_HASH_MASK)
                for slot in slots
            )
        )
        for row in rows
    ]
    return (
        # As the output of a generator, a window's hashes are fetched once and not for every band.
        windows.select("*", inline(array(struct(*held))))
        .select("*", inline(array(*factors)))
        .withColumn("band_key", xxhash64("factor0", *minima))
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _positions(count: Column, step: int = 1) -> Column:
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def _shingle_words(start: Column) -> list[Column]:
    return [col("words")[start + offset] for offset in range(SHINGLE_WORDS)]


def _shingles() -> Column:
    starts = _positions(F.size("words") - SHINGLE_WORDS + 1)
    return transform(starts, lambda start: concat_ws(" ", *_shingle_words(start)))


def _shingle_hashes() -> Column:
    starts = _positions(F.size("words") - SHINGLE_WORDS + 1)
    return transform(
        starts, lambda start: F.hash(*_shingle_words(start)).bitwiseAND(_HASH_MASK)
    )

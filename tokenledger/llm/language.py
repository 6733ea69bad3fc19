"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams in descending order of frequency. A document
is assigned the language whose profile has the smallest out-of-place distance to its own. N-grams have
one to three characters, and are taken from lowercased words padded with a space on each side.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tokenledger.llm.grams import concat_ranges
from tokenledger.llm.tables import doc_id, text_bytes
from tokenledger.llm.tasks import map_chunks, decode_utf8

UNDETERMINED = "und"

LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Profiles are collected to the driver, so their number is capped.
MAX_LANGUAGES = 2000

# An n-gram is packed into one integer, with this many bits for each code point.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_LETTER = regex.compile(r"\p{L}")

type Profiles = Mapping[str, Sequence[str]]


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> Profiles:
    """Return the `size` most frequent n-grams for each `lang`, ranking shorter n-grams first on ties.

    Rows with a null `lang` or no letters are ignored. Duplicate rows are all counted.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    profiles = (
        map_chunks(labelled, _count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", rank)
        .filter(col("place") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is hardly a language label"
        )
    return {language: list(map(_unpack_ngram, grams)) for language, grams in profiles}


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict each row's language, `lang_pred`, using only its full text.

    `score` ranges from 0 (the language has none of the document's n-grams) to 1 (all ranks match).
    Ties go to the first language by name. Null texts and texts without letters get `und` with a
    score of 0, as does every text if there are no profiles. Every input row produces one output row,
    including duplicates and null ids. No shuffle is required.
    """
    return _with_language(docs.select(doc_id(), text_bytes()), profiles, "doc_id")


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all profiles) with at least `min_score`."""
    predictions = _with_language(
        docs.select(struct("*").alias("document"), text_bytes()), profiles, "document"
    )
    allowed = sorted(set(profiles if languages is None else languages) - {UNDETERMINED})
    return predictions.filter(
        col("lang_pred").isin(allowed) & (col("score") >= min_score)
    ).select("document.*")


def _with_language(
    df: DataFrame, profiles: Profiles, passthrough_col: str
) -> DataFrame:
    return map_chunks(
        df,
        _Classifier(profiles),
        "lang_pred string, score double",
        carry=[passthrough_col],
    )


class _Classifier:
    """Computes out-of-place distances to all languages at once, using an inverted n-gram index."""

    def __init__(self, profiles: Profiles) -> None:
        self._languages = sorted(profiles)
        self._penalty = max([DOCUMENT_PROFILE_SIZE, *map(len, profiles.values())])
        entries = [
            (_pack_ngram(gram), language_id, rank)
            for language_id, language in enumerate(self._languages)
            for rank, gram in enumerate(profiles[language])
        ]
        self._grams, self._owners, self._places = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        languages, scores = zip(*map(self._nearest, decode_utf8(chunk["text"])))
        return {"lang_pred": languages, "score": scores}

    def _nearest(self, text: str) -> tuple[str, float]:
        if not self._languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(text)
        profile = grams[np.argsort(-counts, kind="stable")[:DOCUMENT_PROFILE_SIZE]]

        starts = np.searchsorted(self._grams, profile)
        match_counts = np.searchsorted(self._grams, profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        entries = concat_ranges(starts, match_counts)
        # An n-gram missing from a language incurs the full penalty, so only matches add to its score.
        match_scores = self._penalty - np.abs(self._places[entries] - doc_ranks)
        language_scores = np.bincount(
            self._owners[entries], match_scores, len(self._languages)
        )
        return self._languages[language_scores.argmax()], language_scores.max() / (
            self._penalty * len(profile)
        )


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and combining marks and maps the rest to a space."""
    code_points = np.arange(0x110000, dtype="<u4")
    table = np.full(len(code_points), _SPACE_CODE_POINT, np.int64)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    return table


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct packed n-grams in ascending order, and their counts."""
    code_points = _build_word_char_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    in_word = code_points != _SPACE_CODE_POINT
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    keep_mask = np.concatenate([in_word, in_word[:-1] | in_word[1:], in_word[1:-1]])
    return np.unique(
        np.concatenate([code_points, bigrams, trigrams]).compress(keep_mask),
        return_counts=True,
    )


def _count_by_language(chunk: pa.RecordBatch) -> dict:
    texts = defaultdict(list)
    for language, text in zip(chunk["lang"].to_pylist(), decode_utf8(chunk["text"])):
        texts[language].append(text)
    grams, counts = zip(*(_count_ngrams(" ".join(group)) for group in texts.values()))
    languages = pa.array(list(texts)).take(
        np.repeat(np.arange(len(texts)), list(map(len, grams)))
    )
    return {
        "lang": languages,
        "gram": np.concatenate(grams),
        "count": np.concatenate(counts),
    }


def _pack_ngram(gram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * i
        for i, character in enumerate(reversed(gram))
    )


def _unpack_ngram(gram: int) -> str:
    prefix, last = divmod(gram, 1 << _CODE_POINT_BITS)
    return (_unpack_ngram(prefix) if prefix else "") + chr(last)

"""Saved answers of the log API: the logs in them, and the calls that went wrong."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tokenledger.config import FetchLimits
from tokenledger.operators.skew import salted_join
from tokenledger.sources.schemas import API_LOGS, RAW_LOGS
from tokenledger.sources.scratch import materialize

# What the API says, in place of a list, when a range has no logs.
NO_RECORDS_MESSAGE = "No records found"

_RANGE_KEYS = ["from_block", "to_block"]
_PAGE_KEYS = [*_RANGE_KEYS, "page"]

_LOGS_TYPE = f"array<{API_LOGS.simpleString()}>"

# A regular answer's `result` is a list of logs. In the others it may be a text, or anything.
_LOGS_RESPONSE_SCHEMA = f"struct<status: variant, result: {_LOGS_TYPE}>"
_GENERIC_RESPONSE_SCHEMA = "struct<status: variant, result: variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each call's `body` with what it says.

    `logs` and `page_size` are set if the answer is a page of logs. `error_kind` is null if the
    call succeeded, even with nothing found, and otherwise 'no_answer', 'unreadable' or
    'api_error', the last with the API's text as `error`.
    """
    regular = col("regular")
    other = col("other")
    result = col("other.result")
    logs = coalesce(
        when(_has_status_ok(regular), regular["result"]),
        when(_has_status_ok(other), result.try_cast(_LOGS_TYPE)),
    )
    text = when(schema_of_variant(result) == "STRING", result.cast("string"))
    found_nothing = (
        result.isNull()
        | to_json(result).isin("null", "[]", '""')
        | text.contains(NO_RECORDS_MESSAGE)
    )
    error_kind = (
        when(col("body").isNull(), "no_answer")
        .when(logs.isNotNull() | (other.isNotNull() & found_nothing), None)
        .when(text.isNotNull(), "api_error")
        .otherwise("unreadable")
    )
    return _parse_bodies(responses).select(
        *(name for name in responses.columns if name != "body"),
        logs.alias("logs"),
        array_size(logs).alias("page_size"),
        error_kind.alias("error_kind"),
        when(error_kind == "api_error", text).alias("error"),
    )


def flatten_log_responses(responses: DataFrame) -> DataFrame:
    """A raw log per entry of every page, and a row with only `error_kind` and `error` per failure."""
    return flatten_parsed_responses(parse_responses(responses))


def flatten_parsed_responses(answers: DataFrame) -> DataFrame:
    """`flatten_log_responses` of answers that have been read already."""
    return answers.filter("page_size > 0 OR error_kind IS NOT NULL").select(
        inline_outer("logs").alias(*RAW_LOGS.names), "error_kind", "error"
    )


def materialize_call_outcomes(responses: DataFrame) -> DataFrame:
    """`read_answers` without the logs, stored so that the functions below parse nothing again."""
    return materialize(parse_responses(responses).drop("logs"))


def failed_calls(outcomes: DataFrame) -> DataFrame:
    """The calls that brought no usable answer, with their range and page."""
    return outcomes.filter("error_kind IS NOT NULL").select(
        "response_id", *_PAGE_KEYS, "error_kind", "error"
    )


def find_failed_log_responses(outcomes: DataFrame) -> DataFrame:
    """`failed_calls`, and whether any other call for the same page made up for each."""
    pages = outcomes.groupBy(*_PAGE_KEYS).agg(
        bool_or(col("error_kind").isNull()).alias("is_recovered")
    )
    failures = failed_calls(outcomes)
    return salted_join(failures, pages, _PAGE_KEYS).select(
        *failures.columns, "is_recovered"
    )


def drop_split_ranges(answers: DataFrame, limits: FetchLimits) -> DataFrame:
    """Of `read_answers`, leave out the ranges that hit the ceiling and were fetched again in halves."""
    ends_full = (col("page") == limits.max_pages) & (
        col("page_size") >= limits.page_size
    )
    split = (
        answers.filter(ends_full & _can_split(limits)).select(*_RANGE_KEYS).distinct()
    )
    # Once written, the ranges have a known size: when they are few, no page is shuffled.
    return answers.join(materialize(split), _RANGE_KEYS, "left_anti")


def fetch_completeness_audit(responses: DataFrame, limits: FetchLimits) -> DataFrame:
    """Whether the pages of each requested range were fetched to the end.

    Pages are read in order. A short page makes the range 'complete' and an unanswered one makes
    it 'failed'. If every page is full, the range was 'split' or, if too narrow, 'truncated'.
    """
    size = when(col("error_kind").isNull(), coalesce("page_size", lit(0)))
    page_sizes = [
        F.max(when(col("page") == page, col("size")))
        for page in range(1, limits.max_pages + 1)
    ]
    ranges = (
        parse_responses(responses)
        .withColumn("size", size)
        .groupBy(*_RANGE_KEYS)
        .agg(count("*").alias("response_count"), array(*page_sizes).alias("sizes"))
    )

    is_full = transform(
        "sizes", lambda size: coalesce(size, lit(0)) >= limits.page_size
    )
    first_not_full = array_position(is_full, False).cast("int")
    stop = col("stop")
    status = (
        when((stop == 0) & _can_split(limits), "split")
        .when(stop == 0, "truncated")
        .when(get("sizes", stop - 1).isNull(), "failed")
        .otherwise("complete")
    )
    pages_read = (
        when(stop == 0, limits.max_pages)
        .when(status == "failed", stop - 1)
        .otherwise(stop)
    )
    log_count = expr(
        "aggregate(slice(sizes, 1, pages_read), 0L, (sum, size) -> sum + size)"
    )
    return (
        ranges.withColumn("stop", first_not_full)
        .withColumn("pages_read", pages_read)
        .select(
            *_RANGE_KEYS,
            "response_count",
            "pages_read",
            log_count.alias("log_count"),
            status.alias("status"),
        )
    )


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Add the answer as `regular` if it fits the declared schema, and as `other` if it is no page.

    The second, untyped parse is several times slower, and is spared the well-formed pages. Both
    read the body inside brackets, where anything after its first JSON value is an error. Both
    end in a generator, as a filter is not pushed below one and so cannot repeat the parse.
    """
    typed = from_json(
        concat(lit('{"answers": ['), "body", lit("]}")),
        f"answers array<{_LOGS_RESPONSE_SCHEMA}>, misfit string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    is_page = _has_status_ok(col("regular")) & col("regular.result").isNotNull()
    untyped = try_parse_json(concat(lit("["), "body", lit("]"))).try_cast(
        f"array<{_GENERIC_RESPONSE_SCHEMA}>"
    )
    return (
        responses.withColumn("typed", typed)
        .withColumn(
            "regular",
            _explode_if_single(expr("if(typed.misfit IS NULL, typed.answers, NULL)")),
        )
        .withColumn("untyped", when(is_page, None).otherwise(untyped))
        .withColumn("other", _explode_if_single(col("untyped")))
    )


def _explode_if_single(answers: Column) -> Column:
    return explode_outer(when(array_size(answers) == 1, answers))


def _has_status_ok(answer: Column) -> Column:
    """Whether the status is the text "1"; the number 1 is not."""
    return to_json(answer["status"]) == '"1"'


def _can_split(limits: FetchLimits) -> Column:
    return col("to_block") - col("from_block") + 1 > limits.min_blocks

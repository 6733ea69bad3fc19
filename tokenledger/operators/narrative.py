"""Generate the weekly narrative report.

The text is rendered from the snapshot using fixed templates and rules, so the report is
deterministic and only contains numbers derived from the data.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    desc,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from tokenledger.operators.concentration import display_name
from tokenledger.operators.frames import join_summaries
from tokenledger.operators.reports import REPORT_ADDRESS_PREFIX_LENGTH

# Markdown template per section. {column} inserts a metric or its label, {column:2} formats a number
# with two decimal places, and {column:2%} also appends a percent sign.
SECTION_TEMPLATES = {
    "Summary": (
        "As of {activity_date}, **{running_total_supply:0} tokens** are in circulation and "
        "{active_holders:0} wallets hold a balance. Supply is {supply_trend}, use is {usage} and "
        "ownership is {ownership}."
    ),
    "Supply": (
        "- Supply stood at **{running_total_supply:0}** on {supply_date}. Its change over the "
        "last seven days with a mint or a burn was {supply_growth_wow_pct:2%}.\n"
        "- Over those days {minted_7d:0} tokens were minted and {burned_7d:0} burned, a mean net "
        "change of {rolling_7d_avg_net_change:0} a day."
    ),
    "Activity": (
        "- An average day of the last seven saw **{avg_tx_count_7d:0} transfers** worth "
        "{avg_volume_7d:0} tokens, from {avg_senders_7d:0} senders to {avg_receivers_7d:0} "
        "receivers.\n"
        "- Mean velocity, the part of the supply that moves in a day, was {avg_velocity_7d:4}.\n"
        "- The latest day had {total_tx_count:0} transfers of {avg_transfer_size:0} tokens on "
        "average; its volume {latest_volume}."
    ),
    "Concentration": (
        "- The ten largest holders own **{top10_share:1%}** of all balances and the fifty largest "
        "{top50_share:1%}.\n"
        "- The Herfindahl-Hirschman index is {hhi:0} out of 10,000: ownership is {ownership}.\n"
        "- Among the fifty largest, the Gini coefficient is {gini_top50:3}: {inequality}.\n\n"
        "Largest holders:\n\n{holder_list}"
    ),
    "Compliance": (
        "- {latest_week}\n"
        "- **{count_100k:0} transfers** in the whole ledger reached the reporting threshold of "
        "100,000 tokens.\n"
        "- Of these, {count_1m:0} reached one million and {count_10m:0} ten million."
    ),
    "Outlook": (
        "- At the recent pace of issuance, supply would be about {projected_supply:0} tokens "
        "after seven more supply days.\n"
        "- {supply_advice}\n"
        "- {holder_advice}\n"
        "- {compliance_advice}"
    ),
}

# Rules that map metrics to text labels. The first matching condition is used.
METRIC_LABEL_RULES = {
    "supply_trend": {
        "supply_growth_wow_pct >= 0.5": "growing",
        "supply_growth_wow_pct <= -0.5": "shrinking",
        "supply_growth_wow_pct IS NOT NULL": "steady",
        "true": "too new to show a trend",
    },
    "usage": {
        "avg_velocity_7d >= 0.25": "heavy",
        "avg_velocity_7d >= 0.02": "moderate",
        "avg_velocity_7d IS NOT NULL": "light",
        "true": "not measured",
    },
    # Standard Herfindahl-Hirschman index thresholds. Below them, a single holder can still own 38%.
    "ownership": {
        "active_holders = 0": "not measured",
        "hhi > 2500": "highly concentrated",
        "hhi >= 1500": "moderately concentrated",
        "largest_share >= 25": "dominated by one holder, with a quarter or more of all balances",
        "largest_share >= 10": "widely spread, though one holder has a tenth or more",
        "true": "widely spread, with no holder at a tenth",
    },
    "inequality": {
        "active_holders < 2": "there are too few to compare",
        "gini_top50 >= 0.6": "a few of them dwarf the rest",
        "gini_top50 >= 0.3": "their sizes differ markedly",
        "true": "they are of similar size",
    },
    "latest_volume": {
        "total_volume IS NULL OR coalesce(avg_volume_7d, 0) <= 0": "cannot be compared with the week's",
        "total_volume > 1.25 * avg_volume_7d": "was well above the week's mean",
        "total_volume < 0.75 * avg_volume_7d": "was well below the week's mean",
        "true": "was close to the week's mean",
    },
    "supply_advice": {
        "supply_date IS NULL": "Nothing has been minted or burned yet.",
        "burned_7d > minted_7d": "Redemptions exceed new issuance: watch reserve liquidity.",
        "true": "Redemptions do not exceed new issuance.",
    },
    "holder_advice": {
        "active_holders = 0": "There are no holders to watch.",
        "top10_share >= 50": "Ten wallets hold half or more: one exit could move the market.",
        "true": "No ten wallets hold half of all balances.",
    },
    "compliance_advice": {
        "spike_count > 0": "Find out what caused the latest week's spike in large transfers.",
        "count_10m > 0": "Confirm the parties to every transfer of ten million tokens or more.",
        "count_100k > 0": "Keep up the routine review of large transfers.",
        "true": "No transfer needs review for its size.",
    },
}

# One entry per sentence of the weekly summary. Each uses the template of its first matching condition.
WEEKLY_SUMMARY_TEMPLATES = (
    {
        "count_100k = 0": "In the week from {week_start}, 0 transfers reached 100,000 tokens.",
        "true": (
            "In the week from {week_start}, {count_100k} of the transfers reached 100,000 tokens, for "
            "{large_volume:0} tokens in all; {count_1m} reached one million and {count_10m} ten million."
        ),
    },
    {
        "count_change > 0": "That is {count_change} more than in the week before.",
        "count_change < 0": "That is {abs(count_change)} fewer than in the week before.",
        "count_change = 0": "That is as many as in the week before.",
        "true": "The week before has no transfers to compare with.",
    },
    {
        "spike_count > 0": "A spike was flagged on {replace(spike_dates, '|', ', ')}.",
        "true": "No spike was flagged.",
    },
)


def summarise_weeks(weekly_stats: DataFrame) -> DataFrame:
    """Add a `summary` column to the `weekly_large_transfers` output, for the report's compliance section."""
    return weekly_stats.withColumn(
        "summary", concat_ws(" ", *map(first_fitting, WEEKLY_SUMMARY_TEMPLATES))
    )


def first_fitting(wordings: Mapping[str, str]) -> Column:
    """Render the template of the first matching SQL condition."""
    return coalesce(
        *(
            when(expr(condition), _render_template(text))
            for condition, text in wordings.items()
        )
    )


def narrative_report(
    snapshot: DataFrame, top_holders: DataFrame, weekly_stats: DataFrame
) -> DataFrame:
    """Return one row per section, in order, with its `section_number`, `heading` and Markdown `body`.

    `weekly_stats` is the output of `weekly_large_transfers`. Only its latest week is reported.
    """
    latest_stats = weekly_stats.orderBy(desc("week_start")).limit(1)
    latest_summary = summarise_weeks(latest_stats).select("summary", "spike_count")
    single_line_name = trim(
        regexp_replace(display_name(REPORT_ADDRESS_PREFIX_LENGTH), r"\s+", " ")
    )
    holder_list = (
        top_holders.withColumn("name", single_line_name)
        .withColumn(
            "line",
            _render_template(
                "{balance_rank}. {name}: {balance:0} tokens ({share_pct:1%})"
            ),
        )
        .selectExpr(
            r"listagg(line, '\n') WITHIN GROUP (ORDER BY balance_rank) AS holder_list",
            "max(share_pct) AS largest_share",
        )
    )
    metric_labels = {
        name: first_fitting(rules) for name, rules in METRIC_LABEL_RULES.items()
    }
    metric_labels["latest_week"] = coalesce(
        "summary", lit("There is no week with transfers to report on.")
    )
    projected_supply = expr("running_total_supply + 7 * rolling_7d_avg_net_change")
    sections = [
        struct(
            lit(number).alias("section_number"),
            lit(heading).alias("heading"),
            _render_template(template).alias("body"),
        )
        for number, (heading, template) in enumerate(SECTION_TEMPLATES.items(), start=1)
    ]
    return (
        join_summaries(snapshot, holder_list, latest_summary)
        .withColumns({**metric_labels, "projected_supply": projected_supply})
        .select(inline(array(*sections)))
    )


def _render_template(template: str) -> Column:
    """Substitute column values for the template's placeholders, rendering nulls as 'n/a'."""
    parts = []
    for text, column, format_spec, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            number_expr = (
                f"format_number({column}, {format_spec[:1]}) || '{format_spec[1:]}'"
            )
            parts.append(
                expr(
                    f"coalesce(string({number_expr if format_spec else column}), 'n/a')"
                )
            )
    return concat(*parts)

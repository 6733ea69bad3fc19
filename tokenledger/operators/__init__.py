"""DataFrame transformations.

Parameters are named after the dataset they expect:

- `raw`, `responses`, `blocks`, `decoded`, `refetched`, `opening`, `labels`: input tables, as
  declared in `tokenledger.sources.schemas`
- `transfers`: the output of `staging.stage_transfers`
- `summary`: the output of `activity.daily_type_summary`
- `supply`: the output of `supply.running_supply`
- `activity`: the output of `wallets.wallet_activity`
- `holders`: the output of `concentration.positive_holders`
- `concentration`: the output of `concentration.wallet_concentration`
- `large`: the output of `compliance.large_transactions`

The operators behind the nine models also accept multi-token input; see `functions.units`.
"""

"""Generators for a small test ledger with a high rate of edge cases and invalid records.

All data is synthetic, including the deliberately corrupted logs and API responses.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import (
    FIRST_BLOCK,
    START,
    address,
    raw_log,
    make_refetch,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS

HUB_WALLET = address(0xABC)
WALLETS = [address(0xA0 + n) for n in range(70)] + [
    "",
    "0xab",
    f" {HUB_WALLET}",
    "0x" + "é" * 40,
]

# Boundary values for every threshold, with enough duplicates to produce ties.
AMOUNTS = [
    *(
        "-5",
        "0",
        "0.000001",
        "1",
        "1",
        "999.999999",
        "1000",
        "9999.999999",
        "10000",
        "40000",
    ),
    *(
        "40000",
        "98999.999999",
        "99000",
        "99999.999999",
        "100000",
        "100000",
        "100500",
        "990000",
    ),
    *("1000000", "9999999.999999", "10000000", "123456789012.345678"),
]
DAYS = [
    -20362,
    -8,
    -1,
    0,
    0,
    1,
    2,
    4,
    5,
    6,
    30,
    31,
    74,
    75,
    76,
    140,
    150,
    158,
    164,
    165,
    170,
]
SECONDS = [0, 0, 0.5, 1, 899, 900, 3599, 3600, 3600.5, 3601, 43200, 85500, 86399]

MALFORMED_HEX_VALUES = [
    *(
        None,
        "",
        "0x",
        "0X1F",
        "1f",
        "0x0",
        "0x1g",
        "0x-1",
        "-1",
        "0x1 ",
        " 0x1",
        "0x1\n",
        "0x0x1",
    ),
    *(
        "x1",
        "0x١",
        "0x" + "0" * 90 + "7",
        "0x" + "f" * 7,
        "0x1" + "0" * 7,
        "0x1" + "0" * 9,
    ),
    *(
        "0x" + "f" * 15,
        "0x" + "f" * 16,
        "0x1" + "0" * 16,
        "0x1" + "0" * 31,
        "0x" + "f" * 64,
    ),
]

MALFORMED_RESPONSE_BODIES = [
    *(None, "", " ", "null", "7", '"text"', "[]", "{}", "<html>Bad gateway</html>"),
    '[{"status":"1","result":[]}]',
    '{"status":"1","result":[]} and more',
    '{"status":"1","result":[]},{"status":"1","result":[]}',
    "{'status':'1','result':[]}",
    '{"status":"1","result":[{"address":"0x1"}',
    '{"status":1,"result":[{}]}',
    '{"result":[{}]}',
    '{"status":"0","result":[{}]}',
    '{"status":"0","result":[]}',
    '{"status":"1","result":[null,3,{}]}',
    '{"status":"1","result":[{"topics":"none","data":7},{"address":"0x2"}]}',
    '{"status":"1","result":[{"address":"0x3"}]',
    '{"status":"1","result":"[]"}',
    '{"status":"1","result":null}',
    '{"status":"1","result":{}}',
    '{"status":"0","result":7}',
    '{"status":"0","result":""}',
    '{"status":"0","result":"Sorry: No records found."}',
    '{"status":"0","result":"no records found"}',
    '{"status":"0","result":" Quota \\"daily\\" \\u2014 used up\\n"}',
]


def write_edge_case_ledger(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables and return the directory path."""
    rng = random.Random(seed)
    transfers = generate_transfers(rng, 900)
    logs = generate_raw_logs(rng, transfers[:500])
    return write_ledger(
        output_dir,
        decoded_transfers=transfers,
        refetched_transfers=generate_refetches(rng, transfers),
        raw_logs=logs,
        log_responses=_generate_api_responses(rng, logs),
        chain_blocks=_blocks(rng),
        opening_balances=generate_opening_balances(rng),
        wallet_labels=generate_labels(),
        wallet_kinds=[
            {
                "address": _randomize_case(rng, wallet),
                "kind": rng.choice(["institution", "retail", None]),
            }
            for wallet in rng.choices(WALLETS, k=80)
        ],
        transfer_feed=generate_feed(rng, transfers[:600]),
    )


def generate_transfers(rng: random.Random, num_rows: int) -> list[dict]:
    """Generate transfers with duplicates, ties and invalid values, a third of them sent by one wallet."""
    rows = []
    while len(rows) < num_rows:
        sender = (
            HUB_WALLET
            if rng.random() < 1 / 3
            else rng.choice([*WALLETS[20:], *[ZERO_ADDRESS] * 4])
        )
        receiver = rng.choice(
            [*WALLETS, *[sender, ZERO_ADDRESS] * 3, *[HUB_WALLET] * 15]
        )
        row = transfer(
            _randomize_case(rng, sender),
            _randomize_case(rng, receiver),
            rng.choice(AMOUNTS),
            rng.choice(DAYS),
            rng.choice(SECONDS),
            log_index=rng.randrange(3),
            tx_hash=f"0x{rng.randrange(num_rows):064x}",
        )
        corruptions = [
            {"tx_hash": None},
            {"tx_hash": row["tx_hash"].upper()},
            {"tx_hash": ""},
            {"is_mint": True},
            {"is_burn": True},
            {"is_mint": True, "is_burn": True},
            {"is_mint": False, "is_burn": False},
            {"block_number": 0},
            {"transfer_date": row["transfer_date"] + timedelta(days=1)},
        ]
        rows += [
            row | rng.choice(corruptions) if rng.random() < 0.2 else row
        ] * rng.choice([1, 1, 1, 1, 3])
    return rows


def generate_refetches(rng: random.Random, transfers: list[dict]) -> list[dict]:
    """Generate multiple out-of-order versions of both existing and new events."""
    events = rng.sample(transfers, 40) + generate_transfers(rng, 10)
    return [
        make_refetch(
            rng.choice([event, rng.choice(transfers)]),
            fetch_id,
            hour=rng.randrange(3),
            tx_hash=event["tx_hash"],
            log_index=event["log_index"],
            is_removed=rng.random() < 0.3,
        )
        for fetch_id, event in enumerate(rng.choices(events, k=120))
    ]


def generate_feed(rng: random.Random, transfers: list[dict]) -> list[dict]:
    """Generate deliveries around each daily cutoff, with mixed-case duplicates and look-alike addresses."""
    lookalikes = [
        f"0xbeef{i:032x}{suffix}" for i in range(9) for suffix in ("0001", "000a")
    ]
    rows = []
    for row in transfers:
        if rng.random() < 0.4:
            sender, receiver = rng.sample(
                [rng.choice([HUB_WALLET, *lookalikes[:2]]), rng.choice(lookalikes)], 2
            )
            amount = Decimal(rng.choice(["-1", "0", "0", "0.5", "1", "1.000001", "70"]))
            row = row | {
                "from_address": sender,
                "to_address": receiver,
                "amount": amount,
            }
        midnight = datetime.combine(row["transfer_date"], START.timetz())
        for seconds in rng.choices(
            [-7, 40_000.5, 89_999, 90_000, 90_000.5, 400_000], k=rng.choice([1, 1, 3])
        ):
            arrival = {
                "arrived_at": midnight + timedelta(seconds=seconds),
                "delivery_id": len(rows),
            }
            rows.append(
                row | arrival | {"to_address": _randomize_case(rng, row["to_address"])}
            )
    return rows


def generate_raw_logs(rng: random.Random, transfers: list[dict]) -> list[dict]:
    """Generate raw logs for the transfers, corrupting one field in about half of them."""
    logs = []
    for log in map(raw_log, transfers):
        signature, sender, receiver = log["topics"]
        numeric_fields = (
            "data",
            "block_number",
            "time_stamp",
            "log_index",
            "gas_price",
            "gas_used",
        )
        corrupt_values = dict.fromkeys(numeric_fields, MALFORMED_HEX_VALUES) | {
            "address": [None, address(1), log["address"].upper()],
            "topics": [
                *(
                    None,
                    [],
                    [signature],
                    [signature, sender],
                    [signature, None, receiver],
                ),
                *([None, sender, receiver], [signature.upper(), "0xab", "", sender]),
            ],
        }
        field = rng.choice(list(corrupt_values))
        logs.append(
            log | {field: rng.choice(corrupt_values[field])}
            if rng.random() < 0.5
            else log
        )
    return logs


def generate_opening_balances(rng: random.Random) -> list[dict]:
    """Generate opening balances with duplicates, nulls, negative values and wallets without transfers."""
    return [
        {
            "address": _randomize_case(rng, wallet),
            "balance": rng.choice([None, *map(Decimal, AMOUNTS)]),
        }
        for wallet in rng.choices([*WALLETS, *map(address, range(0x500, 0x530))], k=120)
    ]


def generate_labels() -> list[dict]:
    """Generate labels that are null, shared, conflicting or need CSV escaping."""
    labels = [
        None,
        "",
        "Unknown",
        "Pool",
        "Pool",
        "pool ",
        ' "A", b\\',
        "x\ny",
        "x\r\ny",
        "# é🪙",
    ]
    # A label can also equal another wallet's address.
    labels.append(WALLETS[30])
    return [
        *(
            {"address": wallet, "label": label}
            for wallet, label in zip(WALLETS, labels)
        ),
        {"address": HUB_WALLET.upper(), "label": "Zeta Exchange"},
        {"address": HUB_WALLET, "label": "Émile Exchange"},
        {"address": ZERO_ADDRESS, "label": "Issuance"},
        {"address": None, "label": "Nobody"},
        {"address": None, "label": None},
    ]


def _randomize_case(rng: random.Random, wallet: str) -> str:
    return wallet[:2] + wallet[2:].upper() if rng.random() < 0.2 else wallet


def _blocks(rng: random.Random) -> list[dict]:
    """Generate most of the transfers' blocks, some with wrong timestamps and several exactly at midnight."""
    offsets = {86400 * day + int(second) for day in DAYS[1:] for second in SECONDS}
    return [
        {
            "block_number": FIRST_BLOCK + offset,
            "block_timestamp": START
            + timedelta(seconds=offset + rng.choice([0, 0, 0, -1, 1])),
        }
        for offset in sorted(offsets)
        if rng.random() < 0.9
    ]


def _generate_api_responses(rng: random.Random, logs: list[dict]) -> list[dict]:
    """Generate valid and malformed responses, with block ranges around the minimum splittable width."""
    calls = [
        (n, n + 10, rng.choice([1, 1, 2]), body)
        for n, body in enumerate(MALFORMED_RESPONSE_BODIES)
    ]
    calls += [
        (n, n + 10, 1, _build_page_body(rng.sample(logs, 5))) for n in range(0, 60, 2)
    ]
    for from_block, to_block, pages in [
        (100, 199, range(1, 11)),
        (100, 200, range(1, 10)),
        (300, 900, [1, 3]),
    ]:
        calls += [
            (
                from_block,
                to_block,
                page,
                _build_page_body(rng.sample(logs, 3) + [{}] * 997),
            )
            for page in pages
        ]
    return [
        {
            "response_id": response_id,
            "from_block": from_block,
            "to_block": to_block,
            "page": page,
            "attempt": 1,
            "fetched_at": START,
            "body": body,
        }
        for response_id, (from_block, to_block, page, body) in enumerate(calls)
    ]


def _build_page_body(logs: list[dict]) -> str:
    result = [
        {
            name[0] + name.title().replace("_", "")[1:]: value
            for name, value in log.items()
        }
        for log in logs
    ]
    return json.dumps({"status": "1", "message": "OK", "result": result})

"""A small loyalty programme dataset with frequent edge cases and skewed keys.

All data is synthetic, including the deliberately malformed timestamps and file lines.
One customer has a third of the transactions, one transaction a third of the lines, and so on.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import make_line, make_transaction

HOT_CUSTOMER = 7

EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "no date",
    "2025-6-7",
    "2025-06",
    "07/06/2025 09:15",
    "2025-02-30",
    "2025-13-01 10:00:00",
    "0000-01-01 00:00:00",
    " 2025-06-20 10:00:00",
    "２０２５-06-20",
    "2025-06-20 99:00:00",
    "2025-06-21 24:00:00",
    "2025-06-22 10:00:60",
    "2025-06-23 09h15",
    "2025-06-24T",
    "2025-06-25\n",
    "2025-06-26 7:01:02",
    "2025-06-26 10:11+03:00",
    "2025-06-27",
    "2025-06-27   ",
    "2025-06-28 12:59",
    "2025-06-28T18:59:59.999Z",
    "2025-06-29 23:59:59-03:00",
    "2025-06-30 23:59:59.999999",
    "2025-07-01 00:00:00",
    "2025-03-09 02:30:00",
    "2024-11-03 01:30:00",
    "2023-12-31 23:59:59",
    "1969-12-31 23:59:30",
    "1582-10-10 12:00:00",
    "2999-01-01 00:00:00",
)

PRODUCTS = [
    ("1", "Chat", 'say "hi";\r\nor\\not\r', "conversa"),
    ("2", "chat", "", "conversa"),
    ("3", "Chat ", " padded ", "conversa"),
    ("4", "Chat", "\\N", "estudo"),
    ("5", None, None, "interacao"),
    ("6", "Stamp", "#\ttab\n", "assiduidade"),
    ("7", "Stamp", '"', "assiduidade"),
    ("8", "Gift", "null", None),
    ("9", "Come back", "\\", "retorno"),
    ("10", "Come back 🎈", "\x00", "retorno"),
    ("11", "Poção", "long " * 5000, "item_pocao"),
    ("12", "Poção", '""', "item_pocao"),
    ("13", "Ａxe", ";", "item_lamina"),
    ("14", "🗡", " ", "item_lamina"),
    ("15", None, None, "item_"),
    ("16", "Not an item", None, "itemXarco"),
    ("17", "Nor this", None, "Item_arco"),
]

_POINTS = (1, 1, 1, 2, 5, 10, 50, -5, -10, -20, -60, 0, None)
_SYSTEMS = ("twitch", "twitch", "twitch", "cursos", "Twitch", "twitch ", "", None)
_FLAGS = (0, 0, 1, 1, None, 2)
_PRODUCT_IDS = (
    *(row[0] for row in PRODUCTS),
    "1",
    "1",
    "6",
    "6",
    "",
    None,
    "01",
    "1 ",
    "99",
)
_VALUES = (1.0, 1.0, 2.5, -5.0, 0.999, None, math.nan, math.inf, 1e308)
_CUSTOMERS = (*range(-2, 40), None)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = Random(seed)
    transactions = [_random_transaction(rng, row_id) for row_id in range(1500)]
    duplicate_values = (HOT_CUSTOMER, -30, "2025-06-10 10:00")
    transactions += [
        make_transaction(row_id, *duplicate_values) for row_id in range(2000, 2150)
    ]
    transactions += [
        make_transaction(2200, 41, None, None),
        make_transaction(2201, 42, 2**40, "2025-06-03"),
    ]
    transactions += [make_transaction(2202, 43, -(2**40), "2025-06-02 23:59:59")]
    transaction_ids = (*range(1500), *(5,) * 900, *(None,) * 60, 9000, 9001, 2201)
    lines = [
        (row_id, rng.choice(transaction_ids), *_random_line(rng))
        for row_id in range(2700)
    ]
    for row_id, (customer_id, timestamp, product_id) in enumerate(
        _generate_group_redemptions(rng), start=3000
    ):
        transactions.append(make_transaction(row_id, customer_id, -10, timestamp))
        lines.append(make_line(row_id, row_id, product_id, 1, -10.0))
    rng.shuffle(transactions)
    return {
        "transactions": transactions,
        "lines": lines,
        "customers": [
            _random_customer(rng, row_id) for row_id in range(50) if row_id % 9
        ],
        "products": PRODUCTS,
        "changes": _with_duplicates(
            rng, [_random_change(rng, row_id) for row_id in range(-5, 400)]
        ),
        "deliveries": _with_duplicates(
            rng,
            [
                (n, *_random_customer(rng, _choose_skewed_key(rng, range(30, 60))))
                for n in range(-5, 200)
            ],
        ),
        "file_lines": [
            (n, f"batch-{n // 100}.csv", _random_file_line(rng)) for n in range(300)
        ],
    }


def _choose_skewed_key(rng: Random, other_keys):
    return HOT_CUSTOMER if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_timestamp(rng: Random) -> str | None:
    draw = rng.random()
    if draw < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if draw < 0.35:
        return str(datetime(2025, 6, 15) + timedelta(seconds=rng.randint(-90, 90)))
    day = date(2025, 7, 5) - timedelta(days=rng.randrange(70 if draw < 0.7 else 600))
    return (
        f"{day} {rng.randrange(24):02d}:{rng.choice((0, 30)):02d}:0{rng.randrange(2)}"
    )


def _random_transaction(rng: Random, transaction_id: int) -> tuple:
    values = (rng.choice(_POINTS), _random_timestamp(rng), rng.choice(_SYSTEMS))
    return (transaction_id, _choose_skewed_key(rng, _CUSTOMERS), *values)


def _random_line(rng: Random) -> tuple:
    quantity = rng.choice((1, 1, 1, 2, 0, None))
    value = rng.choice(_VALUES)
    return (rng.choice(_PRODUCT_IDS), 2 if value == 1e308 else quantity, value)


def _random_customer(rng: Random, customer_id: int) -> tuple:
    flags = (rng.choice(_FLAGS), rng.choice(_FLAGS), 0, 0, rng.choice((0, 0, 0, None)))
    return (
        customer_id,
        rng.choice(_POINTS),
        _random_timestamp(rng),
        _random_timestamp(rng),
        *flags,
    )


def _random_change(rng: Random, sequence_number: int) -> tuple:
    logged_at = datetime(2025, 7, 1) + timedelta(
        milliseconds=rng.randrange(3 * 86_400_000)
    )
    transaction_id = _choose_skewed_key(
        rng, (*range(120), *range(9000, 9060), 2200, 2201, 2202)
    )
    operation = rng.choice("IIIUUDDX")
    if operation == "D":
        return (
            sequence_number,
            operation,
            logged_at,
            transaction_id,
            None,
            None,
            None,
            None,
            None,
        )
    lines = rng.choice(
        (None, [], [None], [_random_line(rng)], [_random_line(rng) for _ in range(3)])
    )
    return (
        sequence_number,
        operation,
        logged_at,
        *_random_transaction(rng, transaction_id),
        lines,
    )


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _generate_group_redemptions(rng: Random):
    """Yield simultaneous redemptions by large customer groups and by a chain of customer pairs."""
    for day in range(1, 5):
        for customer_id in rng.sample(range(100, 170), 55):
            yield customer_id, f"2025-03-0{day} 20:00:00", "11"
    for customer_id in range(165, 185):
        for day in rng.sample(range(10, 20), rng.choice((1, 2, 2, 2, 3))):
            timestamp = f"2025-04-{day} 08:{customer_id - 160:02d}"
            yield from (
                (member, timestamp, "13") for member in (customer_id, customer_id + 1)
            )


def _random_file_line(rng: Random) -> str | None:
    numbers = (
        "5",
        "007",
        "-0",
        "",
        "+5",
        " 5",
        "5\n",
        "1.0",
        "٥",
        "-",
        str(2**63),
        str(-(2**63)),
    )
    headers = ("idtransacao", "idtransacao;a;b;c;d", "IdTransacao;1;1;;")
    return rng.choice(
        (
            *[f"{rng.randrange(1490, 1520)};3;10;{_random_timestamp(rng) or ''};twitch"]
            * 2,
            *["8000;3;10;2025-01-01;twitch"] * 3,
            f"{rng.choice(numbers)};;;;",
            f"8001;{rng.choice(numbers)};{rng.choice(numbers)};x;y",
            rng.choice((None, "", " ", *headers)),
            rng.choice(("1,2,3,4,5", "1;2;3;4", "1;2;3;4;5;", ";;;;", '"1";2;3;4;5')),
        )
    )

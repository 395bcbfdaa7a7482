"""A small bank dataset with a high proportion of edge cases.

All names, national IDs, phone numbers and account numbers are synthetic test data, and the
malformed strings are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    "Ana",
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "Жарко",
    "#1",
    "null",
]
DAYS = [
    date(1900, 1, 1),
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2011, 12, 30),
    date(2022, 3, 31),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 31),
    date(2023, 2, 28),
    date(2023, 5, 11),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 5, 14),
    date(2024, 5, 15),
    date(2024, 6, 14),
    date(2024, 6, 30),
    date(2024, 10, 2),
    date(2024, 12, 31),
    date(2029, 12, 31),
    date(2030, 1, 1),
]
TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 6),
    datetime(2023, 3, 12, 1, 55),
    datetime(2023, 3, 12, 2, 50),
    datetime(2023, 11, 5, 1, 50),
    datetime(2024, 2, 5, 23, 50),
    datetime(2024, 6, 14, 11, 50),
    datetime(2024, 12, 31, 17, 50),
]
DELAYS = [
    timedelta(0),
    timedelta(minutes=10),
    timedelta(minutes=20),
    timedelta(minutes=30, microseconds=1),
]
AMOUNTS = [None, "0", "-50", "-50", "-20.01", "-100", "50", "100", "0.01", "120.35"]
LARGE_AMOUNTS = ["9999999.99", "-10000000", "123456789012.34", "-123456789012.34"]
# Exceeds double precision but fits the fact tables' decimal precision.
EXTREME_AMOUNT = Decimal("1234567890123456.71")
LIMITS = [None, "0", "100", "100", "500.005", "-120"]
EXTRACT_DATES = [
    date(2022, 3, 31),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 1, 31),
    date(2024, 6, 1),
]
CHANNELS = ["ATM", "ATM", "Branch", "atm", "ATM ", None]
UNKNOWN = 987_654


def generate_edge_case_tables(
    seed: int, num_postings: int = 1_500
) -> dict[str, list[tuple]]:
    """Generate tables with nulls, orphan foreign keys, duplicates, and boundary dates and lengths.

    The data is skewed: one account has about a third of the rows.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.93 else pick(edge_cases)

    def text(max_length: int):
        return maybe_replace(
            pick(TEXTS)[:max_length], None, "😀" * max_length, "x" * max_length + " "
        )

    def pick_fk(ids):
        return maybe_replace(pick(ids), None, UNKNOWN)

    def pick_amount(values):
        value = pick(values)
        return None if value is None else Decimal(value)

    def identifier():
        number = rng.randrange(45)
        return maybe_replace(
            pick([f"{number}", f"+({number}) x", f"0{number}"]),
            None,
            "n/a",
            "000",
            "٤٢",
            "1" * 21,
        )

    def is_active(customer_id: int):
        return maybe_replace(customer_id % 3 > 0, None)

    def account_number():
        return maybe_replace(
            pick(["A-1", "a-1", "A-1 ", "B-2", None]), "", "9" * 20, "9" * 21
        )

    cities, currencies, employees, customers = (
        list(range(1, size)) for size in (6, 5, 9, 40)
    )
    locations = [*range(1, 12), 32_767, 32_768]
    accounts = [1, -7, 2**31 - 1, 2**31, 2**62, *range(10, 60)]
    account_fks = [*accounts[:45], UNKNOWN, UNKNOWN + 1]

    ledger = [
        (
            (
                1
                if rng.random() < 1 / 3
                else pick(
                    account_fks[: rng.randint(1, len(account_fks))] + account_fks[-2:]
                )
            ),
            pick(DAYS),
            pick_amount(LARGE_AMOUNTS if rng.random() < 0.01 else AMOUNTS),
            pick_fk(employees[:3]),
            pick_fk(locations),
            pick(TIMESTAMPS) + pick(DELAYS),
        )
        for _ in range(num_postings)
    ]
    ledger += [
        (*row[:5], row[5] + pick(DELAYS))
        for row in ledger[: num_postings // 5]
        for _ in range(2)
    ]
    ledger += [
        (59, DAYS[5], sign * EXTREME_AMOUNT, 1, 1, TIMESTAMPS[0])
        for sign in (1, -1)
        for _ in range(7)
    ]
    ledger += [(58, day, None, 1, 1, pick(TIMESTAMPS)) for day in DAYS[::4]]

    # Use sparse surrogate keys so that an account's versions span several blocks.
    surrogate_keys = rng.sample(range(-5, 9_000_000), 150)
    extracts = [
        (account, day, account_number(), pick_amount(LIMITS))
        for account in account_fks[:-1]
        for day in EXTRACT_DATES
        if rng.random() < 0.7
    ]
    tables = {
        "ledger": ledger,
        "account": [(1, "HOT", Decimal(100), 1, 1, 1)]
        + [
            (
                i,
                account_number(),
                pick_amount(LIMITS),
                pick_fk(customers[:30]),
                pick_fk(currencies),
                pick_fk(employees),
            )
            for i in accounts[1:]
        ],
        "customer": [(1, "Ana", "Hot", "F", "1", None, "1", True, 1)]
        + [
            (
                i,
                text(100),
                text(100),
                text(1),
                identifier(),
                pick(DAYS),
                identifier(),
                is_active(i),
                pick_fk(cities),
            )
            for i in customers[1:]
        ],
        "employee": [(1, "Ana", "Hot", None, "Teller", None, "M", "F", None, 1)]
        + [
            (
                i,
                text(100),
                text(100),
                identifier(),
                text(50),
                pick(DAYS),
                text(1),
                text(1),
                None,
                pick_fk(cities),
            )
            for i in employees[1:]
        ],
        "currency": [(1, "007", "One", "ONE", None), (5, "123456", "Long", None, None)]
        + [(i, text(5), text(100), text(20), text(100)) for i in currencies[1:]],
        "city": [(1, "First", "North", 5, "E")]
        + [(i, text(100), text(100), None, text(1)) for i in cities[1:]],
        "location": [
            (i, maybe_replace(i % len(CHANNELS), None, UNKNOWN)) for i in locations
        ],
        "location_type": list(enumerate(CHANNELS)),
        "account_extract": extracts
        + [row for row in extracts if row[1] == EXTRACT_DATES[1]][:3],
        "stored_dim_account": [
            (
                key,
                1 if rng.random() < 1 / 3 else pick(account_fks[8:-1]),
                account_number(),
                pick_amount(LIMITS),
            )
            for key in surrogate_keys
        ],
    }

    # The stored dimensions have missing, duplicate and constraint-violating members.
    def build_dim(members: list[tuple]) -> list[tuple]:
        retained_rows = [row for row in members if row[0] % 4 != 3]
        return [
            (1_000 - 7 * index, *row)
            for index, row in enumerate(retained_rows + retained_rows[:2])
        ]

    city = ("Stored", "North", None, "E")
    dimensions = {
        "stored_dim_customer": build_dim(
            [(*row[:6], text(100), *row[6:8], *city) for row in tables["customer"]]
        ),
        "stored_dim_currency": build_dim(tables["currency"]),
        "stored_dim_employee": build_dim(
            [(*row[:9], *city) for row in tables["employee"]]
        ),
    }
    facts = [
        (
            fact_key,
            *(pick_fk([row[0] for row in rows]) for rows in dimensions.values()),
            maybe_replace(pick(surrogate_keys), -UNKNOWN),
            pick(DAYS),
            pick_amount(AMOUNTS),
            *(
                1,
                Decimal(5),
                maybe_replace(2, None),
                Decimal(-7),
                0,
                maybe_replace(Decimal(0), None),
            ),
        )
        for fact_key in rng.sample(range(-3, 2**40), 400)
    ]
    return tables | dimensions | {"stored_fact_account": facts}

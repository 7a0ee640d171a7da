"""A seeded random ledger full of edge cases. Its text is synthetic and partly malformed by design.

Only required columns and unique ids are guaranteed. It has dangling foreign keys, cyclic and deep
hierarchies, tied values, ids beyond double precision, and a skewed key with a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

from cashloom import schemas
from tests.support import rows

LARGE_ID = 2**60
USER_IDS = [7, 1, 2, 3, 5, 8, 13, 21, 34, LARGE_ID + 1, LARGE_ID + 2]
IDLE_USER_IDS = [55, 89]
CATEGORY_IDS = [*range(10, 130), LARGE_ID + 1, LARGE_ID + 2]
USED_CATEGORY_IDS = [*CATEGORY_IDS[::4], LARGE_ID + 2]
TRANSACTION_IDS = [*range(1, 1800, 2), *range(LARGE_ID, LARGE_ID + 30)]
UNKNOWN_ID = 999_999

AMOUNTS = [
    "9.99",
    "0.01",
    "20.00",
    "120.50",
    "5000.00",
    "5500.00",
    "7000.25",
    "9999999999.99",
]
NAMES = ["Café", "cafe", "CAFÉ", "cafe ", "Rent", "Niño", "nino", "Чай", "家賃", "🧾"]
NOTES = [
    "Corner shop",
    " corner SHOP ",
    None,
    "",
    " ",
    "NULL",
    'a "b"\tc\r\nd',
    "\\N",
    "🧾" * 255,
]
TYPES = ["INCOME", "Expense", "income ", "transfer", "", None]
FLAGS = ["true", "1", "", "TRUE ", None]
AMOUNT_TEXTS = [
    *(
        "0.004",
        "0.005",
        "-0.005",
        "-0.00",
        "+7",
        "007.10",
        "9999999999.994",
        "9999999999.995",
    ),
    *(
        "1" * 60,
        "-" + "1" * 60,
        "0." + "0" * 60 + "1",
        "0" * 60 + "1.5",
        "2." + "9" * 60,
    ),
    *("1e3", "1,000", " 5", "5\n", ".5", "5.", "٣", "NaN", "", None),
]
TIME_TEXTS = [
    *(
        "2024-02-29",
        "2025-02-29",
        "0000-00-00",
        "0000-01-01",
        "2025-00-10",
        "2025-04-31",
    ),
    *(
        "2025",
        "2025-1-5",
        "2025-01-05T10:00:00",
        "2025-01-05 24:00:00",
        "2025-01-05 23:59:60",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "2025-01-05\n",
        "default",
        "",
        None,
    ),
]
# The first timestamp falls in a DST gap in the test time zone.
EDGE_TIMES = [
    *(
        "2024-09-08 00:00:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-06-01 00:00:00",
    ),
    *("2025-06-30 00:00:00", "2025-06-30 23:59:59.999999", "2025-07-01 00:00:00"),
]


class RandomDataGenerator(random.Random):
    def skewed(self, options):
        """Return the first option with probability 1/3, otherwise sample uniformly."""
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def reference(self, ids):
        return self.mostly(self.skewed(ids), [None, UNKNOWN_ID, 500, 501])

    def day(self):
        return date(2024, 5, 1) + timedelta(days=self.randrange(460))

    def moment(self):
        timestamp = f"{self.day()} {self.choice(['00:00:00', '12:30:00', '23:59:59'])}"
        return datetime.fromisoformat(self.mostly(timestamp, EDGE_TIMES))

    def time_text(self):
        return self.mostly(
            self.choice(["DEFAULT", f"{self.day()} 08:00:00"]), TIME_TEXTS
        )

    def flag_text(self):
        return self.mostly(self.choice(["TRUE", "FALSE", "DEFAULT"]), FLAGS)

    def with_repeats(self, records):
        with_duplicates = records + [
            self.skewed(records) for _ in range(len(records) // 3)
        ]
        return self.sample(with_duplicates, len(with_duplicates))


def tables(seed=11):
    dice = RandomDataGenerator(seed)
    transactions = [_generate_transaction(dice, txn_id) for txn_id in TRANSACTION_IDS]

    def generate_rows(row_factory, count):
        return [row_factory(dice, index * 3) for index in range(1, count + 1)]

    return {
        schemas.USERS: [
            rows.user(user_id, registration_date=dice.moment())
            for user_id in USER_IDS + IDLE_USER_IDS
        ],
        schemas.CATEGORIES: _generate_categories(dice),
        schemas.TRANSACTIONS: transactions,
        schemas.AUDIT_LOG: [
            *map(rows.logged_insert, transactions[5:]),
            *generate_rows(_generate_audit_entry, 400),
        ],
        schemas.TRANSACTION_CHANGES: dice.with_repeats(
            generate_rows(_generate_change, 500)
        ),
        schemas.CATEGORY_CHANGES: dice.with_repeats(
            generate_rows(_generate_category_change, 120)
        ),
        schemas.INCOMING_USERS: generate_rows(_generate_user_line, 200),
        schemas.INCOMING_CATEGORIES: generate_rows(_generate_category_line, 300),
        schemas.INCOMING_TRANSACTIONS: generate_rows(_generate_transaction_line, 400)
        + _generate_edge_case_lines(),
        schemas.REPORT_REQUESTS: dice.with_repeats(
            generate_rows(_generate_report_request, 150)
        ),
        schemas.DELETE_REQUESTS: dice.with_repeats(
            generate_rows(_generate_delete_request, 120)
        ),
    }


def _get_category_type(category_id):
    return "income" if (category_id or 0) % 3 == 0 else "expense"


def _generate_categories(dice):
    deep_chain = {child: parent for parent, child in pairwise(range(10, 50))}
    long_cycle = dict(pairwise([*range(50, 69), 50]))
    edge_cases = {
        70: 70,
        71: 70,
        72: 73,
        73: 72,
        75: 55,
        76: 75,
        77: UNKNOWN_ID,
        LARGE_ID + 2: LARGE_ID + 1,
    }
    wide_tree = {child: dice.skewed(range(80, child)) for child in range(81, 110)}
    parent_ids = deep_chain | long_cycle | edge_cases | wide_tree
    return [
        rows.category(
            category_id,
            dice.skewed([*USER_IDS, UNKNOWN_ID]),
            "transfer" if category_id in (14, 15) else _get_category_type(category_id),
            name=dice.choice([*NAMES, f"Name {category_id}"]),
            parent_category_id=parent_ids.get(category_id),
        )
        for category_id in CATEGORY_IDS
    ]


def _generate_transaction(dice, number):
    category_id = dice.skewed([*USED_CATEGORY_IDS, UNKNOWN_ID])
    return rows.transaction(
        number,
        category_id,
        dice.skewed(AMOUNTS),
        dice.moment(),
        user_id=dice.skewed([*USER_IDS, UNKNOWN_ID]),
        type=dice.mostly(
            _get_category_type(category_id), ["income", "expense", "transfer"]
        ),
        description=dice.skewed(NOTES),
        created_at=dice.moment(),
    )


def _generate_audit_entry(dice, number):
    return {
        "audit_id": 2 * LARGE_ID + number,
        "transaction_id": dice.skewed(range(1, 80)),
        "user_id": dice.skewed([*USER_IDS, UNKNOWN_ID]),
        "action_type": dice.choice(schemas.ACTIONS),
        "old_amount": dice.choice([None, *AMOUNTS[:2]]),
        "new_amount": dice.choice([None, *AMOUNTS[:2]]),
        "old_category_id": dice.choice([None, 10, 12]),
        "new_category_id": dice.choice([None, 10, 14, UNKNOWN_ID]),
        "action_timestamp": dice.moment(),
        "changed_by": dice.choice(["clerk", "Clerk", ""]),
    }


def _generate_change(dice, seq):
    category_id = dice.reference([10, 12])
    return rows.change(
        seq,
        dice.mostly(
            dice.skewed(["UPDATE", *schemas.ACTIONS]), ["insert", "Delete", "MERGE", ""]
        ),
        dice.skewed([*range(1, 60), LARGE_ID, LARGE_ID + 1]),
        user_id=dice.reference(USER_IDS[:2]),
        category_id=category_id,
        amount=dice.mostly(AMOUNTS[0], [None, "0.00", "-1.00", *AMOUNTS]),
        transaction_date=dice.mostly(EDGE_TIMES[0], [None, *EDGE_TIMES]),
        description=dice.mostly(None, ["x" * 256, *NOTES]),
        type=dice.mostly(_get_category_type(category_id), TYPES),
        changed_at=dice.moment(),
    )


def _generate_category_change(dice, seq):
    return {
        "seq": seq,
        "category_id": dice.skewed([*CATEGORY_IDS[:30], UNKNOWN_ID]),
        "parent_category_id": dice.reference(CATEGORY_IDS),
        "is_active": dice.choice([True, False, None]),
        "changed_at": dice.moment(),
    }


def _generate_user_line(dice, line_id):
    emails = [
        "@.",
        "a@b",
        "a.b@c",
        "a@\n.b",
        "",
        None,
        "USER1@example.com",
        "a@b." + "c" * 97,
    ]
    return rows.user_line(
        line_id,
        user_id=dice.mostly(None, [1, 500, 501, LARGE_ID + 50]),
        username=dice.mostly(
            f"new{line_id}", [*NAMES, "ÜSER1", "🧾" * 50, "x" * 51, None]
        ),
        email=dice.mostly(
            dice.skewed(["none@example.com", f"{line_id}@example.com"]), emails
        ),
        registration_date=dice.time_text(),
        last_login=dice.time_text(),
        is_active=dice.flag_text(),
    )


def _generate_category_line(dice, line_id):
    category_id = 498 + line_id
    return rows.category_line(
        line_id,
        category_id=dice.mostly(category_id, [None, None, 10, category_id - 3]),
        user_id=dice.reference(USER_IDS),
        name=dice.mostly(f"New {line_id}", [*NAMES, "x" * 51, None]),
        type=dice.mostly("expense", TYPES),
        parent_category_id=dice.skewed(
            [
                category_id - 3,
                category_id - 3,
                None,
                10,
                category_id,
                category_id + 3,
                UNKNOWN_ID,
            ]
        ),
        created_at=dice.time_text(),
        is_active=dice.flag_text(),
    )


def _generate_transaction_line(dice, line_id):
    category_id = dice.reference(CATEGORY_IDS)
    return rows.transaction_line(
        LARGE_ID + line_id,
        statement_id=dice.skewed(range(200)),
        user_id=dice.reference(USER_IDS),
        category_id=category_id,
        amount=dice.mostly(dice.choice(AMOUNTS), AMOUNT_TEXTS),
        transaction_date=dice.time_text(),
        description=dice.choice([*NOTES, "x" * 256]),
        type=dice.mostly(_get_category_type(category_id), TYPES),
    )


def _generate_edge_case_lines():
    """Return one otherwise valid transaction line per edge-case amount and date."""
    overrides = [{"amount": text} for text in AMOUNT_TEXTS]
    overrides += [{"transaction_date": text} for text in TIME_TEXTS]
    return [
        rows.transaction_line(
            line_id, statement_id=1000 + line_id, category_id=12, **values
        )
        for line_id, values in enumerate(overrides)
    ]


def _generate_report_request(dice, number):
    reports = ["monthly_report", "category_totals", "balance_over_time"]
    start = dice.day()
    return rows.report_request(
        number,
        dice.mostly(
            dice.choice(reports), ["user_categories", "user_transactions", "Other"]
        ),
        dice.reference(USER_IDS + IDLE_USER_IDS),
        report_year=dice.mostly(start.year, [None, 0, 2**31 - 1]),
        report_month=dice.mostly(start.month, [None, 0, 13]),
        start_date=dice.mostly(start, [None, date(2021, 12, 30)]),
        end_date=dice.mostly(
            start + timedelta(days=dice.choice([-1, 0, 6, 45, 200])), [None]
        ),
        type=dice.mostly(dice.choice(["income", "expense", "both"]), [*TYPES, "BOTH"]),
        granularity=dice.mostly(
            dice.choice(["daily", "weekly", "monthly"]), ["Weekly", "", None]
        ),
    )


def _generate_delete_request(dice, number):
    return rows.delete_request(
        number,
        user_id=dice.choice([None, UNKNOWN_ID, *USER_IDS[:2], *IDLE_USER_IDS]),
        category_id=dice.reference(CATEGORY_IDS),
        transaction_id=dice.reference(range(1, 120)),
    )

"""Sample ledger from FIXTURES.md §2: five households whose reports can be verified by hand."""

from cashloom.schemas import AUDIT_LOG, CATEGORIES, TRANSACTIONS, USERS
from tests.support.rows import category, logged_insert, transaction, user

# Category names by user ID and type. Category IDs are assigned in this order, starting at 1.
CATEGORY_NAMES = [
    (1, "income", ["Salary", "Freelance", "Investments", "Dividends", "Bonus"]),
    (
        1,
        "expense",
        ["Housing", "Utilities", "Groceries", "Transportation", "Entertainment"],
    ),
    (1, "expense", ["Dining Out", "Healthcare", "Education", "Rent", "Electricity"]),
    (2, "income", ["Salary", "Side Hustle", "Rental"]),
    (2, "expense", ["Housing", "Food", "Transport", "Subscriptions"]),
    (3, "income", ["Paycheck", "Consulting"]),
    (3, "expense", ["Mortgage", "Car", "Insurance"]),
    (4, "income", ["Salary", "Investments", "Rent"]),
    (4, "expense", ["Housing", "Transportation", "Education", "Travel"]),
    (5, "income", ["Salary", "Freelance"]),
    (5, "expense", ["Rent", "Utilities", "Food", "Entertainment"]),
]
PARENT_IDS = {4: 3, 5: 1, 14: 6, 15: 7}

# Category ID, amount and MM-DD in 2025. Transactions belong to the category's owner; IDs start at 1.
TRANSACTION_DATA = """
    1 5000.00 01-05, 2 1200.50 01-10, 4 350.75 01-15, 1 5000.00 02-05,
    2 800.25 02-12, 5 2000.00 02-20, 1 5000.00 03-05, 2 1500.00 03-15,
    6 1500.00 01-01, 7 120.50 01-03, 8 450.75 01-05, 9 85.25 01-08, 10 65.00 01-12, 11 120.50 01-15,
    16 4500.00 01-05, 17 800.00 01-12, 18 1200.00 01-20,
    19 1200.00 01-01, 20 350.50 01-03, 21 120.75 01-08, 22 25.99 01-10,
    23 3800.00 01-07, 23 3800.00 01-21, 24 1500.00 01-15,
    25 2200.00 01-01, 26 450.00 01-05, 27 250.00 01-10,
    28 5200.00 01-05, 29 750.50 01-15, 30 1200.00 01-20,
    31 1800.00 01-01, 32 350.00 01-03, 33 450.00 01-10,
    35 4800.00 01-07, 36 1200.00 01-15,
    37 1400.00 01-01, 38 150.00 01-03, 39 450.00 01-05, 40 120.00 01-12
"""


def tables():
    category_specs = [
        (user_id, category_type, name)
        for user_id, category_type, names in CATEGORY_NAMES
        for name in names
    ]
    categories = [
        category(
            row_id,
            user_id,
            category_type,
            name=name,
            parent_category_id=PARENT_IDS.get(row_id),
        )
        for row_id, (user_id, category_type, name) in enumerate(category_specs, start=1)
    ]
    transactions = []
    for row_id, record in enumerate(TRANSACTION_DATA.split(","), start=1):
        category_id, amount, month_day = record.split()
        user_id, category_type, _ = category_specs[int(category_id) - 1]
        transactions.append(
            transaction(
                row_id,
                int(category_id),
                amount,
                f"2025-{month_day}",
                user_id=user_id,
                type=category_type,
            )
        )
    return {
        USERS: [user(row_id, is_active=row_id != 5) for row_id in range(1, 6)],
        CATEGORIES: categories,
        TRANSACTIONS: transactions,
        AUDIT_LOG: [logged_insert(txn) for txn in transactions],
    }

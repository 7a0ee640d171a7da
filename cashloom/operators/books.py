"""Tables and standard reports for selected users, without computing them for all users."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cashloom.ledger import Ledger
from cashloom.operators import views
from cashloom.operators.arguments import filter_by_users, require_choice, require_user
from cashloom.scale.joins import prefilter
from cashloom.schemas import CATEGORIES, EXPENSE, INCOME, TRANSACTIONS, USERS

# One user's id, a DataFrame of ``user_id``, or None for all users.
Users = int | DataFrame | None


def booked_by(ledger: Ledger, users: Users) -> Ledger:
    """Filter the ledger to the given users and their transactions."""
    if users is None:
        return ledger
    if not isinstance(users, DataFrame):
        require_user(ledger, users)
    filtered = ledger.with_table(USERS, filter_by_users(ledger.users, users))
    return filtered.with_table(
        TRANSACTIONS, filter_by_users(ledger.transactions, users)
    )


def owned_by(ledger: Ledger, users: Users) -> Ledger:
    """Filter the ledger to the users, their categories and all transactions in those categories."""
    if users is None:
        return ledger
    categories = filter_by_users(ledger.categories, users)
    filtered = booked_by(ledger, users).with_table(CATEGORIES, categories)
    transactions = prefilter(ledger.transactions, categories.select("category_id"))
    return filtered.with_table(TRANSACTIONS, transactions)


_PARTS: dict[
    str, tuple[Callable[[Ledger, Users], Ledger], Callable[[Ledger], DataFrame]]
] = {
    "categories": (owned_by, lambda ledger: ledger.categories),
    "category_hierarchy": (booked_by, views.category_hierarchy),
    "transactions": (booked_by, lambda ledger: ledger.transactions),
    "monthly_summary": (booked_by, views.monthly_summary),
    "top_expense_categories": (
        owned_by,
        lambda ledger: views.top_categories(ledger, EXPENSE),
    ),
    "top_income_categories": (
        owned_by,
        lambda ledger: views.top_categories(ledger, INCOME),
    ),
}
PARTS = tuple(_PARTS)


def get_book_part(ledger: Ledger, part: str, users: Users) -> DataFrame:
    """Return the users' rows of the table or report named by ``part``, one of ``PARTS``."""
    filter_ledger, build_report = _PARTS[require_choice(part, PARTS)]
    return build_report(filter_ledger(ledger, users))

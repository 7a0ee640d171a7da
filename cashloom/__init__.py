"""Reports, validation, change processing and auditing for large ledgers, on Apache Spark."""

from cashloom.errors import LedgerError
from cashloom.ledger import Ledger
from cashloom.operators.cash_flow import get_balance_over_time
from cashloom.operators.category_totals import get_category_totals
from cashloom.operators.monthly_report import generate_monthly_report
from cashloom.operators.views import register_views
from cashloom.session import build_session
from cashloom.sources.ledger_store import LedgerStore, read_ledger, write_ledger
from cashloom.sources.tables import Folders

__all__ = [
    "Folders",
    "Ledger",
    "LedgerError",
    "LedgerStore",
    "build_session",
    "generate_monthly_report",
    "get_balance_over_time",
    "get_category_totals",
    "read_ledger",
    "register_views",
    "write_ledger",
]

"""Process a batch of report requests, each with its own arguments, in a single job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom import errors
from cashloom.functions import money
from cashloom.functions.periods import GRANULARITIES, Granularity, month_index
from cashloom.ledger import Ledger
from cashloom.operators.cash_flow import cash_flow_aggregates
from cashloom.operators.category_totals import BOTH, TYPE_CHOICES
from cashloom.operators.monthly_report import largest_transactions
from cashloom.operators.views import (
    USER_MONTH,
    amount_and_count,
    select_category_labels,
)
from cashloom.scale.joins import prefilter, skew_join, union_all
from cashloom.scale.series import fill_gaps
from cashloom.scale.windows import OrderedGroups, rank_descending
from cashloom.schemas import ENTRY_TYPES, INCOME, TIME
from cashloom.sources.workspace import materialize

MONTHLY_REPORT = "monthly_report"
CATEGORY_TOTALS = "category_totals"
BALANCE_OVER_TIME = "balance_over_time"
USER_CATEGORIES = "user_categories"
USER_TRANSACTIONS = "user_transactions"
REPORTS = (
    MONTHLY_REPORT,
    CATEGORY_TOTALS,
    BALANCE_OVER_TIME,
    USER_CATEGORIES,
    USER_TRANSACTIONS,
)

# Maximum number of days covered by a time series from the legacy ledger.
COMPAT_MAX_DAYS = 1000

_CATEGORY_MONTH_KEYS = ["category_id", "type", "year", "month"]


def filter_by_report(requests_df: DataFrame, report: str) -> DataFrame:
    return requests_df.where(F.col("report") == report)


def check_requests(
    requests_df: DataFrame, users_df: DataFrame, compat: bool = False
) -> DataFrame:
    """Deduplicate and validate requests, adding ``accepted`` and ``error`` columns.

    ``type`` and ``granularity`` are lowercased. With ``compat``, granularity defaults to monthly
    and dates are optional for category totals.
    """
    granularity = F.lower("granularity")
    if compat:
        granularity = F.coalesce(granularity, F.lit("monthly"))
    known_users_df = users_df.select("user_id", F.lit(True).alias("user_known"))
    return (
        requests_df.distinct()
        .withColumns({"type": F.lower("type"), "granularity": granularity})
        .join(known_users_df, "user_id", "left")
        .select(*requests_df.columns, _first_error(compat).alias("error"))
        .withColumn("accepted", F.col("error").isNull())
    )


def _first_error(compat: bool) -> Column:
    report = F.col("report")
    entry_type = F.col("type")
    granularity = F.col("granularity")
    is_totals = report == CATEGORY_TOTALS
    is_series = report == BALANCE_OVER_TIME
    has_invalid_choice = (
        ~report.isin(*REPORTS)
        | (is_totals & ~entry_type.isin(*TYPE_CHOICES))
        | (is_series & ~granularity.isin(*GRANULARITIES))
    )
    needs_dates = is_series if compat else is_totals | is_series
    has_missing_argument = (
        (
            (report == MONTHLY_REPORT)
            & (F.isnull("report_year") | F.isnull("report_month"))
        )
        | (needs_dates & (F.isnull("start_date") | F.isnull("end_date")))
        | (is_totals & entry_type.isNull())
        | (is_series & granularity.isNull())
    )
    return (
        F.when(has_invalid_choice, errors.INVALID_CHOICE)
        .when(F.isnull("user_known"), errors.UNKNOWN_USER)
        .when(has_missing_argument, errors.MISSING_ARGUMENT)
        .when(
            (is_totals | is_series) & (F.col("start_date") > F.col("end_date")),
            errors.REVERSED_RANGE,
        )
    )


def answer_monthly_reports(ledger: Ledger, calls: DataFrame) -> DataFrame:
    """Return all four monthly report sections for each accepted request in a single DataFrame.

    Each user-month is computed once, regardless of how many requests reference it. The sections
    share a single scan of the requested months.
    """
    calls = calls.select("request_id", "user_id", "report_year", "report_month")
    calls = calls.toDF("request_id", *USER_MONTH)
    user_months_df = calls.select(USER_MONTH).distinct()
    category_months_df = skew_join(
        ledger.categories, user_months_df, ["user_id"], "inner"
    )
    category_months_df = materialize(
        category_months_df.select("user_id", "name", *_CATEGORY_MONTH_KEYS), "listed"
    )
    transactions_df = ledger.transactions_in_months(user_months_df)
    transactions_df = transactions_df.select(
        "transaction_id", "user_id", "amount", *_CATEGORY_MONTH_KEYS
    )
    filtered_df = prefilter(
        transactions_df,
        user_months_df,
        category_months_df.select("category_id", "year", "month"),
    )
    filtered_df = materialize(filtered_df, "booked")
    sections = [
        _header_section(user_months_df, filtered_df, ledger.users),
        _category_sections(category_months_df, filtered_df),
        _top_section(user_months_df, filtered_df, ledger.categories),
    ]
    ranked_df = _with_position(
        union_all(sections), [*USER_MONTH, "section"], ["amount"], "item_id"
    )
    return skew_join(calls, ranked_df, USER_MONTH, "inner").select(
        "request_id",
        "section",
        "item_id",
        "position",
        "label",
        "amount",
        "transaction_count",
        "total_income",
        "total_expense",
    )


def _header_section(
    user_months_df: DataFrame, transactions_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    totals_df = transactions_df.groupBy(USER_MONTH).agg(*money.cash_flow_totals())
    headers_df = user_months_df.join(totals_df, USER_MONTH, "left").join(
        users_df, "user_id"
    )
    return headers_df.select(
        *_item_columns(F.lit("header"), "user_id", "username"),
        money.total_or_zero(F.col("income") - F.col("expense")).alias("amount"),
        money.total_or_zero("income").alias("total_income"),
        money.total_or_zero("expense").alias("total_expense"),
    )


def _category_sections(
    category_months_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    totals_df = transactions_df.groupBy(_CATEGORY_MONTH_KEYS).agg(*amount_and_count())
    return category_months_df.join(totals_df, _CATEGORY_MONTH_KEYS, "left").select(
        *_item_columns(F.col("type"), "category_id", "name"),
        money.total_or_zero("total_amount").alias("amount"),
        money.count_or_zero("transaction_count").alias("transaction_count"),
    )


def _top_section(
    user_months_df: DataFrame, transactions_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    filtered_df = skew_join(transactions_df, user_months_df, USER_MONTH, "left_semi")
    top_df = largest_transactions(filtered_df, categories_df, USER_MONTH)
    return top_df.select(
        *_item_columns(F.lit("top"), "transaction_id", "category_name"), "amount"
    )


def _item_columns(section: Column, id_col: str, label_col: str) -> list[Column | str]:
    return [
        *USER_MONTH,
        section.alias("section"),
        F.col(id_col).alias("item_id"),
        F.col(label_col).alias("label"),
    ]


def answer_category_totals(ledger: Ledger, calls: DataFrame) -> DataFrame:
    """Return category totals per accepted request, ranked income first, then by largest total."""
    totals_df = requested_category_totals(ledger, calls)
    totals_df = totals_df.withColumn("is_income", F.col("category_type") == INCOME)
    ranked_df = _with_position(
        totals_df, ["request_id"], ["is_income", "total_amount"], "category_id"
    )
    return ranked_df.drop("is_income")


def requested_category_totals(
    ledger: Ledger, calls: DataFrame, compat: bool = False
) -> DataFrame:
    """Return the total and count for each accepted request and each of its user's categories.

    A range total is the difference between the category's running totals at the range boundaries,
    so a request needs only two rows per category, regardless of range length or transaction volume.
    With ``compat``, the range ends at the first instant of its end date, and is empty if either
    date is missing.
    """
    range_start = F.col("start_date").cast(TIME)
    range_end = F.col("end_date").cast(TIME) + F.expr(
        "INTERVAL 1 MICROSECOND" if compat else "INTERVAL 1 DAY"
    )
    has_dates = range_start.isNotNull() & range_end.isNotNull()
    boundary_structs = [
        F.struct(
            F.when(has_dates, _time_slot(timestamp)).alias("slot"),
            F.lit(sign).alias("sign"),
        )
        for timestamp, sign in ((range_start, -1), (range_end, 1))
    ]
    boundaries_df = calls.select(
        "request_id", "user_id", "type", F.inline(F.array(boundary_structs))
    )
    running_totals_df = _running_totals(
        ledger, boundaries_df.select("user_id", "slot").distinct()
    )

    includes_both_types = F.col("type") == BOTH

    def compute_range_total(metric: str) -> Column:
        running_total = F.when(includes_both_types, F.col(metric)).otherwise(
            F.col(f"matching_{metric}")
        )
        return F.sum(F.when(F.col("sign") > 0, running_total).otherwise(-running_total))

    return (
        skew_join(boundaries_df, running_totals_df, ["user_id", "slot"], "inner")
        .where(includes_both_types | (F.col("type") == F.col("category_type")))
        .groupBy(
            "request_id", "user_id", "category_id", "category_name", "category_type"
        )
        .agg(
            money.total_or_zero(compute_range_total("amount")).alias("total_amount"),
            money.count_or_zero(compute_range_total("count")).alias(
                "transaction_count"
            ),
        )
    )


def _time_slot(timestamp: Column) -> Column:
    """Bucket a timestamp into one of two daily slots: exactly midnight, or the rest of the day.

    Range boundaries never need a finer resolution.
    """
    day = timestamp.cast("date")
    return F.unix_date(day) * 2 + (timestamp > day.cast(TIME)).cast("int")


def _running_totals(ledger: Ledger, boundaries_df: DataFrame) -> DataFrame:
    """Return running totals for the user's categories before each (``user_id``, ``slot``) boundary.

    ``amount`` and ``count`` cover all transactions; the ``matching_`` columns cover only those of
    the category's type. Each category has at most a few rows per day, which bounds the size of
    its window partition.
    """
    user_ids_df = boundaries_df.select("user_id").distinct()
    categories_df = skew_join(ledger.categories, user_ids_df, ["user_id"], "left_semi")
    category_boundaries_df = skew_join(
        select_category_labels(ledger.categories), boundaries_df, ["user_id"], "inner"
    )
    slot_totals_df = (
        prefilter(ledger.transactions, categories_df.select("category_id"))
        .groupBy(
            "category_id", "type", _time_slot(F.col("transaction_date")).alias("slot")
        )
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("count"))
        .join(categories_df, "category_id", "left_semi")
    )
    running_window = Window.partitionBy("category_id").orderBy(
        "slot", F.asc_nulls_first("type")
    )
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {}
    for metric in ("amount", "count"):
        income, expense = (
            F.sum(money.amount_for_type(t, metric)).over(running_window)
            for t in ENTRY_TYPES
        )
        is_income = F.col("category_type") == INCOME
        running_totals[metric] = F.sum(metric).over(running_window)
        running_totals[f"matching_{metric}"] = F.when(is_income, income).otherwise(
            expense
        )
    timeline_df = union_all([category_boundaries_df, slot_totals_df]).withColumns(
        running_totals
    )
    return timeline_df.where(F.col("user_id").isNotNull()).drop("type")


def answer_balance_over_time(
    ledger: Ledger, calls: DataFrame, compat: bool = False
) -> DataFrame:
    """Return a gap-filled daily, weekly or monthly time series for each accepted request.

    Requests are joined to daily totals on user and month, so the join never matches days more
    than a month outside the range. ``compat`` behaves as in ``get_balance_over_time`` and also
    truncates each series to the legacy limit of ``COMPAT_MAX_DAYS``.
    """
    calls = calls.select(
        "request_id", "user_id", "granularity", "start_date", "end_date"
    )
    first_index = _by_granularity(lambda grain: grain.index("start_date"))
    last_index = _by_granularity(lambda grain: grain.index("end_date"))
    date_bounds = {"from_day": F.col("start_date"), "to_day": F.col("end_date")}
    if compat:
        legacy_end = F.date_add("start_date", COMPAT_MAX_DAYS - 1)
        calls = calls.withColumn("end_date", F.least("end_date", legacy_end))
        date_bounds = {
            "from_day": _by_granularity(
                lambda grain: grain.first_day(grain.index("start_date"))
            ),
            "to_day": _by_granularity(
                lambda grain: grain.last_day(grain.index("end_date"))
            ),
        }

    months = F.explode(F.sequence(month_index("from_day"), month_index("to_day")))
    request_months_df = calls.withColumns(date_bounds).withColumn("month", months)
    transactions_df = prefilter(ledger.transactions, calls.select("user_id"))
    daily_totals = transactions_df.groupBy(
        "user_id", F.to_date("transaction_date").alias("day")
    )
    daily_totals = daily_totals.agg(*money.cash_flow_totals()).withColumn(
        "month", month_index("day")
    )
    period_totals_df = (
        skew_join(request_months_df, daily_totals, ["user_id", "month"], "inner")
        .where(F.col("day").between(F.col("from_day"), F.col("to_day")))
        .groupBy(
            "request_id",
            _by_granularity(lambda grain: grain.index("day")).alias("index"),
        )
        .agg(*(F.sum(name).alias(name) for name in money.CASH_FLOW_COLUMNS))
    )

    sparse_df = calls.join(period_totals_df, "request_id", "left")
    index = F.col("index")
    period_start = F.col("period_start")
    period_end = F.col("period_end")
    clipped_bounds = {
        "period_start": F.greatest(
            _by_granularity(lambda grain: grain.first_day(index)), "start_date"
        ),
        "period_end": F.least(
            _by_granularity(lambda grain: grain.last_day(index)), "end_date"
        ),
    }
    dense_df = fill_gaps(
        sparse_df, ["request_id"], money.CASH_FLOW_COLUMNS, first_index, last_index
    ).withColumns(clipped_bounds)
    return dense_df.select(
        "request_id",
        "user_id",
        "granularity",
        _by_granularity(lambda grain: grain.label(period_start)).alias("period"),
        period_start,
        period_end,
        *cash_flow_aggregates(period_start, period_end, compat),
    )


def _by_granularity(build_expr: Callable[[Granularity], Column]) -> Column:
    """Evaluate ``build_expr`` for each row's requested granularity."""
    requested = F.col("granularity")
    return F.coalesce(
        *(
            F.when(requested == name, build_expr(grain))
            for name, grain in GRANULARITIES.items()
        )
    )


def _with_position(
    df: DataFrame, partition_cols: list[str], order_cols: list[str], id_col: str
) -> DataFrame:
    df = materialize(df, "answers")
    ranked_df = OrderedGroups.of(df, partition_cols, order_cols, id_col).scan(
        df, position=rank_descending()
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))

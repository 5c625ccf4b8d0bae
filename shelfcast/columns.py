"""Column names and defaults shared across the library.

*Sales* rows have ``SALES_COLUMNS``; rows for the same series and day are summed. A *series* is one
store-item pair. A *history* has one row per series and day ``ds``, with that day's units in ``y``.
A *forecast* adds ``PREDICTION_COLUMNS`` for each series and day.
"""

SALES_COLUMNS = ["date", "store", "item", "sales"]
SERIES_KEYS = ["store", "item"]
SERIES_DAY_KEYS = ["store", "item", "ds"]
PREDICTION_COLUMNS = ["yhat", "yhat_upper", "yhat_lower"]

HORIZON_DAYS = 90

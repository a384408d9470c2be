"""Shared DuckDB SQL fragments.

The SQL queries favour simplicity over scalability and deliberately hard-code their constants, so
they serve as an independent reference for validating the Spark code.
"""

IS_CANCELLATION = "page = 'Cancellation Confirmation'"
IS_PLAY = "page = 'NextSong'"
IS_BAD_PAGE = (
    "page IN ('Downgrade', 'Submit Downgrade', 'Thumbs Down', 'Roll Advert', 'Error')"
)
IS_GOOD_PAGE = "page IN ('Upgrade', 'Submit Upgrade', 'Thumbs Up', 'Add to Playlist', 'Add Friend')"
IS_HELP_PAGE = "page IN ('Help', 'About', 'Settings', 'Save Settings')"

PAGE_CATEGORY = f"""
CASE WHEN {IS_PLAY} THEN 'play' WHEN {IS_CANCELLATION} THEN 'cancellation' WHEN {IS_BAD_PAGE} THEN 'bad'
     WHEN {IS_GOOD_PAGE} THEN 'good' WHEN {IS_HELP_PAGE} THEN 'help' ELSE 'other' END"""

_COLUMNS_NAN_TO_NULL = (
    "* REPLACE (CASE WHEN NOT isnan(length) THEN length END AS length)"
)
TRAIN_LOG = f"(SELECT {_COLUMNS_NAN_TO_NULL} FROM train_log)"
SCORE_LOG = f"(SELECT {_COLUMNS_NAN_TO_NULL} FROM score_log)"
FEED = f"(SELECT {_COLUMNS_NAN_TO_NULL} FROM log_feed)"
TRAIN_EVENTS = f"(SELECT * FROM {TRAIN_LOG} WHERE user_id IS NOT NULL)"
SCORE_EVENTS = f"(SELECT * FROM {SCORE_LOG} WHERE user_id IS NOT NULL)"

AS_OF = "TIMESTAMP '2018-11-20'"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def count_page(page: str) -> str:
    """Return SQL that counts the rows for ``page``."""
    return count_where(f"page = '{page}'")


def seconds(start: str, end: str) -> str:
    """Return SQL for the fractional seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def days_between(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, floored."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def first_non_null(column: str) -> str:
    """Return SQL for the first non-null value of ``column`` in event order."""
    return f"first({column} ORDER BY ts, event_id) FILTER ({column} IS NOT NULL)"


def last_non_null(column: str) -> str:
    """Return SQL for the last non-null value of ``column`` in event order."""
    return f"last({column} ORDER BY ts, event_id) FILTER ({column} IS NOT NULL)"

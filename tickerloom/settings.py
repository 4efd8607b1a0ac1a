"""Default settings for the main dashboard, passed to operators as parameters."""

from datetime import date

# The coin whose dates define the calendar for aligned pages, and the main stock index.
ANCHOR_ASSET = "korvantis"
MAIN_INDEX = "^QZXV"

# Lookback windows for the correlation page, measured in dates common to both assets, not calendar days.
LOOKBACKS = (7, 30, 90, 365)

# Fixed asset columns of the sheets read by the front end, in display order.
COMPARISON_SHEET_ASSETS = (
    "korvantis",
    "elduvium",
    "zephrane",
    "quillon-2",
    "marrowick-network",
    "tessivar",
)
CORRELATION_SHEET_ASSETS = (
    "korvantis",
    "elduvium",
    "^QZXV",
    "^VRLT",
    "BRLQ",
    "KX-Q.ZNB",
    "OQUSD",
)

# Monitored sheets raise an alert when drawdown or daily coin supply growth exceeds these thresholds.
DRAWDOWN_ALERT_THRESHOLD = 0.8
SUPPLY_GROWTH_ALERT_THRESHOLD = 0.01

# Length of the "recent" window in calendar days, ending on the latest coin quote date.
RECENT_DAYS = 90

# Forecast models are trained on data known before this date and evaluated from this date onward.
TRAINING_CUTOFF = date(2023, 10, 1)

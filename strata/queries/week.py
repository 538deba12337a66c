"""Reference timestamps, in UTC, for the week covered by the shop's export and change logs."""

from datetime import date, datetime

SHOP_OPENED = date(2025, 1, 1)

# The tables were exported at EXPORTED_AT, and the change logs end at WEEK_END.
EXPORTED_AT = datetime(2026, 3, 28)
MIDWEEK = datetime(2026, 4, 1)
WEEK_END = datetime(2026, 4, 4)

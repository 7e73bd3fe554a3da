"""Default parameters of the warehouse load.

These are the warehouse's standard values; every one of them can be overridden by the caller.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2026, 9, 30)
CALENDAR_START = dt.date(2020, 1, 1)

# Text that stands for a missing value in the extracts (compared ignoring case and trailing spaces).
NULL_MARKER = "NULL"

# Labels of the four fixed statuses, by status id.
STATUS_LABELS = {1: "unqualified", 2: "qualified", 3: "closed", 4: "open"}
STATUS_TYPES = {1: "Lead", 2: "Lead", 3: "Deal", 4: "Deal"}
LEAD_QUALIFIED, LEAD_UNQUALIFIED = 2, 1
DEAL_CLOSED, DEAL_OPEN = 3, 4

# Month names of the calendar dimension, January to December.
MONTH_LABELS = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)

# First-name pool for staff: Name01..Name08 go with gender flag 1, Name09..Name20 with flag 0.
FIRST_NAMES_FLAG_1 = tuple(f"Name{i:02d}" for i in range(1, 9))
FIRST_NAMES_FLAG_0 = tuple(f"Name{i:02d}" for i in range(9, 21))
# Last letters of a patronymic that set the gender flag: Latin a and Cyrillic а, both cases.
FLAG_1_SUFFIXES = ("a", "A", "а", "А")

# Length rules of the warehouse text columns, in code points.
REGION_NAME_MAX = 100
SOURCE_NAME_MAX = 100
TEXT_MAX = 50
CALENDAR_TEXT_MAX = 10

# Random attribute ranges: base date plus an offset drawn from [lo, hi) days.
CUSTOMER_BIRTHDAY = (dt.date(1960, 1, 1), 100, 14600)  # 1960-04-10 .. 1999-12-21
EMPLOYEE_BIRTHDAY = (dt.date(1985, 1, 1), 100, 3650)  # 1985-04-11 .. 1994-12-29
PRICE_COUNT = 10
PRICE_RANGE = (1000, 50000)  # drawn whole prices lie in [1000, 50000)
PRICE_RULE = (1000, 50000)  # stored prices must lie in [1000, 50000] inclusive
BIRTHDAY_FLOOR = dt.date(1960, 1, 1)
MIN_AGE_YEARS = 21

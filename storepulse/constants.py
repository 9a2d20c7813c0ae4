"""Values that fix the semantics of the cleaning and KPI rules.

They are stated once here so every job applies the same rule.
"""

# Python's notion of white space, the characters ``str.strip()`` removes:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that the CSV hand-off reads as missing (the default NA
# tokens of the pandas CSV reader), matched exactly and case-sensitively.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A review is low rated at this many stars or fewer.
LOW_RATING_MAX = 2

# Ingest defaults: hits kept per search, reviews kept per app.
HITS_PER_SEARCH = 40
REVIEWS_PER_APP_CAP = 1000

# Size of each leaderboard.
BOARD_SIZE = 10

# Rounding digits of the KPI doubles.
RATING_DIGITS = 4
STD_DEV_DIGITS = 3
LENGTH_DIGITS = 1
DEFAULT_DIGITS = 2

# Wall-clock format of normalized review times.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Relative rank error targeted by the approximate median.
APPROX_MEDIAN_RELATIVE_ERROR = 0.001

# The app that every ingest run covers, found by the searches or not.
PINNED_APP = "com.aisense.otter"

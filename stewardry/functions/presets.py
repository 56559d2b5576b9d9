"""Rules, word lists, bands and thresholds used by the employee load and the forest report.

Every operator takes these as parameters; the values here are the defaults the jobs use.
"""

from __future__ import annotations

# Reference time of a run when the caller pins none: the reporting date of the employee feed.
# Override per call (``as_of=``) or per session (``spark.stewardry.asOf``).
DEFAULT_AS_OF = "2026-07-01 00:00:00"
AS_OF_CONF = "spark.stewardry.asOf"

# Leading honorifics removed from a full name, in the order they are tried.
HONORIFICS = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Univ.Prof", "Dipl.-Ing", "Sig.ra"]

# Trailing degree suffixes that may carry one optional dot, then the generational suffixes.
DOTTED_SUFFIXES = ["MBA", "B.Sc", "B.A", "B.Eng", "Jr", "Sr"]
PLAIN_SUFFIXES = ["II", "III"]

# The original cleaning patterns, kept verbatim so their behaviour can be reproduced:
# unescaped dots match any character and the suffix pattern lacks the backslash before "s+".
HONORIFIC_PATTERN_AS_WRITTEN = (
    r"^(Mr.?|Mrs.?|Ms.?|Miss.?|Dr.?|Prof.?|Univ.Prof.?|Dipl.-Ing.?|Sig.ra.?)\s+"
)
SUFFIX_PATTERN_AS_WRITTEN = r"s+(MBA.?|B.Sc.?|B.A.?|B.Eng.?|II|III|Jr.?|Sr.?)$"

# Missing values filled before validation.
FILL_DEFAULTS = {"salary": 0, "performance_rating": "Unknown"}

# Columns of the raw feed that are trimmed only, and those trimmed and lower-cased.
TRIM_ONLY_COLUMNS = ["full_name"]
TRIM_LOWER_COLUMNS = [
    "department",
    "job_title",
    "performance_rating",
    "status",
    "work_mode",
    "country",
    "city",
    "job_level",
]

# Categorical columns profiled by value counts.
VALUE_COUNT_COLUMNS = [
    "department",
    "performance_rating",
    "status",
    "work_mode",
    "country",
    "job_level",
]

# Null-rate output names for the fifteen business columns, in column order.
NULL_RATE_NAMES = [
    ("employee_id", "pct_null_id"),
    ("full_name", "pct_null_name"),
    ("department", "pct_null_dep"),
    ("job_title", "pct_null_job_title"),
    ("hire_date", "pct_null_hire"),
    ("performance_rating", "pct_null_rating"),
    ("experience_years", "pct_null_exp"),
    ("status", "pct_null_status"),
    ("work_mode", "pct_null_work_mode"),
    ("salary", "pct_null_salary"),
    ("year", "pct_null_year"),
    ("country", "pct_null_country"),
    ("city", "pct_null_city"),
    ("age", "pct_null_age"),
    ("job_level", "pct_null_job_level"),
]

# Executive words that conflict with a junior level, matched as lower-case substrings.
EXECUTIVE_KEYWORDS = ["director", "cfo", "chief", "vp"]
JUNIOR_LEVEL = "junior"

# Cleaned status values that mean an employee has left, and those of people who are employed.
LEAVER_STATUSES = ("resigned", "terminated")
EMPLOYED_STATUSES = ("active", "on leave")

# Employee id that different people without an id of their own share.
PLACEHOLDER_ID = "EMP0000000000"

# Minimum working age used by the experience plausibility check.
MIN_WORKING_AGE = 18

# Z-score above which a salary is an outlier within its job level.
ZSCORE_THRESHOLD = 3.0

# Quarantine rules in the order their texts are concatenated: (text, rule name, rejects).
# The last rule annotates a row but never rejects it on its own.
QUARANTINE_REASONS = [
    ("invalid_salary; ", "salary_not_positive", True),
    ("invalid_performance_rating; ", "rating_unknown", True),
    ("invalid_experience_year; ", "experience_negative", True),
    ("check position and level", "junior_executive_title", False),
]

# Square miles to square kilometres, as the report defines it.
SQ_MI_TO_SQ_KM = 2.59

# Report periods and the stored world row.
START_YEAR = 1990
END_YEAR = 2016
WORLD_CODE = "WLD"
WORLD_NAME = "World"
WORLD_REGION = "World"

# Fixed forest-share bands (upper bounds inclusive) and their labels.
QUARTILE_BANDS = [(25.0, "Quartile 1"), (50.0, "Quartile 2"), (75.0, "Quartile 3")]
QUARTILE_TOP = "Quartile 4"
HIGH_FOREST_THRESHOLD = 75.0

# Forestation levels: below 20 is low, 20 to 50 inclusive is medium, above is high.
LEVEL_LOW_BELOW = 20.0
LEVEL_MEDIUM_UPTO = 50.0

# Declared text lengths of the published employee tables.
NAME_LIMIT_CLEAN = 100
NAME_LIMIT_QUARANTINE = 50
TEXT_LIMIT = 50
REASON_LIMIT = 100

SMALLINT_MIN = -32768
SMALLINT_MAX = 32767

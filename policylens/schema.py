"""Names and positions of the policy export format.

A data line of an export is comma separated. Fields 0-4 identify the
jurisdiction and day; fields 5-25 hold seven containment measures, each as
level, flag and notes. Later fields (support levels, cases, indexes) are
never used by the cohort jobs.
"""

from __future__ import annotations

# The seven containment measures, in the order their field triples appear.
MEASURES = (
    "school_closing",
    "workplace_closing",
    "cancel_public_events",
    "gathering_restrictions",
    "close_public_transit",
    "stay_at_home",
    "internal_movement",
)

ID_COLUMNS = ("country", "country_code", "state", "state_code", "date_stamp")

# The 26 positional policy columns: fields 0 to 25 of a line.
POLICY_COLUMNS = ID_COLUMNS + tuple(
    name for m in MEASURES for name in (m, f"{m}_flag", f"{m}_notes")
)

# The 21 measure columns (level, flag, notes per measure) in column order.
MEASURE_COLUMNS = POLICY_COLUMNS[5:]

# Position of each measure's level field in a line.
LEVEL_FIELD = {m: 5 + 3 * i for i, m in enumerate(MEASURES)}

# Columns of a stored cohort row: the key, then level and notes of each measure.
COHORT_MEASURE_COLUMNS = tuple(name for m in MEASURES for name in (m, f"{m}_notes"))
COHORT_COLUMNS = ("state", "date_stamp") + COHORT_MEASURE_COLUMNS

# Level text that selects each cohort; levels are compared as exact text.
COHORT_LEVELS = {"lockdown": "3.00", "control": "0.00"}

# The level texts a clean export uses.
CANONICAL_LEVELS = ("0.00", "1.00", "2.00", "3.00", "4.00")

DEFAULT_COUNTRY = "United States"

# The cohort guard needs this many fields (the last non-empty one counts).
MIN_FIELDS = 9

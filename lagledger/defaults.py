"""Default values for job arguments.

The dates are fixed so that calls with default arguments are reproducible. The CLI overrides them with
dates relative to today.
"""

from datetime import date

LINK_BASE = "https://app.example/ui/#/queries"

AS_OF = date(2024, 1, 16)
HISTORY_FIRST_DAY = date(2024, 1, 1)
HISTORY_LAST_DAY = date(2024, 2, 4)
DAY_AFTER_HISTORY = date(2024, 2, 5)
FIRST_PREDICTED_DAY = date(2024, 1, 29)
DELIVERY_CUTOFFS = (date(2024, 1, 16), date(2024, 1, 30))

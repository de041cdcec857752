"""Default reporting dates for the predefined queries.

The jobs and reports themselves take every date as a parameter and never read these values.
"""

from datetime import date, datetime

AS_OF = datetime(2024, 3, 18, 16, 20)
FIRST_DAY = date(2024, 2, 5)
LAST_FULL_DAY = date(2024, 3, 17)
# Train/test split: models are trained on calls before this Monday and evaluated on the rest.
HOLDOUT_START = date(2024, 3, 11)

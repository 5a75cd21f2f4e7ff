"""Business defaults. Every job that depends on one takes it as an argument."""

from datetime import UTC, date, datetime

# Time zone of all local timestamps in the feeds.
TIME_ZONE = "America/Chicago"

# First date billed from the live feeds. Earlier leads were billed in the legacy system.
CUTOVER = date(2022, 11, 4)

# As-of time for evaluating the feeds. Jobs never read the system clock, so runs are reproducible.
AS_OF = datetime(2023, 4, 2, tzinfo=UTC)

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2023, 3, 1)

# Maximum delay between the start of a call and a message for the two to match.
MESSAGE_DELAY_SECONDS = 900

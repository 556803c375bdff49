"""Default POI and date parameters for the plans."""

from datetime import date

AMPHITHEATRE = "Sunken Amphitheatre"
BASILICA = "Saltgate Basilica"
CASTLE = "Moss Castle"
LANTERN_HOUSE = "Lantern House"
RIVER_TOUR = "River Loop Tour"
TOWER = "Heron Tower"

REPORT_YEAR, REPORT_MONTH = 2015, 7
REPORT_DAY = date(2016, 8, 9)

# The most recent source years, whose files get redelivered.
RELOADED_YEARS = (2020, 2021)

# Years omitted from the daily lookup to save storage; their queries read the documents instead.
UNINDEXED_YEARS = (2016,)

# Cards last used before this date are deleted.
RETENTION_CUTOFF = date(2017, 1, 1)

# Models are trained on data before this year and evaluated on the rest.
HOLDOUT_YEAR = 2019

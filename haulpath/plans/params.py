"""Default parameters of the jobs: the fiscal years compared, the rollout
as-of date and the search texts of the standing reports."""

import datetime as dt

BASE_YEAR = 2024
CURRENT_YEAR = 2025
AS_OF = dt.date(2025, 8, 1)
SPOT_SINCE = dt.date(2025, 2, 2)
WEEK_RANGE = (1, 13)
TOP_LANES_K = 20
FIND_K = 100
DC_SEARCH_K = 200
DIRECTIONS_K = 10
HOT_SHIPMENTS_K = 20
BOL_PATTERN = "STO[0-9]{2,5}"
BOL_CONTAINS, BOL_PREFIX, BOL_EQUALS = "CANCEL", "X-", "LH12"
REFERENCE_TEXT = "rtn"
DC_LANE_TEXT = "ga"
ORIGIN_TEXT = "thorn"
ORIGIN_CITIES = ["brook", "haven"]
DIRECTIONS = ["STO", "IB"]
OVERDUE_AS_OF = dt.datetime(2025, 8, 1, 12)
FORECAST_QUARTER = 20254

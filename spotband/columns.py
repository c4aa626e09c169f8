"""Column names and keys shared by most tables."""

REGION = "regionid"
TIME = "settlementdate"
DAY = "day"

INTERVAL_KEY = (REGION, TIME)
ARRIVAL_ORDER_COLUMNS = ("price_seq", "summary_seq")
ROW_KEY = (*ARRIVAL_ORDER_COLUMNS, *INTERVAL_KEY)

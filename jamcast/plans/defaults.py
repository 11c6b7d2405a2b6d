"""Default parameters of the jobs, as deployed for the example road.

The example deployment forecasts target 0005 (whose configured neighbours are 0003 to
0007) at 2019-01-26 21:00 UTC, trains on the hour before that minute and accepts any
model with accuracy above 0.0.
"""

AS_OF = "2019-01-26 21:00:00"
TARGET_MINUTE = "2019-01-26 21:00:00"
SERIES_DAY = "2019-01-26"
SERIES_MONITORS = ("0003", "0004", "0005", "0006", "0007")
LOOKBACK_MINUTES = 60
LAGS = 3
MIN_ACCURACY = 0.0

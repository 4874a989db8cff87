"""Default anomaly detection parameters. Every function that uses one also accepts it as an argument."""

MARKET_ZONE = "America/New_York"

# A price change is an anomaly when it is more than this many standard deviations from its instrument's mean.
BAND_FACTOR = 3.0

# Minimum number of price changes required to fit an instrument's baseline.
MIN_SAMPLES = 30

# Intensity thresholds available in reports.
INTENSITY_CHOICES = (3, 4, 5, 6, 7, 8, 9, 10)

# Offset and limit applied to the listing records when building stock subscriptions.
LISTING_SKIP = 1
LISTING_TAKE = 2499

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Streaming jobs compute price changes within arrival intervals of this length.
BATCH_MS = 10 * SECOND_MS

# Grace period for which an interval stays open after its end to accept out-of-order messages.
GRACE_MS = 10 * SECOND_MS

# Deduplication window: a message is a redelivery if an identical one arrived at most this long before it.
REDELIVERY_MS = 10 * MINUTE_MS

# A quote is late if it arrives more than this long after its event time.
LATE_MS = 10 * SECOND_MS

# Session gap: anomalies at most this far apart belong to the same burst.
BURST_GAP_MS = 10 * SECOND_MS

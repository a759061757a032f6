"""Default settings for detectors, producers and reports."""

MOMENTUM_SECONDS = 30  # momentum window duration
MOMENTUM_THRESHOLD = 0.02  # relative price change that a signal must exceed
AVERAGE_SECONDS = 10  # averaging window duration
AVERAGE_TICKS = 10  # moving average window size
LONG_AVERAGE_TICKS = (
    30  # window size of the slow moving average used to monitor live feeds
)
DELAY_SECONDS = 10  # watermark delay for late ticks
TRIGGER_SECONDS = 1.0  # micro-batch trigger interval
BATCH_MESSAGES = 1_000  # messages per processor batch
QUOTE_SPREAD = 0.001  # offset of bid and ask from the price
TREND_PERIOD_SECONDS = 100  # length of the feed's trend cycle
TEST_BATCHES = 10  # batches in a performance test

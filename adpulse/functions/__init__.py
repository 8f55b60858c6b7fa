"""Column expressions used by the operators. All run inside the JVM."""

from adpulse.functions.events import (AD_CLICK, AD_IMPRESSION, ADD_TO_CART, METRIC_BY_ENDPOINT,
                                      METRIC_TYPES, PRODUCT_VIEW, event_class)
from adpulse.functions.hashing import shard_of
from adpulse.functions.time import (DAY_US, HOUR_US, MINUTE_US, SECOND_US, bucket_of,
                                    duration_us, epoch_ms_to_ts, floor_div, seconds_between,
                                    strict_iso_date, utc_date, utc_hour, utc_hour_text)

__all__ = ["AD_CLICK", "AD_IMPRESSION", "ADD_TO_CART", "PRODUCT_VIEW", "METRIC_TYPES",
           "METRIC_BY_ENDPOINT", "event_class", "shard_of", "DAY_US", "HOUR_US", "MINUTE_US",
           "SECOND_US", "bucket_of", "duration_us", "epoch_ms_to_ts", "floor_div",
           "seconds_between", "strict_iso_date", "utc_date", "utc_hour", "utc_hour_text"]

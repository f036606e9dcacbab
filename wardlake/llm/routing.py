"""Multi-hop routing of values to buckets, which keeps shuffle rows large at any bucket count.

A task packs all its values for one destination into one row. With millions of buckets, such a row
would hold a single value. Consecutive buckets are therefore grouped into *regions*, and a task
writes to at most ``FAN_OUT`` of them. One bucket of the region acts as the row's *relay*, where
values from many senders are repacked for smaller regions. The last hop's regions are single
buckets.

Each hop shuffles all values once. A value's final bucket does not depend on the number of hops.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

# With up to this many destinations, a batch's packed rows hold at least a kilobyte. Two hops then
# cover the buckets for about 800 TB of text.
FAN_OUT = 1 << 14


def bucket_spans_per_hop(num_buckets: int) -> list[int]:
    """Return the buckets per region for each hop. Each span divides the previous; the last is 1.

    Uses the minimum number of hops, all with the same fan-out.
    """
    num_hops = next(n for n in count(1) if FAN_OUT**n >= num_buckets)
    fan_out = min(FAN_OUT, math.ceil(num_buckets ** (1 / num_hops)))
    return [fan_out**hops_left for hops_left in reversed(range(num_hops))]


def relay_buckets(regions: np.ndarray, span: int, sender: int) -> np.ndarray:
    """Return the sender's relay bucket in each region, assigned round-robin across senders.

    ``sender`` is an input partition ID or a relay bucket ID. Neither depends on row order, so a
    task that is retried after executor loss routes each value to the same bucket.
    """
    return regions * span + (regions + sender) % span

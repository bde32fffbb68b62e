"""Job parameters as frozen, validated values.

Every monitor takes its window, horizon and tier settings as arguments.
Validation happens when the value is built, so a job fails before it reads
any data when, for example, the slide exceeds the window or the tiers are
not ascending.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import gcd


def _dec(x) -> Decimal:
    return x if isinstance(x, Decimal) else Decimal(str(x))


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned sliding windows ``[end - width, end)`` every ``slide``.

    Both values are whole seconds.  As in Spark's ``window()``, window starts
    are multiples of ``slide`` seconds since the Unix epoch; a window is
    identified by its end.
    """

    width_s: int = 180
    slide_s: int = 1

    def __post_init__(self):
        if not (isinstance(self.width_s, int) and isinstance(self.slide_s, int)):
            raise ValueError("window width and slide must be whole seconds")
        if not (0 < self.slide_s <= self.width_s):
            raise ValueError(
                f"need 0 < slide <= width, got slide={self.slide_s} width={self.width_s}"
            )

    @property
    def pane_s(self) -> int:
        """Pane size: the largest span that every window covers whole."""
        return gcd(self.width_s, self.slide_s)


@dataclass(frozen=True)
class Tiers:
    """Three ascending alert thresholds; the lowest one is the alert floor."""

    t1: Decimal
    t2: Decimal
    t3: Decimal

    def __post_init__(self):
        object.__setattr__(self, "t1", _dec(self.t1))
        object.__setattr__(self, "t2", _dec(self.t2))
        object.__setattr__(self, "t3", _dec(self.t3))
        if not (self.t1 <= self.t2 <= self.t3):
            raise ValueError(f"tiers must ascend: {self.t1}, {self.t2}, {self.t3}")


@dataclass(frozen=True)
class VolatilityTiers:
    """Amplitude and turnover-share tiers of the volatility monitor."""

    amplitude: Tiers
    share: Tiers
    share_cap: Decimal = Decimal("0.999")


# Settings of the deployed cluster monitors: 180 s windows sliding by 1 s.
DEPLOYED_WINDOW = SlidingWindow(180, 1)
# Amount tiers of the deployed amount monitor and of the small deployment.
DEPLOYED_AMOUNT_TIERS = Tiers(50_000_000, 100_000_000, 300_000_000)
SMALL_AMOUNT_TIERS = Tiers(5_000_000, 8_000_000, 10_000_000)
# Volatility tiers (amplitude, then share) of the deployed and small deployments.
DEPLOYED_VOLATILITY_TIERS = VolatilityTiers(
    amplitude=Tiers("0.02", "0.04", "0.06"), share=Tiers("0.001", "0.005", "0.1")
)
SMALL_VOLATILITY_TIERS = VolatilityTiers(
    amplitude=Tiers("0.20", "0.21", "0.22"), share=Tiers("0.05", "0.2", "0.4")
)
# Trailing horizon of the buy/sell monitor, and its report tick.
DEPLOYED_HORIZON_S = 180
DEPLOYED_TICK_S = 1
# Market time is UTC+8; alert lines show the local wall clock.
MARKET_UTC_OFFSET_S = 8 * 3600
# Watermark delay of the streaming monitors: longer than the feed's lateness.
STREAM_WATERMARK = "3 hours"
# Rate caps of the deployed jobs, in records per partition per second.
AMOUNT_MONITOR_RATE = 3_000
VOLATILITY_MONITOR_RATE = 10_000
ARCHIVER_RATE = 80_000
DEFAULT_RATE = 100
# Watchlists up to this many IDs are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

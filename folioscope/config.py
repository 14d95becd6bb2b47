"""Codes used by the brokerage's source systems, and per-deployment settings."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Business codes of fund trades.
SUBSCRIPTION_CODE = "120"
PURCHASE_CODE = "122"
BUY_CODES = (SUBSCRIPTION_CODE, PURCHASE_CODE)
REDEMPTION_CODES = ("124", "142")

# Security type codes for stocks.
STOCK_TYPES = ("66", "67")

# Request type and bank response for a successful inbound transfer.
INBOUND_TRANSFER = "01"
TRANSFER_SUCCEEDED = "交易成功"

# Category of the app's fund pages.
FUND_PAGE = "基金"

# Tag type whose value is the fund type name.
FUND_TYPE_TAG = "dfType"

# Index membership and earnings forecast tags, which are too broad to indicate a stockholder's interests.
STOP_TAGS = (
    "上证指数",
    "中证1000",
    "中证800",
    "创业板综",
    "沪深300",
    "国企一带一路",
    "预亏预减",
    "预盈预增",
    "500SNLV",
    "中证500",
)
LEGACY_STOP_TAGS = ("上证指数", "中证1000", "中证800")


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings.

    Attributes:
        warehouse: Output table directory. If unset, each job writes to a new directory in the shared workspace.
        excluded_funds: Funds excluded from analysis and recommendations. Defaults to the cash sweep fund.
        stop_tags: Stock tags excluded from tag affinity.
        legacy_stop_tags: Stock tags excluded from legacy tag affinity.
        benchmark_index: Index used to benchmark customer returns.
        push_threshold: Minimum new-fund score required to contact a customer.
        tag_snapshot: Snapshot date of the instrument tags. Defaults to the batch date.
    """

    warehouse: str | None = None
    excluded_funds: tuple[str, ...] = ("863001",)
    stop_tags: tuple[str, ...] = STOP_TAGS
    legacy_stop_tags: tuple[str, ...] = LEGACY_STOP_TAGS
    benchmark_index: str = "IX0001"
    push_threshold: Decimal = Decimal("2.5")
    tag_snapshot: date | None = None


DEFAULTS = Settings()

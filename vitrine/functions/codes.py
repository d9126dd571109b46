"""Code lookups and classifications: descriptions, status flags, labels, buckets.

The description texts are configuration: builders take them as parameters and
these are only the defaults (short Vietnamese descriptions, as the column name
``description_vn`` says).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default descriptions of the five payment types.
PAYMENT_TYPE_DESCRIPTIONS = {
    "credit_card": "Thanh toán bằng thẻ tín dụng, có thể trả góp",
    "boleto": "Thanh toán bằng phiếu boleto qua ngân hàng",
    "voucher": "Thanh toán bằng phiếu quà tặng",
    "debit_card": "Thanh toán bằng thẻ ghi nợ",
    "not_defined": "Chưa rõ hình thức thanh toán",
}

# Default descriptions of the eight order statuses of the order lifecycle.
ORDER_STATUS_DESCRIPTIONS = {
    "created": "Đơn hàng mới được tạo",
    "approved": "Đơn hàng đã được duyệt thanh toán",
    "invoiced": "Đã xuất hóa đơn cho đơn hàng",
    "processing": "Người bán đang chuẩn bị hàng",
    "shipped": "Đã bàn giao cho hãng vận chuyển",
    "delivered": "Khách hàng đã nhận được hàng",
    "unavailable": "Hàng không còn, đơn không thực hiện được",
    "canceled": "Đơn hàng đã bị hủy",
}

# Statuses that end the order lifecycle, and the one that ends it successfully.
TERMINAL_STATUSES = ("delivered", "unavailable", "canceled")
SUCCESS_STATUSES = ("delivered",)

# Product volume limits in cm3: below 1,000 Small, below 10,000 Medium,
# below 50,000 Large, otherwise XLarge; a missing volume is Unknown.
SIZE_BUCKET_LIMITS = ((1_000.0, "Small"), (10_000.0, "Medium"), (50_000.0, "Large"))
SIZE_BUCKET_TOP = "XLarge"
SIZE_BUCKET_UNKNOWN = "Unknown"

# Review score labels: 1-2 Poor, 3 Average, 4 Good, 5 Excellent.
REVIEW_SCORE_LABELS = {1: "Poor", 2: "Poor", 3: "Average", 4: "Good", 5: "Excellent"}
NEGATIVE_SCORE_MAX = 2


def describe_code(c: Column, descriptions: dict[str, str], default: str = "") -> Column:
    """Looks ``c`` up in ``descriptions``; unknown codes (and NULL) get ``default``."""
    expr = None
    for code, text in descriptions.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def is_terminal_status(c: Column, terminal: tuple[str, ...] = TERMINAL_STATUSES) -> Column:
    return F.coalesce(c.isin(list(terminal)), F.lit(False))


def is_success_status(c: Column, success: tuple[str, ...] = SUCCESS_STATUSES) -> Column:
    return F.coalesce(c.isin(list(success)), F.lit(False))


def product_volume(length: Column, height: Column, width: Column) -> Column:
    """Volume in cm3; NULL if any side is missing."""
    return length * height * width


def size_bucket(volume: Column, limits=SIZE_BUCKET_LIMITS, top: str = SIZE_BUCKET_TOP,
                unknown: str = SIZE_BUCKET_UNKNOWN) -> Column:
    """Classifies a volume; NULL and NaN are ``unknown``."""
    expr = F.when(volume.isNull() | F.isnan(volume), F.lit(unknown))
    for limit, label in limits:
        expr = expr.when(volume < F.lit(limit), F.lit(label))
    return expr.otherwise(F.lit(top))


def review_score_label(score: Column, labels: dict[int, str] = REVIEW_SCORE_LABELS) -> Column:
    """Label of a score; any other score, NULL included, gives NULL."""
    expr = None
    for value, label in labels.items():
        cond = score == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_negative_review(score: Column, max_negative: int = NEGATIVE_SCORE_MAX) -> Column:
    return score <= F.lit(max_negative)


def has_comment(message: Column) -> Column:
    """A message is present when it is not NULL; an empty message counts."""
    return message.isNotNull()


def percent_of(part: Column, total: Column) -> Column:
    """100 x part / total as a double; NULL when total is 0 or NULL."""
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)

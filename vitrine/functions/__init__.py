"""Column expressions used by the warehouse builders and reports."""

from vitrine.functions.calendar import (
    BRAZIL_FIXED_HOLIDAYS, CALENDAR_END, CALENDAR_START, calendar_months_between,
    is_fixed_holiday, is_weekend, iso_day_of_week, to_date_key, to_month_key,
)
from vitrine.functions.codes import (
    ORDER_STATUS_DESCRIPTIONS, PAYMENT_TYPE_DESCRIPTIONS, describe_code, has_comment,
    is_negative_review, is_success_status, is_terminal_status, percent_of, product_volume,
    review_score_label, size_bucket,
)
from vitrine.functions.durations import (
    delay_days, elapsed_days, elapsed_hours, is_late,
)
from vitrine.functions.geography import BRAZIL_REGIONS, haversine_km, state_to_region
from vitrine.functions.text import parse_timestamp, parse_whole_number, truncate_id

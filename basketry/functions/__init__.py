"""Column-level functions: pure ``Column -> Column`` building blocks."""

from basketry.functions.dates import (
    invoice_hour, invoice_month, parse_invoice_date, start_of_hour, weekend_flag,
    whole_days_between,
)
from basketry.functions.values import (
    MISSING_TOKENS, exact_line_total, invoice_no_text, missing_to_null, nan_to_null,
    round_half_even, text_to_decimal_number, text_to_whole_number, to_customer_id,
)

__all__ = [
    "MISSING_TOKENS", "exact_line_total", "invoice_hour", "invoice_month", "invoice_no_text",
    "missing_to_null", "nan_to_null", "parse_invoice_date", "round_half_even",
    "start_of_hour", "text_to_decimal_number", "text_to_whole_number", "to_customer_id", "weekend_flag",
    "whole_days_between",
]

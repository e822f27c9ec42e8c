"""Column expressions: the scalar rules of the reports, all built-in Spark functions."""

from typewise.functions.keys import (
    clip_unit,
    code_point_to_key,
    keystrokes,
    miss_rate,
    rarity_penalty,
    whole_number,
)
from typewise.functions.lessons import (
    accuracy,
    calendar_date,
    error_rate,
    lesson_day,
    moment,
    nan_to_null,
    words_per_minute,
)

__all__ = [
    "accuracy",
    "calendar_date",
    "clip_unit",
    "code_point_to_key",
    "error_rate",
    "keystrokes",
    "lesson_day",
    "miss_rate",
    "moment",
    "nan_to_null",
    "rarity_penalty",
    "whole_number",
    "words_per_minute",
]

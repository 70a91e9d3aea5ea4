"""Column expressions: number parsing, bucketing, calendar dates and labels."""

from tarmac.functions.buckets import (DEFAULT_ORIGIN_THRESHOLDS, day_part, day_part_strict,
                                      distance_band, distance_band_strict, origin_size_class,
                                      origin_size_class_strict)
from tarmac.functions.calendar import (MONTH_NAMES, calendar_date, month_number,
                                       month_number_any_case)
from tarmac.functions.labels import heatmap_label, stay_point_label
from tarmac.functions.numbers import (decimal_double, is_false_text, lenient_int, plain_int,
                                      plain_long)

__all__ = [
    "DEFAULT_ORIGIN_THRESHOLDS", "MONTH_NAMES", "calendar_date", "day_part", "day_part_strict",
    "decimal_double", "distance_band", "distance_band_strict", "heatmap_label", "is_false_text",
    "lenient_int", "month_number", "month_number_any_case", "origin_size_class",
    "origin_size_class_strict", "plain_int", "plain_long", "stay_point_label",
]

"""Column expressions: lenient integers, ratings, calendar arithmetic, scoring."""

from trestle.functions.calendar import due_date, inspection_full_year, last_inspection, month_index
from trestle.functions.lenient import is_blank, is_unparsable, lenient_int, rating
from trestle.functions.scoring import additive_score, last_two_characters, local_cost

__all__ = [
    "additive_score",
    "due_date",
    "inspection_full_year",
    "is_blank",
    "is_unparsable",
    "last_inspection",
    "last_two_characters",
    "lenient_int",
    "local_cost",
    "month_index",
    "rating",
]

"""Column expressions: the spatial grid, time labels and the word tokenizer."""

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.functions.text import tokens_array
from hackney.functions.timefn import hour_of_day, local_date

__all__ = ["DEFAULT_GRID", "Grid", "tokens_array", "hour_of_day", "local_date"]

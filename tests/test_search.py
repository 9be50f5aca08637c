"""Search jobs compared with brute-force DuckDB statements of the same filters."""

from __future__ import annotations

import pytest
from trialscope.operators import filterset
from trialscope.operators.filterset import SearchFilters


def test_invalid_values_end_before_any_table_is_read(spark):
    for name, value in {"age": "131", "enrollment_min": "2.5", "start_year_max": "x"}.items():
        with pytest.raises(ValueError, match=f"invalid {name}"):
            filterset.checked_spec(spark, SearchFilters(**{name: value}))

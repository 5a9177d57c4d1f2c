"""DataFrame operators shared by the cleaning jobs and reports."""

from salesmart.operators.aggregates import (
    first_n,
    null_profile,
    roll_up,
    sum_by,
    sum_count_by,
    top_k,
    top_keys,
)
from salesmart.operators.frames import (
    convert_columns,
    exclude_value,
    keep_keys_in,
    keep_matching,
    normalize_headers,
    require_not_null,
    search,
    select_required,
)
from salesmart.operators.keyed import (
    dedupe_by_key,
    latest_by_key,
    merge_latest,
)
from salesmart.operators.ranking import dense_rank_desc, number_rows
from salesmart.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters

__all__ = [
    "approx_distinct_by",
    "approx_quantiles_by",
    "convert_columns",
    "dedupe_by_key",
    "dense_rank_desc",
    "exclude_value",
    "first_n",
    "heavy_hitters",
    "keep_keys_in",
    "keep_matching",
    "latest_by_key",
    "merge_latest",
    "normalize_headers",
    "null_profile",
    "number_rows",
    "require_not_null",
    "roll_up",
    "search",
    "select_required",
    "sum_by",
    "sum_count_by",
    "top_k",
    "top_keys",
]

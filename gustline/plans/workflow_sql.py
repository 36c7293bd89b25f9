"""DuckDB reference query for the end-to-end output of the data preparation stages."""

from gustline.plans.shared_sql import DEDUPLICATED_SCENARIOS, model_ready, with_split

PREPARED_ROWS = model_ready(with_split(DEDUPLICATED_SCENARIOS))

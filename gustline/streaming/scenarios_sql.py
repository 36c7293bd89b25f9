"""DuckDB SQL for the expected output of the scenario streams after all input is processed."""

from gustline.plans import raw_source_sql
from gustline.plans.shared_sql import (
    MEASURES,
    VALID_DELIVERIES,
    DEDUPLICATED_DELIVERIES,
    unpivot,
)
from gustline.plans.workflow_sql import PREPARED_ROWS

APPENDED_DELIVERIES = f"SELECT * EXCLUDE (exported_at) FROM {VALID_DELIVERIES}"

CURRENT_SCENARIOS = f"""
SELECT layout_id, scenario_id, record_id, {MEASURES} FROM {DEDUPLICATED_DELIVERIES}"""

TURBINE_TOTALS = raw_source_sql.TURBINE_TOTALS

RUNNING_PROFILE = f"""
SELECT split, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value,
       coalesce(feature = 'total_power' AND std_value < 0.01, false) AS target_alert
FROM {unpivot("split_scenarios", MEASURES)} GROUP BY split, feature"""


def _build_ledger_entries_sql(delivery_no: int) -> str:
    return f"""(
    WITH raw_scenarios AS (SELECT * FROM deliveries WHERE delivery_no <= {delivery_no}),
    fates AS (
        SELECT *, delivery_no = {delivery_no} AND scenario_id IS NOT NULL AS is_current,
               bool_or(is_valid AND delivery_no < {delivery_no})
                   OVER (PARTITION BY layout_id, scenario_id) AS was_stored
        FROM (SELECT *, record_id IN (SELECT record_id FROM {VALID_DELIVERIES}) AS is_valid,
                     record_id IN (SELECT record_id FROM {DEDUPLICATED_DELIVERIES}) AS wins
              FROM raw_scenarios)),
    ready AS (
        SELECT layout_id, count(*) AS n_ready, sum(power_kw::DOUBLE) AS ready_kw
        FROM ({PREPARED_ROWS}) GROUP BY ALL)
    SELECT {delivery_no} AS delivery_no, layout_id,
           count(*) FILTER (is_current AND NOT is_valid) AS n_refused,
           count(*) FILTER (is_current AND wins AND NOT was_stored) AS n_inserted,
           count(*) FILTER (is_current AND wins AND was_stored) AS n_replaced,
           count(*) FILTER (is_current AND is_valid AND NOT wins) AS n_superseded,
           count(*) FILTER (wins) AS n_stored,
           coalesce(max(n_ready), 0) AS n_ready, max(ready_kw) AS ready_kw
    FROM fates LEFT JOIN ready USING (layout_id) GROUP BY layout_id)"""


DELIVERY_LEDGER = f"""
WITH deliveries AS (
    SELECT *, 1 AS delivery_no FROM raw_scenarios UNION ALL SELECT *, 2 FROM raw_second_delivery)
SELECT * FROM {_build_ledger_entries_sql(1)} UNION ALL SELECT * FROM {_build_ledger_entries_sql(2)}"""

"""DuckDB SQL equivalents of the reporting queries."""

from marketflow.plans.inputs_sql import date

_VALID_ENTRIES = f"""
    parsed AS (
        SELECT * REPLACE ({date("report_date")} AS report_date,
                          CASE WHEN isfinite(profit_dqn) THEN profit_dqn END AS profit_dqn,
                          CASE WHEN isfinite(profit_baseline) THEN profit_baseline END AS profit_baseline)
        FROM profit_entries),
    valid AS (SELECT * FROM parsed WHERE symbol IS NOT NULL AND report_date IS NOT NULL)"""

PUBLISH_PROFIT_REPORT = (
    "SELECT symbol, report_date, profit_dqn, profit_baseline FROM profit_entries"
)

UPSERT_PROFIT_REPORT = f"""
    WITH {_VALID_ENTRIES}
    SELECT symbol, report_date, entry_id, profit_dqn, profit_baseline FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, report_date ORDER BY entered_at DESC, entry_id DESC) = 1"""

PROFIT_DASHBOARD = f"""
    WITH {_VALID_ENTRIES},
    month_ends AS (
        SELECT *, date_trunc('month', report_date)::DATE AS month_start
        FROM valid WHERE profit_dqn IS NOT NULL AND profit_baseline IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY symbol, month_start ORDER BY report_date DESC, entered_at DESC, entry_id DESC) = 1)
    SELECT month_start, count(*) AS n_symbols, count(*) FILTER (profit_dqn > profit_baseline) AS n_ahead,
           round(sum(profit_dqn), 6) AS profit_dqn, round(sum(profit_baseline), 6) AS profit_baseline
    FROM month_ends GROUP BY month_start"""

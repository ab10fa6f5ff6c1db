"""DuckDB reference SQL for the `barsieve.plans.history` queries that do not parse HTML."""

from barsieve.plans.inputs_sql import MERGED_COPIES_CTE, RANKED_RUNS_CTE

MERGE_SIGNAL_COPIES = f"WITH {MERGED_COPIES_CTE} SELECT * FROM merged"

SIGNAL_TABLE_PUBLISH = (
    "SELECT * EXCLUDE (origin) FROM signal_log WHERE origin = 'local'"
)

LOG_RETENTION = """
SELECT 'signals' AS log_name, row_no AS record_id,
    (row_number() OVER (ORDER BY row_no DESC))::INT AS recency, symbol, rec_date AS record_date
FROM signal_log WHERE origin = 'local' QUALIFY recency <= 6000
UNION ALL
SELECT 'ticks', seq, (row_number() OVER (ORDER BY ts DESC, seq DESC))::INT AS recency, symbol,
    ts::DATE
FROM (SELECT DISTINCT seq, symbol, ts FROM ticks) QUALIFY recency <= 20000"""

FIRST_SIGNAL_LOOKUP = """WITH firsts AS (
    FROM signal_log WHERE origin = 'shared'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY symbol))
SELECT DISTINCT symbol, row_no IS NOT NULL AS has_record, row_no, rec_date, preset, signal_label,
    close_price
FROM listings LEFT JOIN firsts USING (symbol) WHERE symbol IS NOT NULL"""

PURGE_UNLISTED_SIGNALS = """
SELECT row_no, origin, rec_date, bar_date, symbol, preset, signal_label, close_price
FROM signal_log WHERE symbol IN (SELECT symbol FROM listings)"""

RANK_SIGNALS = f"""WITH {RANKED_RUNS_CTE}
SELECT rec_date, symbol, preset, run_rank, signal_label, value_m, gl_ratio, buy_score, is_latest
FROM ranked"""

SIGNAL_CHANGES = f"""WITH {RANKED_RUNS_CTE}, grid AS (
    SELECT rec_date, symbol, preset,
        CASE WHEN row_no IS NULL THEN 'Absent' ELSE coalesce(signal_label, 'Neutral') END
            AS new_state
    FROM (SELECT DISTINCT rec_date FROM runs) CROSS JOIN (SELECT DISTINCT symbol, preset FROM runs)
    LEFT JOIN runs USING (rec_date, symbol, preset)
), steps AS (
    SELECT *, lag(rec_date) OVER w AS previous_run, lag(new_state) OVER w AS old_state,
        row_number() OVER w AS run_no
    FROM grid WINDOW w AS (PARTITION BY symbol, preset ORDER BY rec_date))
SELECT rec_date, symbol, preset, previous_run, old_state, new_state,
    run_no - lag(run_no, 1, 1) OVER (PARTITION BY symbol, preset ORDER BY rec_date) AS runs_held
FROM steps WHERE old_state <> new_state"""

PRESET_CONSENSUS = f"""WITH {RANKED_RUNS_CTE}
SELECT rec_date, symbol, count(*) AS preset_count,
    coalesce(list(preset ORDER BY preset) FILTER (signal_label = 'Entry'), []) AS entry_presets,
    coalesce(list(preset ORDER BY preset) FILTER (signal_label = 'Exit'), []) AS exit_presets,
    sum(coalesce(buy_score, 0))::BIGINT AS score_sum,
    CASE WHEN exit_presets = [] THEN 'Entry' WHEN entry_presets = [] THEN 'Exit' ELSE 'Mixed' END
        AS verdict
FROM runs GROUP BY rec_date, symbol HAVING bool_or(signal_label IN ('Entry', 'Exit'))"""

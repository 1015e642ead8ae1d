"""DuckDB reference queries for the exactly reproducible parts of the ``learning`` results."""

from tallyweir.plans.reports_sql import CELLS

# All columns of ``next_window_forecast`` except the forecast itself.
NEXT_EVENTS = f"""
WITH {CELLS}
SELECT cell.client_name, cell.window_start, cell.events, coalesce(later.events, 0),
    cell.window_start >= TIMESTAMP '2025-03-31'
FROM cells cell LEFT JOIN cells later
    ON later.client_name = cell.client_name AND later.start_us = cell.start_us + 20000000"""

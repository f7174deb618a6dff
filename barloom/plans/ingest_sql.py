"""DuckDB reference queries for the ingest jobs."""

from barloom.plans.inputs_sql import (
    CLEAN_BARS,
    DAILY_PRICES,
    VALUE_COLUMNS,
    expand_template,
    finite_or_null,
    usable_bars_sql,
)


def _csv_records_sql(kind: str) -> str:
    """Return SQL that parses CSV files of the given kind into one row per record, with ``header`` and ``cells`` lists."""
    return rf"""
        WITH files AS (
            SELECT file_id, list_transform(
                regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
                lambda record: list_transform(
                    regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
                    lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS records
            FROM csv_files WHERE kind = '{kind}')
        SELECT file_id, records[1] AS header, unnest(records[2:]) AS cells FROM files"""


def _text_cell_expr(header: str) -> str:
    return f"nullif(cells[list_position(header, '{header}')], '')"


def _date_cell_expr(header: str) -> str:
    cell_expr = _text_cell_expr(header)
    return rf"CASE WHEN regexp_full_match({cell_expr}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({cell_expr} AS DATE) END"


def parse_decimal_expr(text: str) -> str:
    """Return a SQL expression that casts ``text`` to a double, yielding null unless it is a finite decimal number."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def _numeric_cells_expr(*headers: str) -> str:
    return ", ".join(
        f"{parse_decimal_expr(_text_cell_expr(header))} AS {header.lower().replace(' ', '_')}"
        for header in headers
    )


FILE_BARS = f"""
    SELECT * FROM (SELECT file_id, {_text_cell_expr("Symbol")} AS symbol, {_date_cell_expr("Date")} AS date,
                          {_numeric_cells_expr("Open", "High", "Low", "Close", "Adj Close", "Volume")}
                   FROM ({_csv_records_sql("bars")}))
    WHERE {expand_template("@ IS NOT NULL", VALUE_COLUMNS, " OR ")}"""

FILE_INDEX_LEVELS = f"""
    SELECT row_number() OVER (ORDER BY date, sp500) AS row_no, date, sp500
    FROM (SELECT {_date_cell_expr("Date")} AS date, {parse_decimal_expr(_text_cell_expr("S&P500"))} AS sp500 FROM ({_csv_records_sql("index")}))"""

FILE_COMPANIES = f"""
    SELECT file_id, {_text_cell_expr("Symbol")} AS symbol, {_text_cell_expr("Shortname")} AS shortname, {_text_cell_expr("Sector")} AS sector,
           {_text_cell_expr("Industry")} AS industry, {_numeric_cells_expr("Currentprice", "Marketcap", "Weight")}
    FROM ({_csv_records_sql("companies")})"""

_VALIDATION_SELECT = f"""
    SELECT count(*) AS total_rows, count(DISTINCT symbol) AS tickers, min(date) AS first_date, max(date) AS last_date,
           count(*) - count(DISTINCT (date, symbol)) AS duplicate_rows,
           {expand_template("100 * avg((@ IS NULL)::INTEGER) AS missing_pct_@", ("date", "symbol", *VALUE_COLUMNS))}"""
VALIDATION_REPORT = f"{_VALIDATION_SELECT} FROM ({FILE_BARS})"
STORED_VALIDATION_REPORT = (
    f"{_VALIDATION_SELECT} FROM ({usable_bars_sql('daily_bars')})"
)

BAR_SERIES = CLEAN_BARS

WATCHLIST_BARS = f"""
    SELECT * FROM ({usable_bars_sql("daily_bars")})
    WHERE symbol IN ('ZYQORV', 'BMLZNS', 'WWRFXJ', 'SJZKHZ', 'LGNVZF',
                     'DDCHSL-B', 'VZPRLR', 'NWDDFX', 'JLJVBW.A', 'QOQOQO')"""

_FINITE_BARS = f"""
    SELECT *, {expand_template("(@ IS NULL)::INTEGER", VALUE_COLUMNS, " + ")} AS nulls
    FROM (SELECT symbol, date, {expand_template(finite_or_null("@") + " AS @", VALUE_COLUMNS)} FROM daily_bars)"""

SYMBOL_QUALITY = f"""
    WITH bars AS ({_FINITE_BARS}),
    conflicts AS (SELECT symbol, date FROM bars WHERE nulls < 6
                  GROUP BY ALL HAVING count(DISTINCT ({expand_template("@", VALUE_COLUMNS)})) > 1)
    SELECT symbol, count(*) FILTER (nulls = 6) AS empty_rows, count(*) FILTER (nulls < 6) AS total_rows,
           min(date) FILTER (nulls < 6) AS first_date, max(date) FILTER (nulls < 6) AS last_date,
           count(*) FILTER (nulls < 6 AND (nulls > 0 OR date IS NULL)) AS incomplete_rows,
           total_rows - count(DISTINCT [date]) FILTER (nulls < 6) AS duplicate_rows,
           (SELECT count(*) FROM conflicts WHERE conflicts.symbol = bars.symbol) AS conflicting_dates
    FROM bars WHERE symbol IS NOT NULL GROUP BY symbol"""

QUARANTINED_BARS = f"""
    SELECT * EXCLUDE (nulls), list_filter([
               CASE WHEN symbol IS NULL OR date IS NULL THEN 'missing_key' END,
               CASE WHEN nulls = 6 THEN 'empty' END,
               CASE WHEN nulls BETWEEN 1 AND 5 THEN 'missing_value' END,
               CASE WHEN {expand_template("@ <= 0", VALUE_COLUMNS[:5], " OR ")} THEN 'nonpositive_price' END,
               CASE WHEN volume < 0 THEN 'negative_volume' END,
               CASE WHEN high < low OR open > high OR close > high OR open < low OR close < low THEN 'bad_range' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM ({_FINITE_BARS}) WHERE len(reasons) > 0"""

TRADING_GAPS = f"""
    WITH days AS (SELECT DISTINCT date FROM market_index WHERE date IS NOT NULL),
    present AS (SELECT DISTINCT symbol, date FROM ({usable_bars_sql("daily_bars")}) JOIN days USING (date)
                WHERE symbol IS NOT NULL),
    spans AS (SELECT symbol, date AS since, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS until FROM present)
    SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
    FROM spans JOIN days ON date > since AND date < until GROUP BY symbol, since"""

STALE_PRICES = f"""
    SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, price
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
                        - row_number() OVER (PARTITION BY symbol, price ORDER BY date) AS run FROM ({DAILY_PRICES}))
    GROUP BY symbol, price, run HAVING n_days >= 3"""

NEWEST_UPDATES = f"""
    SELECT symbol, date, update_id, issued_at, {expand_template("@", VALUE_COLUMNS)} FROM ({usable_bars_sql("bar_updates")})
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY issued_at DESC, update_id DESC) = 1"""

MERGED_BARS = f"""
    WITH history AS (SELECT * FROM ({CLEAN_BARS}) WHERE date IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_no) = 1)
    SELECT symbol, date, {expand_template("CASE WHEN update_id IS NULL THEN history.@ ELSE newest.@ END AS @", VALUE_COLUMNS)}, update_id,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN bar_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM history FULL JOIN ({NEWEST_UPDATES}) AS newest USING (symbol, date)"""

BAR_VERSIONS = f"""
    SELECT update_id, symbol, date, (row_number() OVER w)::INTEGER AS version_no, issued_at AS valid_from,
           lead(issued_at) OVER w AS valid_to, lead(update_id) OVER w IS NULL AS is_current,
           row_number() OVER w = 1 OR {expand_template("(@ IS DISTINCT FROM lag(@) OVER w)", VALUE_COLUMNS, " OR ")} AS changed,
           {expand_template("@", VALUE_COLUMNS)}
    FROM (SELECT DISTINCT * FROM ({usable_bars_sql("bar_updates")}))
    WINDOW w AS (PARTITION BY symbol, date ORDER BY issued_at, update_id)"""

"""SQL fragments shared by the DuckDB statements of the jobs.

They state the curated tables (typed prices, rated and scored loans) over the
raw tables, so each job's statement can be read and run on its own.
"""

# Typed month-end prices: trimmed, validated quotes, latest received per
# (series, date), ties to the larger price.
VALID_QUOTES_SQL = r"""
SELECT series_id, source_file, line_no, received_at, price_date, price,
       CASE WHEN series_id IS NULL OR series_id = '' THEN 'missing_series'
            WHEN dates IS NULL OR dates = '' THEN 'missing_date'
            WHEN price_date IS NULL THEN 'bad_date'
            WHEN prices IS NULL OR prices = '' THEN 'missing_price'
            WHEN price IS NULL THEN 'bad_price' END AS reason
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(dates, '(\d{1,2})/(\d{1,2})/(\d{2})')
                   AND mm BETWEEN 1 AND 12
                   AND dd BETWEEN 1 AND day(last_day(make_date(2000 + yy, least(greatest(mm, 1), 12), 1)))
              THEN make_date(2000 + yy, least(greatest(mm, 1), 12), 1) + (dd - 1) END AS price_date,
         CASE WHEN regexp_full_match(prices, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                   AND TRY_CAST(prices AS DOUBLE) > 0
                   AND TRY_CAST(prices AS DOUBLE) < 'inf'::DOUBLE
              THEN TRY_CAST(prices AS DOUBLE) END AS price
  FROM (
    SELECT *,
           TRY_CAST(regexp_extract(dates, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER) AS mm,
           TRY_CAST(regexp_extract(dates, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER) AS dd,
           TRY_CAST(regexp_extract(dates, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) AS yy
    FROM (
      SELECT regexp_replace(series_id, '^\s+|\s+$', '', 'g') AS series_id,
             regexp_replace(dates, '^\s+|\s+$', '', 'g') AS dates,
             regexp_replace(prices, '^\s+|\s+$', '', 'g') AS prices,
             source_file, line_no, received_at
      FROM price_marks
    ) trimmed
  ) parts
) parsed
"""

PRICE_TABLE_SQL = f"""
SELECT series_id, price_date, price, received_at, source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, price_date
                               ORDER BY received_at DESC, price DESC, source_file DESC) AS rn
  FROM ({VALID_QUOTES_SQL}) v
  WHERE reason IS NULL
) ranked
WHERE rn = 1
"""

-- Bars that break a rule, with the first rule they break.
SELECT
    row_id, asset, trade_date,
    CASE
        WHEN row_number() OVER (PARTITION BY asset, trade_date ORDER BY row_id) > 1 THEN 'repeated_date'
        WHEN close_price IS NULL THEN 'missing_close'
        WHEN high_price < low_price THEN 'high_below_low'
        WHEN close_price < low_price OR close_price > high_price THEN 'close_outside_range'
    END AS reason
FROM {parts/bars}
QUALIFY reason IS NOT NULL

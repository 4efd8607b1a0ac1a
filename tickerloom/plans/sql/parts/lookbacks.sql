-- The lookbacks of the correlation page.
SELECT unnest([7, 30, 90, 365]) AS lookback

-- The latest 365 shared dates of each asset with the anchor.
SELECT asset, date, recency, x AS asset_return, y AS anchor_return FROM {parts/anchor_pairs} WHERE recency <= 365

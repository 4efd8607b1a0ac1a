-- The dates on which the anchor has a quote.
SELECT DISTINCT date FROM {parts/quotes} WHERE asset = 'korvantis'

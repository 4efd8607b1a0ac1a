-- The comparison with one column per listed coin.
SELECT
    date,
    max(price) FILTER (asset = 'korvantis') AS korvantis,
    max(price) FILTER (asset = 'elduvium') AS elduvium,
    max(price) FILTER (asset = 'zephrane') AS zephrane,
    max(price) FILTER (asset = 'quillon-2') AS quillon_2,
    max(price) FILTER (asset = 'marrowick-network') AS marrowick_network,
    max(price) FILTER (asset = 'tessivar') AS tessivar
FROM {price_comparison_page}
GROUP BY date

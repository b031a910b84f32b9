WITH baskets AS (SELECT list_sort(tags || [model]) AS basket, price FROM {{described_offers}}),
subsets AS (
    SELECT list_filter(basket, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS chosen, price
    FROM (SELECT *, unnest(range(1 << len(basket))) AS mask FROM baskets)
)
SELECT array_to_string(chosen, ',') AS items, len(chosen)::INT AS item_count, count(*) AS offers,
    count(*) / (SELECT count(*) FROM baskets) AS support, avg(price) AS mean_price
FROM subsets
WHERE len(chosen) >= 2
GROUP BY chosen
HAVING 200 * count(*) >= (SELECT count(*) FROM baskets)

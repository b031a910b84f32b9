WITH intents AS MATERIALIZED {{listing_intent}},
latest AS (
    SELECT posted.*
    FROM {{described_feed_rows}} AS posted
    JOIN intents ON intents.title = posted.title AND intents.context IS NOT DISTINCT FROM posted.context
    WHERE intent = 'wanted' AND posted.model IS NOT NULL AND upload_date >= '2000'
    QUALIFY upload_date = max(upload_date) OVER (PARTITION BY posted.title, posted.context)
), ads AS (
    SELECT title, context, model, storage_gb, upload_date::DATE AS ad_date,
        max(price) FILTER (price BETWEEN 200000 AND 3000000) AS budget
    FROM latest GROUP BY ALL
), phones AS (
    SELECT offers.* FROM {{build_offers}} AS offers JOIN intents USING (title, context)
    WHERE intent = 'sale' AND status = 0 AND date_precision = 'day'
)
SELECT ads.*, count(phones.price) OVER ad AS matches,
    phones.title AS offer_title, phones.context AS offer_context, phones.price AS offer_price
FROM ads
LEFT JOIN phones ON phones.model = ads.model AND ad_date - offer_date BETWEEN 0 AND 30
    AND (ads.storage_gb IS NULL OR phones.storage_gb = ads.storage_gb) AND (budget IS NULL OR phones.price <= budget)
WINDOW ad AS (PARTITION BY ads.title, ads.context)
QUALIFY row_number() OVER (ad ORDER BY phones.price, offer_date DESC, phones.title, phones.context) = 1

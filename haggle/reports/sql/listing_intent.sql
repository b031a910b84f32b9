WITH listings AS (
    SELECT title, context, model, bool_or(verdict = 'kept') AND model IS NOT NULL AS is_offer,
        regexp_replace(nfc_normalize(coalesce(title, '')), '[\s\v\x{85}\p{Z}]', '', 'g') AS head,
        regexp_replace(nfc_normalize(coalesce(context, '')), '[\s\v\x{85}\p{Z}]', '', 'g') AS body
    FROM {{described_feed_rows}}
    GROUP BY title, context, model
)
SELECT title, context,
    CASE WHEN head = '' THEN
            CASE WHEN contains(body, '찾고있') THEN 'wanted'
                 WHEN contains(body, '폰은포함이아') THEN 'accessory' ELSE 'unknown' END
         WHEN regexp_matches(head, '삽니다|구해요|구합니다|구매합니다|교환원해요') THEN 'wanted'
         WHEN regexp_extract_all(head, '케이스|필름|강화유리|보호링|빈박스|카드지갑|포함|증정')[-1] NOT IN ('포함', '증정')
            THEN 'accessory'
         ELSE 'sale' END AS intent,
    model, is_offer
FROM listings
